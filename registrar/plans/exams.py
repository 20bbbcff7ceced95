"""Exam slots without clashes: a colouring of the graph of courses that share a student.

Courses are placed in a fixed order of priority, those with most conflicts first, and each
takes the lowest slot that no conflicting course before it has.  No course could move to a
lower slot then.

A few hundred courses at the head of that order conflict with each other so often that they
must wait for one another; they are placed one by one.  All others are placed in rounds.  A
course need not wait for a conflicting one before it whose lowest free slot is already higher
than its own.  The result is the same as one by one.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.plans.steps import latest_offerings
from registrar.session import materialize
from registrar.sources.parquet import Tables

#: So many courses with the most conflicts are placed one by one, in a single task.
HUBS = 500


def exam_conflicts(t: Tables) -> DataFrame:
    """``(course_id, other_id)``, both ways: planned courses that some enrolled student takes together."""
    planned = planned_courses(t)
    offerings = latest_offerings(t).select("offering_id", "course_id").join(planned, "course_id", "left_semi")
    taken = t.enrollments.where("status = 'enrolled' and student_id is not null").select("student_id", "offering_id")
    sets = taken.join(offerings, "offering_id").groupBy("student_id").agg(F.collect_set("course_id").alias("courses"))
    pairs = sets.where(F.size("courses") > 1).select(F.explode("courses").alias("course_id"), "courses")
    return pairs.select("course_id", F.explode("courses").alias("other_id")).where("course_id <> other_id").distinct()


def planned_courses(t: Tables) -> DataFrame:
    """Known courses with an offering in the latest term."""
    return latest_offerings(t).select("course_id").distinct().join(t.courses.select("course_id"), "course_id", "left_semi")


def _placed_in_order(hubs: DataFrame, ahead: DataFrame) -> DataFrame:
    """``(course_id, slot)`` of the few ``hubs(course_id, rank)``, placed one after the other.

    Only the pairs of ``ahead`` between two hubs meet in one task, however large the graph is.
    """

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        slots: dict[int, int] = {}
        for course, others in rows.sort_values(["n", "h", "id"], ascending=False)[["id", "others"]].itertuples(index=False):
            taken = {slots[other] for other in others}
            slots[course] = next(slot for slot in count(1) if slot not in taken)
        return pd.DataFrame({"course_id": list(slots), "slot": list(slots.values())})

    between = ahead.join(hubs.select(F.col("course_id").alias("other_id")), "other_id")
    rows = hubs.join(between, "course_id", "left").groupBy("rank").agg(F.collect_list("other_id").alias("others"))
    return rows.select("rank.*", "others").groupBy().applyInPandas(place, "course_id long, slot int")


def lowest_free_slots(courses: DataFrame, conflicts: DataFrame, hubs: int = HUBS) -> DataFrame:
    """``(course_id, slot)`` for all ``courses``, given ``conflicts(course_id, other_id)`` both ways.

    Each round reads only the conflicts of courses not placed yet.  A course's slots to
    avoid are a set of small numbers, however many conflicts it has.

    Stored pairs of ids take little room, by which Spark might send all of them to every
    task, so they are joined by sorting.
    """
    conflicts = materialize(conflicts, "exam-conflicts")
    degree = conflicts.groupBy("course_id").agg(F.count("*").alias("n"))
    rank = F.struct(F.col("n").alias("n"), F.xxhash64("course_id").alias("h"), F.col("course_id").alias("id"))
    ranked = degree.select("course_id", rank.alias("rank"))
    other = ranked.select(F.col("course_id").alias("other_id"), F.col("rank").alias("other_rank"))
    ahead = materialize(
        conflicts.join(ranked.hint("merge"), "course_id").join(other.hint("merge"), "other_id").where("other_rank > rank").select("course_id", "other_id"),
        "exam-order",
    )
    placed = materialize(_placed_in_order(ranked.orderBy(F.desc("rank")).limit(hubs), ahead), "exam-slots")
    none = F.array().cast("array<int>")
    waiting = materialize(courses.join(placed, "course_id", "left_anti").select("course_id", none.alias("taken")), "exam-slots")
    rounds = [placed]
    while not waiting.isEmpty():
        # The slot is null where the course ahead is waiting too.
        before = placed.select(F.col("course_id").alias("other_id"), "slot")
        near = materialize(
            ahead.join(waiting.hint("merge"), "course_id", "left_semi")
            .join(before.hint("merge"), "other_id", "left").select("course_id", "other_id", "slot"),
            "exam-round",
        )
        ahead = near.where("slot is null").select("course_id", "other_id")
        added = near.where("slot is not null").groupBy("course_id").agg(F.collect_set("slot").alias("added"))
        taken = F.array_union("taken", F.coalesce("added", none)).alias("taken")
        free = F.array_min(F.array_except(F.sequence(F.lit(1), F.size("taken") + 1), "taken")).alias("free")
        judged = waiting.join(added.hint("merge"), "course_id", "left").select("course_id", taken).select("*", free)
        rivals = judged.select(F.col("course_id").alias("other_id"), F.col("free").alias("other_free"))
        held = (
            ahead.join(rivals.hint("merge"), "other_id").join(judged.select("course_id", "free").hint("merge"), "course_id")
            .where("other_free <= free").select("course_id", F.lit(True).alias("held")).distinct()
        )
        judged = materialize(judged.join(held.hint("merge"), "course_id", "left"), "exam-slots")
        placed = judged.where("held is null").select("course_id", F.col("free").alias("slot"))
        waiting = judged.where("held").select("course_id", "taken")
        rounds.append(placed)
    return reduce(DataFrame.unionByName, rounds)


def exam_slot_plan(t: Tables) -> DataFrame:
    """One slot for each course of the latest term; courses with a common student never share one."""
    return lowest_free_slots(planned_courses(t), exam_conflicts(t))

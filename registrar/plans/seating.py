"""Seats of the latest term: who gets one, who waits, and which other section would fit.

A campus-wide module can receive a large share of all requests.  Requests are therefore
ranked by one distributed numbering of all of them, never by a window over an offering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.operators.intervals import overlapping_pairs
from registrar.operators.numbering import next_id_after, number_rows, number_rows_within
from registrar.plans.requests import KEY, first_deliveries, normalized_status
from registrar.plans.steps import latest_offerings, student_timetable
from registrar.schema import SCHEMAS
from registrar.sources.parquet import Tables


def free_seats(t: Tables) -> DataFrame:
    """``(offering_id, course_id, free)`` for the latest term's offerings; never below 0.

    Only status exactly 'enrolled' takes a seat, and copies of an enrolment take one.
    """
    taken = (
        t.enrollments.where((F.col("status") == "enrolled") & F.col("offering_id").isNotNull())
        .select("enrollment_id", "offering_id").distinct()
        .groupBy("offering_id").agg(F.count("*").alias("taken"))
    )
    free = F.greatest(F.col("capacity") - F.coalesce("taken", F.lit(0)), F.lit(0))
    return latest_offerings(t).join(taken, "offering_id", "left").select("offering_id", "course_id", free.alias("free"))


def seat_requests(t: Tables) -> DataFrame:
    """``(request_id, offering_id, student_id, submitted_at)``: the requests that compete for seats.

    These are new registrations by known students for the latest term.  A student who was ever
    enrolled in the offering is left out; of several requests for one pair the earliest counts.
    """
    asked = first_deliveries(t.registration_requests).where(
        (F.col("request_kind") == "insert") & (normalized_status(F.col("status")) == "enrolled")
    )
    earliest = F.min(F.struct("submitted_at", "request_id")).alias("first")
    return (
        asked.join(latest_offerings(t).select("offering_id"), "offering_id", "left_semi")
        .join(t.students.select("student_id"), "student_id", "left_semi")
        .groupBy(*KEY).agg(earliest)
        .join(t.enrollments.select(*KEY), KEY, "left_anti")
        .select("first.request_id", *KEY, "first.submitted_at")
    )


def allocate_seats(t: Tables) -> DataFrame:
    """Outcome of every competing request: 'seated' while seats last, then 'waitlisted'.

    ``place`` counts from 1 within offering and outcome, by submission.
    """
    ranked = number_rows_within(seat_requests(t), "offering_id", ["submitted_at", "request_id"], "rank")
    seated = F.col("rank") <= F.col("free")
    return ranked.join(free_seats(t), "offering_id").select(
        "request_id", *KEY,
        F.when(seated, "seated").otherwise("waitlisted").alias("outcome"),
        F.when(seated, F.col("rank")).otherwise(F.col("rank") - F.col("free")).cast("long").alias("place"),
    )


def seated_enrollments(t: Tables, outcome: DataFrame) -> DataFrame:
    """The seated requests as rows for the enrolment table, numbered after its greatest id."""
    seated = outcome.where("outcome = 'seated'").select("request_id", *KEY, F.lit("enrolled").alias("status"))
    added = number_rows(seated, ["request_id"], "enrollment_id", next_id_after(t.enrollments, "enrollment_id"))
    return added.withColumn("final_grade", F.lit(None).cast("decimal(5,2)")).select(*SCHEMAS["enrollments"].fieldNames())


def waitlist_report(t: Tables, outcome: DataFrame) -> DataFrame:
    """Courses by the number of students waiting for any of their sections, longest list first."""
    waiting = outcome.where("outcome = 'waitlisted'").groupBy("offering_id").agg(F.count("*").alias("n"))
    by_course = waiting.join(t.course_offerings.select("offering_id", "course_id"), "offering_id").groupBy("course_id")
    return (
        by_course.agg(F.sum("n").alias("waiting"), F.count("*").alias("full_sections"))
        .join(t.courses.select("course_id", "course_code", "title"), "course_id", "left")
        .select("course_id", "course_code", "title", "waiting", "full_sections")
        .orderBy(F.desc("waiting"), "course_id")
    )


def section_swaps(t: Tables) -> DataFrame:
    """``(student_id, from_offering, to_offering)``: swaps that end a clash in a student's week.

    The other section belongs to the same course and term, has a free seat and weekly
    sessions, and none of these overlaps what is left of the timetable.  Every fitting
    section is listed as if it were the only swap.
    """
    timetable = student_timetable(t).select("student_id", "offering_id", "day_of_week", "start_time", "end_time")
    clashes = overlapping_pairs(timetable, ["student_id", "day_of_week"], "offering_id", "start_time", "end_time")
    clashing = clashes.select("student_id", F.explode(F.array("offering_id_1", "offering_id_2")).alias("from_offering")).distinct()

    offerings = free_seats(t).where("course_id is not null")
    sections = offerings.select(F.col("offering_id").alias("from_offering"), "course_id").join(
        offerings.where("free > 0").select(F.col("offering_id").alias("to_offering"), "course_id"), "course_id"
    ).where("from_offering <> to_offering").drop("course_id")
    known = t.enrollments.select("student_id", F.col("offering_id").alias("to_offering"))
    swaps = clashing.join(sections, "from_offering").join(known, ["student_id", "to_offering"], "left_anti")

    swap = ["student_id", "from_offering", "to_offering"]
    new = t.schedule_sessions.select(
        F.col("offering_id").alias("to_offering"), F.col("day_of_week").alias("day"),
        F.col("start_time").alias("starts"), F.col("end_time").alias("ends"),
    )
    planned = swaps.join(new, "to_offering").alias("new")
    overlap = (
        (F.col("new.student_id") == F.col("old.student_id")) & (F.col("day") == F.col("day_of_week"))
        & (F.col("from_offering") != F.col("offering_id")) & (F.col("starts") < F.col("end_time")) & (F.col("start_time") < F.col("ends"))
    )
    blocked = planned.join(timetable.alias("old"), overlap, "left_semi").select(*swap)
    return planned.select(*swap).distinct().join(blocked, swap, "left_anti")

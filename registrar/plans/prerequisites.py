"""The prerequisite graph: chains, cycles, depth, unmet indirect
prerequisites, and importing handbook rules written with course codes.

Edges run from a course to the course it requires.  Repeated edges count once
and edges may name ids absent from courses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.operators.graph import cycle_members, longest_path_depth, reachability
from registrar.plans import steps
from registrar.schema import PASS_MARK
from registrar.sources.parquet import Tables


def prerequisite_closure(t: Tables) -> DataFrame:
    """Every direct or indirect prerequisite of every course, with the
    shortest chain length in ``hops``."""
    return reachability(t.course_prerequisites)


def prerequisite_cycles(t: Tables) -> DataFrame:
    """Courses that reach themselves, with the shortest cycle length."""
    return cycle_members(t.course_prerequisites).withColumnRenamed("node", "course_id")


def course_depth(t: Tables) -> DataFrame:
    """Per course: edges on its longest prerequisite chain (0 without any),
    NULL when a cycle is reachable from it."""
    depth = longest_path_depth(t.course_prerequisites)
    courses = t.courses.select("course_id").distinct()
    known = depth.select(F.col("node").alias("course_id"), "depth", F.lit(True).alias("_known"))
    return courses.join(known, "course_id", "left").select(
        "course_id",
        F.when(F.col("_known"), F.col("depth")).otherwise(F.lit(0)).cast("int").alias("depth"),
    )


def transitive_prerequisite_violations(t: Tables, pass_mark: int = PASS_MARK) -> DataFrame:
    """For latest-term enrolled or completed students, every prerequisite
    reachable from their course (other than the course) never passed."""
    current = (
        steps.current_enrollments(t)
        .where(F.col("student_id").isNotNull() & F.col("course_id").isNotNull())
        .select("student_id", "course_id")
        .distinct()
    )
    offered = steps.latest_offerings(t).select("course_id")
    closure = reachability(t.course_prerequisites, starts=offered).where("course_id <> prereq_course_id")
    required = current.join(closure, "course_id")
    passed = steps.passing_rows(t, pass_mark).withColumnRenamed("course_id", "prereq_course_id")
    return required.join(passed, ["student_id", "prereq_course_id"], "left_anti").select(
        "student_id",
        "course_id",
        F.col("prereq_course_id").alias("missing_course_id"),
        "hops",
    )


def resolve_prerequisite_codes(t: Tables) -> DataFrame:
    """Prerequisite rules by course code as distinct id pairs; codes compare
    exactly and a code shared by several courses matches each of them."""
    rules = t.prerequisite_codes.select("course_code", "prereq_code").distinct()
    course = t.courses.select("course_code", "course_id")
    prereq = t.courses.select(
        F.col("course_code").alias("prereq_code"), F.col("course_id").alias("prereq_course_id")
    )
    return rules.join(course, "course_code").join(prereq, "prereq_code").select(
        "course_id", "prereq_course_id"
    ).distinct()


def new_prerequisite_edges(t: Tables) -> DataFrame:
    """Resolved handbook edges that are new and do not make a course require
    itself."""
    existing = t.course_prerequisites.select("course_id", "prereq_course_id")
    return (
        resolve_prerequisite_codes(t)
        .where(F.col("course_id") != F.col("prereq_course_id"))
        .join(existing, ["course_id", "prereq_course_id"], "left_anti")
    )


def unresolved_rules(t: Tables) -> DataFrame:
    """Handbook rules naming a code no course has, and self-requiring rules,
    with the reason they are not imported."""
    codes = t.courses.select(F.col("course_code").alias("_code")).distinct()
    rules = t.prerequisite_codes
    known_course = rules.join(codes, rules.course_code == codes._code, "left_semi")
    known_both = known_course.join(codes, known_course.prereq_code == codes._code, "left_semi")
    unknown = rules.join(known_both.select("rule_id"), "rule_id", "left_anti").select(
        "rule_id", "course_code", "prereq_code", F.lit("unknown_code").alias("reason")
    )
    self_rules = known_both.where(F.col("course_code") == F.col("prereq_code")).select(
        "rule_id", "course_code", "prereq_code", F.lit("self_prerequisite").alias("reason")
    )
    return unknown.unionByName(self_rules)

"""Reusable steps that the reports are built from.

Every latest-term step starts from ``latest_term``, which has at most one row,
so joining it is always a broadcast of a single row.  Other inputs grow with
the data.  Whole tables are joined ``by_sorting``; the plans leave the other joins
to adaptive execution, which broadcasts a side only once its measured size is
under the threshold.

Enrolments carry no term, and one offering (the campus-wide module) can hold
a large share of them.  Counting steps therefore aggregate enrolments by
offering first: the partial aggregation collapses a hot offering inside each
map task, and the shuffle carries one row per offering and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.numeric import grade_hundredths
from registrar.schema import PASS_MARK, STATUSES
from registrar.sources.parquet import Tables

CURRENT_STATUSES: tuple[str, ...] = ("enrolled", "completed")


def by_sorting(table: DataFrame) -> DataFrame:
    """Columns of a whole table, to be joined by sorting.

    Spark judges a table by its compressed files.  Rows that compress well look small
    but can fill the driver's memory when they are sent to every task.
    """
    return table.hint("merge")


def latest_term(terms: DataFrame) -> DataFrame:
    """The term with the greatest start date, the higher id on a tie.

    Future terms and terms ending before they start count like any other.
    """
    return (
        terms.select("term_id", "name", "start_date", "end_date")
        .orderBy(F.col("start_date").desc_nulls_last(), F.col("term_id").desc_nulls_last())
        .limit(1)
    )


def latest_offerings(t: Tables) -> DataFrame:
    """The latest term's offerings, with the term's name as ``term``."""
    term = latest_term(t.terms).select("term_id", F.col("name").alias("term"))
    return t.course_offerings.join(F.broadcast(term), "term_id")


def offering_catalog(t: Tables) -> DataFrame:
    """Each offering whose term and course exist, with term name and code."""
    terms = t.terms.select("term_id", F.col("name").alias("term"))
    courses = t.courses.select("course_id", "course_code")
    return (
        t.course_offerings.select("offering_id", "term_id", "course_id")
        .join(terms, "term_id")
        .join(courses, "course_id")
        .select("offering_id", "term_id", "term", "course_id", "course_code")
    )


def sessions_per_offering(sessions: DataFrame) -> DataFrame:
    """Weekly session rows per non-NULL offering id; every row counts."""
    return (
        sessions.where(F.col("offering_id").isNotNull())
        .groupBy("offering_id")
        .agg(F.count(F.lit(1)).alias("sessions_count"))
    )


def enrollment_profile(enrollments: DataFrame, pass_mark: int = PASS_MARK) -> DataFrame:
    """Per offering id: enrolment rows by status, and the graded completions'
    count, passes, grade bands and grade sum in hundredths.

    Every statistic is decomposable, so the aggregation runs partially in
    each map task before the shuffle.  Status values compare exactly.
    """
    status = F.col("status")
    grade = F.col("final_grade")
    graded = (status == "completed") & grade.isNotNull()
    enrolled, completed, dropped = STATUSES
    return (
        enrollments.where(F.col("offering_id").isNotNull())
        .groupBy("offering_id")
        .agg(
            F.count(F.lit(1)).alias("total_enrollments"),
            F.count_if(status == enrolled).alias("currently_enrolled"),
            F.count_if(status == completed).alias("completed"),
            F.count_if(status == dropped).alias("dropped"),
            F.count_if(graded).alias("graded"),
            F.count_if(graded & (grade >= pass_mark)).alias("passed"),
            F.count_if(graded & (grade >= 90)).alias("a_90_100"),
            F.count_if(graded & (grade >= 80) & (grade < 90)).alias("b_80_89"),
            F.count_if(graded & (grade >= 70) & (grade < 80)).alias("c_70_79"),
            F.count_if(graded & (grade >= 60) & (grade < 70)).alias("d_60_69"),
            F.count_if(graded & (grade < 60)).alias("f_below_60"),
            F.sum(F.when(graded, grade_hundredths(grade))).alias("grade_hundredths"),
        )
    )


def seats_taken(offerings: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Rows with status exactly 'enrolled' per offering, zeros included."""
    taken = (
        enrollments.where(
            (F.col("status") == "enrolled") & F.col("offering_id").isNotNull()
        )
        .groupBy("offering_id")
        .agg(F.count(F.lit(1)).alias("enrolled_now"))
    )
    return (
        offerings.select("offering_id")
        .join(taken, "offering_id", "left")
        .select("offering_id", F.coalesce("enrolled_now", F.lit(0)).alias("enrolled_now"))
    )


def graded_completions(t: Tables) -> DataFrame:
    """The latest term's completed enrolments with a grade, with their course."""
    offerings = latest_offerings(t).select("offering_id", "course_id")
    courses = t.courses.select("course_id", "course_code", "title")
    rows = t.enrollments.where(
        (F.col("status") == "completed") & F.col("final_grade").isNotNull()
    ).select("enrollment_id", "student_id", "offering_id", "final_grade")
    return (
        rows.join(offerings, "offering_id")
        .join(courses, "course_id")
        .select(
            "enrollment_id",
            "student_id",
            "offering_id",
            "course_id",
            "course_code",
            "title",
            "final_grade",
        )
    )


def current_enrollments(t: Tables, statuses: Sequence[str] = CURRENT_STATUSES) -> DataFrame:
    """The latest term's enrolment rows whose status is in ``statuses``."""
    offerings = latest_offerings(t).select("offering_id", "course_id", "term")
    rows = t.enrollments.where(F.col("status").isin(list(statuses))).select(
        "enrollment_id", "student_id", "status", "offering_id"
    )
    return rows.join(offerings, "offering_id").select(
        "enrollment_id", "student_id", "status", "offering_id", "course_id", "term"
    )


def required_prerequisites(current: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per current enrolment and direct prerequisite of its course."""
    return current.join(by_sorting(edges.select("course_id", "prereq_course_id")), "course_id").select(
        "enrollment_id", "student_id", "term", "course_id", "prereq_course_id"
    )


def passing_rows(t: Tables, pass_mark: int = PASS_MARK) -> DataFrame:
    """(student_id, course_id) of every passing completion, any term,
    repeats kept; the anti-join against it needs no distinct."""
    rows = t.enrollments.where(
        (F.col("status") == "completed")
        & F.col("final_grade").isNotNull()
        & (F.col("final_grade") >= pass_mark)
    ).select("student_id", "offering_id")
    offerings = t.course_offerings.select("offering_id", "course_id")
    return rows.join(by_sorting(offerings), "offering_id").select("student_id", "course_id")


def passed_courses(t: Tables, pass_mark: int = PASS_MARK) -> DataFrame:
    """Distinct (student, course) pairs with a passing completion."""
    return passing_rows(t, pass_mark).distinct()


OFFERING_SHARES = 16  # tasks that one offering's enrolments are dealt to


def student_timetable(t: Tables) -> DataFrame:
    """Weekly sessions of the latest term's enrolled rows.

    An offering can hold a large part of all enrolments, so these are dealt to
    shares by student, and each share gets its own copy of the term's session rows.
    Spark takes the copies for as small as the table they come from and might send
    them all to every task, so they are joined by sorting.
    """
    share = F.pmod(F.hash("student_id"), F.lit(OFFERING_SHARES)).alias("_share")
    rows = current_enrollments(t, ("enrolled",)).select("student_id", "offering_id", share)
    offered = latest_offerings(t).select("offering_id")
    sessions = t.schedule_sessions.join(offered, "offering_id", "left_semi").select(
        "offering_id", "session_id", "day_of_week", "start_time", "end_time",
        F.explode(F.sequence(F.lit(0), F.lit(OFFERING_SHARES - 1))).alias("_share"),
    )
    return rows.join(sessions.hint("merge"), ["offering_id", "_share"]).select(
        "student_id", "offering_id", "session_id", "day_of_week", "start_time", "end_time"
    )

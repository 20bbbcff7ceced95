"""Analytics over all terms: demand and grade history, student records,
staffing and timetable checks, and request latency.

As in the reports, enrolment statistics are aggregated by offering before any
join, so a hot offering is combined inside each map task.  Jobs that must see
each enrolment once merge exported copies (rows with one enrollment_id) with
a distinct on the already filtered, narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.numeric import grade_hundredths, mean_2dp, percent_2dp
from registrar.operators.intervals import overlapping_pairs
from registrar.plans import steps
from registrar.schema import PASS_MARK
from registrar.sources.parquet import Tables

_STATUS_COUNTS = ("total_enrollments", "currently_enrolled", "completed", "dropped")


def course_demand_by_term(t: Tables) -> DataFrame:
    """Enrolment rows by status per course and term, sections merged."""
    catalog = steps.offering_catalog(t)
    profile = steps.enrollment_profile(t.enrollments).select("offering_id", *_STATUS_COUNTS)
    return (
        catalog.join(profile, "offering_id", "left")
        .groupBy("term_id", "term", "course_id", "course_code")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in _STATUS_COUNTS])
    )


def pass_rate_by_term(t: Tables, pass_mark: int = PASS_MARK) -> DataFrame:
    """Pass rate and exact mean grade per course and term."""
    catalog = steps.offering_catalog(t)
    profile = steps.enrollment_profile(t.enrollments, pass_mark).where(F.col("graded") > 0)
    grouped = (
        catalog.join(profile, "offering_id")
        .groupBy("term_id", "course_id", "course_code")
        .agg(
            F.sum("graded").alias("n"),
            F.sum("passed").alias("passed"),
            F.sum("grade_hundredths").alias("hundredths"),
        )
    )
    return grouped.select(
        "term_id",
        "course_id",
        "course_code",
        F.col("n").cast("long").alias("completed_count"),
        percent_2dp(F.col("passed"), F.col("n")).alias("pass_rate_pct"),
        mean_2dp(F.col("hundredths"), F.col("n")).alias("avg_grade"),
    )


def instructor_workload_by_term(t: Tables) -> DataFrame:
    """Offerings, credit hours and weekly sessions per instructor name and
    term, for offerings whose term, instructor and course exist."""
    sessions = steps.sessions_per_offering(t.schedule_sessions)
    return (
        t.course_offerings.select("offering_id", "term_id", "instructor_id", "course_id")
        .join(t.terms.select("term_id"), "term_id", "left_semi")
        .join(t.instructors.select("instructor_id", "full_name"), "instructor_id")
        .join(t.courses.select("course_id", "credits"), "course_id")
        .join(sessions, "offering_id", "left")
        .groupBy("term_id", F.col("full_name").alias("instructor"))
        .agg(
            F.count_distinct("offering_id").alias("offerings_taught"),
            F.coalesce(F.sum("credits"), F.lit(0)).cast("long").alias("total_credit_hours"),
            F.coalesce(F.sum("sessions_count"), F.lit(0)).cast("long").alias("total_sessions"),
        )
    )


def _graded_attempts(t: Tables) -> DataFrame:
    """Distinct graded completions with a student, joined to an existing course."""
    rows = (
        t.enrollments.where(
            (F.col("status") == "completed")
            & F.col("final_grade").isNotNull()
            & F.col("student_id").isNotNull()
        )
        .select("enrollment_id", "student_id", "offering_id", "final_grade")
        .distinct()
    )
    return rows.join(t.course_offerings.select("offering_id", "course_id"), "offering_id").join(
        t.courses.select("course_id", "credits"), "course_id"
    )


def student_transcript_summary(t: Tables, pass_mark: int = PASS_MARK) -> DataFrame:
    """Per student: courses completed and passed, credits earned (each passed
    course once) and the exact mean grade over every graded attempt."""
    per_course = (
        _graded_attempts(t)
        .groupBy("student_id", "course_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.sum(grade_hundredths(F.col("final_grade"))).alias("hundredths"),
            F.max(F.col("final_grade") >= pass_mark).alias("passed"),
            F.first("credits").alias("credits"),
        )
    )
    per_student = per_course.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("courses_completed"),
        F.count_if("passed").alias("courses_passed"),
        F.sum(F.when(F.col("passed"), F.col("credits")).otherwise(0)).alias("credits_earned"),
        F.sum("hundredths").alias("hundredths"),
        F.sum("attempts").alias("attempts"),
    )
    return per_student.select(
        "student_id",
        F.col("courses_completed").cast("long").alias("courses_completed"),
        F.col("courses_passed").cast("long").alias("courses_passed"),
        F.col("credits_earned").cast("long").alias("credits_earned"),
        mean_2dp(F.col("hundredths"), F.col("attempts")).alias("avg_grade"),
    )


def course_retakes(t: Tables, pass_mark: int = PASS_MARK) -> DataFrame:
    """Students who completed one course more than once, with best grade."""
    rows = (
        t.enrollments.where((F.col("status") == "completed") & F.col("student_id").isNotNull())
        .select("enrollment_id", "student_id", "offering_id", "final_grade")
        .distinct()
    )
    offerings = t.course_offerings.where(F.col("course_id").isNotNull()).select(
        "offering_id", "course_id"
    )
    return (
        rows.join(offerings, "offering_id")
        .groupBy("student_id", "course_id")
        .agg(F.count(F.lit(1)).alias("attempts"), F.max("final_grade").alias("best_grade"))
        .where(F.col("attempts") >= 2)
        .select(
            "student_id",
            "course_id",
            F.col("attempts").cast("long").alias("attempts"),
            "best_grade",
            F.coalesce(F.col("best_grade") >= pass_mark, F.lit(False)).alias("passed"),
        )
    )


def student_credit_load(t: Tables) -> DataFrame:
    """Offerings and credits each student is enrolled for in the latest term."""
    offerings = steps.latest_offerings(t).select("offering_id", "course_id")
    pairs = (
        t.enrollments.where((F.col("status") == "enrolled") & F.col("student_id").isNotNull())
        .select("student_id", "offering_id")
        .distinct()
    )
    return (
        pairs.join(offerings, "offering_id")
        .join(t.courses.select("course_id", "credits"), "course_id")
        .groupBy("student_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("offerings"),
            F.sum("credits").cast("long").alias("credits"),
        )
    )


def grade_status_anomalies(t: Tables) -> DataFrame:
    """Grade and status combinations to review, counted per term."""
    status = F.col("status")
    grade = F.col("final_grade")
    checks = {
        "completed_without_grade": (status == "completed") & grade.isNull(),
        "grade_without_completion": grade.isNotNull()
        & (status.isNull() | (status != "completed")),
        "grade_out_of_range": grade.isNotNull() & ((grade < 0) | (grade > 100)),
    }
    per_offering = t.enrollments.groupBy("offering_id").agg(
        *[F.count_if(cond).alias(name) for name, cond in checks.items()]
    )
    terms = t.course_offerings.select("offering_id", "term_id").join(
        t.terms.select("term_id", F.lit(True).alias("_known")), "term_id", "left"
    )
    return (
        per_offering.join(terms, "offering_id", "left")
        .select(
            F.when(F.col("_known"), F.col("term_id")).alias("term_id"),
            *checks.keys(),
        )
        .unpivot(["term_id"], list(checks.keys()), "anomaly", "rows")
        .groupBy("term_id", "anomaly")
        .agg(F.sum("rows").cast("long").alias("rows"))
        .where(F.col("rows") > 0)
    )


def term_overlaps(t: Tables) -> DataFrame:
    """Pairs of terms whose inclusive date ranges share a day or whose
    start dates are equal.  The terms table is a short fixed calendar."""
    a = t.terms.select(
        F.col("term_id").alias("term_1"), F.col("start_date").alias("s1"), F.col("end_date").alias("e1")
    )
    b = t.terms.select(
        F.col("term_id").alias("term_2"), F.col("start_date").alias("s2"), F.col("end_date").alias("e2")
    )
    days = F.datediff(F.least("e1", "e2"), F.greatest("s1", "s2")) + 1
    valid = (F.col("e1") >= F.col("s1")) & (F.col("e2") >= F.col("s2"))
    overlap = F.when(valid & (days > 0), days).otherwise(0)
    return (
        a.join(b, F.col("term_1") < F.col("term_2"))
        .select(
            "term_1",
            "term_2",
            overlap.cast("int").alias("overlap_days"),
            (F.col("s1") == F.col("s2")).alias("same_start"),
        )
        .where((F.col("overlap_days") > 0) | F.col("same_start"))
    )


def email_near_duplicates(t: Tables) -> DataFrame:
    """Emails shared by several rows once case and surrounding blanks are
    ignored, per table."""
    frames = []
    for table in ("students", "instructors"):
        frames.append(
            t[table]
            .where(F.col("email").isNotNull())
            .select(F.lower(F.trim("email")).alias("email_key"), "email")
            .groupBy("email_key")
            .agg(
                F.count(F.lit(1)).cast("long").alias("rows"),
                F.count_distinct("email").cast("long").alias("spellings"),
            )
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), "email_key", "rows", "spellings")
        )
    return frames[0].unionByName(frames[1])


def offering_gaps(t: Tables) -> DataFrame:
    """Latest-term offerings lacking an instructor, sessions or a course."""
    offerings = steps.latest_offerings(t).select("offering_id", "instructor_id", "course_id")
    known_instructors = t.instructors.select("instructor_id", F.lit(True).alias("_i")).distinct()
    known_courses = t.courses.select("course_id", F.lit(True).alias("_c")).distinct()
    with_sessions = steps.sessions_per_offering(t.schedule_sessions).select(
        "offering_id", F.lit(True).alias("_s")
    )
    flagged = (
        offerings.join(known_instructors, "instructor_id", "left")
        .join(known_courses, "course_id", "left")
        .join(with_sessions, "offering_id", "left")
        .select(
            "offering_id",
            F.col("_i").isNull().alias("no_instructor"),
            F.col("_s").isNull().alias("no_sessions"),
            F.col("_c").isNull().alias("no_course"),
        )
    )
    return flagged.where(F.col("no_instructor") | F.col("no_sessions") | F.col("no_course"))


def instructor_double_booking(t: Tables) -> DataFrame:
    """Overlapping sessions of different offerings taught by one instructor
    in one term on one weekday."""
    sessions = t.schedule_sessions.select(
        "session_id", "offering_id", "day_of_week", "start_time", "end_time"
    ).join(
        t.course_offerings.where(
            F.col("instructor_id").isNotNull() & F.col("term_id").isNotNull()
        ).select("offering_id", "instructor_id", "term_id"),
        "offering_id",
    )
    pairs = overlapping_pairs(
        sessions,
        ["instructor_id", "term_id", "day_of_week"],
        "offering_id",
        "start_time",
        "end_time",
        carry=["session_id"],
    )
    return pairs.select(
        "instructor_id",
        "term_id",
        "day_of_week",
        F.col("offering_id_1").alias("offering_1"),
        F.col("offering_id_2").alias("offering_2"),
        F.col("session_id_1").alias("session_1"),
        F.col("session_id_2").alias("session_2"),
        "start_1",
        "end_1",
        "start_2",
        "end_2",
    )

"""The six latest-term reports of the registrar.

course_enrollment     demand per course, split by status
instructor_workload   offerings, credit hours and weekly sessions per instructor
grade_distribution    pass rate, grade bands and mean grade per course
prerequisite_violations  direct prerequisites a current student never passed
schedule_conflicts    pairs of a student's weekly sessions that overlap
capacity_status       seats left and a capacity label per offering

All six read the same latest term and return an empty result when there are
no terms.  Each is returned sorted in its documented order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.numeric import mean_2dp, percent_2dp
from registrar.operators.intervals import overlapping_pairs
from registrar.plans import steps
from registrar.plans.steps import by_sorting
from registrar.schema import PASS_MARK
from registrar.sources.parquet import Tables

REPORTS: tuple[str, ...] = (
    "course_enrollment",
    "instructor_workload",
    "grade_distribution",
    "prerequisite_violations",
    "schedule_conflicts",
    "capacity_status",
)


def course_enrollment(t: Tables) -> DataFrame:
    """Latest-term courses ranked by enrolment rows, split by status.

    Sections of one course merge; the total counts every row, NULL status
    included; an offered course without enrolments shows zeros.
    """
    offerings = steps.latest_offerings(t).select("offering_id", "course_id", "term")
    profile = steps.enrollment_profile(t.enrollments).select(
        "offering_id", "total_enrollments", "currently_enrolled", "completed", "dropped"
    )
    counts = ("total_enrollments", "currently_enrolled", "completed", "dropped")
    return (
        offerings.join(by_sorting(t.courses.select("course_id", "course_code", "title")), "course_id")
        .join(profile, "offering_id", "left")
        .groupBy("term", "course_code", "title")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts])
        .orderBy(F.col("total_enrollments").desc(), "course_code", "title")
    )


def instructor_workload(t: Tables) -> DataFrame:
    """Offerings taught, credit hours and weekly sessions per instructor name.

    Namesakes merge; credits count once per offering; an offering without
    sessions adds none; offerings lacking instructor or course drop out.
    """
    offerings = steps.latest_offerings(t).select(
        "offering_id", "course_id", "instructor_id", "term"
    )
    sessions = steps.sessions_per_offering(t.schedule_sessions)
    return (
        offerings.join(by_sorting(t.instructors.select("instructor_id", "full_name")), "instructor_id")
        .join(by_sorting(t.courses.select("course_id", "credits")), "course_id")
        .join(by_sorting(sessions), "offering_id", "left")
        .groupBy("term", F.col("full_name").alias("instructor"))
        .agg(
            F.count_distinct("offering_id").alias("offerings_taught"),
            F.coalesce(F.sum("credits"), F.lit(0)).cast("long").alias("total_credit_hours"),
            F.coalesce(F.sum("sessions_count"), F.lit(0)).cast("long").alias("total_sessions"),
        )
        .orderBy(
            F.col("total_credit_hours").desc(), F.col("total_sessions").desc(), "instructor"
        )
    )


def grade_distribution(t: Tables, pass_mark: int = PASS_MARK) -> DataFrame:
    """Pass rate, A-F histogram and mean grade per course over the latest
    term's graded completions; ratios exact to two places."""
    offerings = steps.latest_offerings(t).select("offering_id", "course_id")
    profile = steps.enrollment_profile(t.enrollments, pass_mark).where(F.col("graded") > 0)
    bands = ("a_90_100", "b_80_89", "c_70_79", "d_60_69", "f_below_60")
    grouped = (
        profile.join(offerings, "offering_id")
        .join(by_sorting(t.courses.select("course_id", "course_code", "title")), "course_id")
        .groupBy("course_code", "title")
        .agg(
            F.sum("graded").alias("completed_count"),
            F.sum("passed").alias("passed"),
            F.sum("grade_hundredths").alias("grade_hundredths"),
            *[F.sum(b).alias(b) for b in bands],
        )
    )
    return grouped.select(
        "course_code",
        "title",
        F.col("completed_count").cast("long").alias("completed_count"),
        percent_2dp(F.col("passed"), F.col("completed_count")).alias("pass_rate_pct"),
        *[F.col(b).cast("long").alias(b) for b in bands],
        mean_2dp(F.col("grade_hundredths"), F.col("completed_count")).alias("avg_grade"),
    ).orderBy(F.col("completed_count").desc(), "course_code", "title")


def unmet_prerequisites(t: Tables, pass_mark: int = PASS_MARK) -> DataFrame:
    """Current enrolments paired with each direct prerequisite the student
    has not passed in any term (ids only)."""
    current = steps.current_enrollments(t)
    required = steps.required_prerequisites(current, t.course_prerequisites)
    passed = steps.passing_rows(t, pass_mark).withColumnRenamed("course_id", "prereq_course_id")
    return required.join(passed, ["student_id", "prereq_course_id"], "left_anti")


def prerequisite_violations(t: Tables, pass_mark: int = PASS_MARK) -> DataFrame:
    """Each direct prerequisite that a latest-term student never passed.

    Enrolled and completed rows are checked; a pass in any term, the latest
    included, meets the requirement.  Identical rows stay.
    """
    unmet = unmet_prerequisites(t, pass_mark)
    students = t.students.select("student_id", "first_name", "last_name", "email")
    course = t.courses.select(
        "course_id",
        F.col("course_code").alias("enrolled_course"),
        F.col("title").alias("enrolled_course_title"),
    )
    prereq = t.courses.select(
        F.col("course_id").alias("prereq_course_id"),
        F.col("course_code").alias("missing_prereq"),
        F.col("title").alias("missing_prereq_title"),
    )
    return (
        unmet.join(by_sorting(students), "student_id")
        .join(by_sorting(course), "course_id")
        .join(by_sorting(prereq), "prereq_course_id")
        .select(
            "term",
            "student_id",
            "first_name",
            "last_name",
            "email",
            "enrolled_course",
            "enrolled_course_title",
            "missing_prereq",
            "missing_prereq_title",
        )
        .orderBy("term", "enrolled_course", "student_id", "missing_prereq")
    )


def overlapping_session_pairs(t: Tables) -> DataFrame:
    """Pairs of one student's overlapping latest-term sessions, ids only."""
    timetable = steps.student_timetable(t)
    pairs = overlapping_pairs(
        timetable, ["student_id", "day_of_week"], "offering_id", "start_time", "end_time"
    )
    return pairs.select(
        "student_id",
        "day_of_week",
        F.col("offering_id_1").alias("offering_1"),
        F.col("offering_id_2").alias("offering_2"),
        "start_1",
        "end_1",
        "start_2",
        "end_2",
    )


def schedule_conflicts(t: Tables) -> DataFrame:
    """Each pair of a student's weekly sessions in the latest term that
    overlap; touching sessions do not clash."""
    term = steps.latest_term(t.terms).select("name").scalar()
    pairs = overlapping_session_pairs(t)
    students = t.students.select("student_id", "first_name", "last_name", "email")
    codes = t.course_offerings.select("offering_id", "course_id").join(
        by_sorting(t.courses.select("course_id", "course_code")), "course_id"
    )
    side1 = codes.select(F.col("offering_id").alias("offering_1"), F.col("course_code").alias("course_1"))
    side2 = codes.select(F.col("offering_id").alias("offering_2"), F.col("course_code").alias("course_2"))
    return (
        pairs.withColumn("term", term)
        .join(by_sorting(students), "student_id")
        .join(side1, "offering_1")
        .join(side2, "offering_2")
        .select(
            "term",
            "student_id",
            "first_name",
            "last_name",
            "email",
            "day_of_week",
            "course_1",
            "course_2",
            "start_1",
            "end_1",
            "start_2",
            "end_2",
        )
        .orderBy("student_id", "day_of_week", "start_1", "course_1", "course_2", "start_2")
    )


def capacity_status(t: Tables, near_margin: int = 2) -> DataFrame:
    """Seats left and a capacity label for each latest-term offering with a
    known course and instructor; only status 'enrolled' takes a seat."""
    offerings = steps.latest_offerings(t).select(
        "offering_id", "course_id", "instructor_id", "capacity", "term"
    )
    taken = steps.seats_taken(offerings, t.enrollments)
    seats_left = F.col("capacity").cast("long") - F.col("enrolled_now")
    label = (
        F.when(seats_left <= 0, "AT/OVER CAPACITY")
        .when(seats_left <= near_margin, "NEAR CAPACITY")
        .otherwise("OK")
    )
    return (
        offerings.join(by_sorting(t.courses.select("course_id", "course_code", "title")), "course_id")
        .join(
            by_sorting(t.instructors.select("instructor_id", F.col("full_name").alias("instructor"))),
            "instructor_id",
        )
        .join(taken, "offering_id")
        .select(
            "term",
            "course_code",
            "title",
            "instructor",
            "capacity",
            F.col("enrolled_now").cast("long").alias("enrolled_now"),
            seats_left.alias("seats_left"),
            label.alias("capacity_status"),
        )
        .orderBy("seats_left", "course_code", "title", "instructor")
    )


def course_section_balance(t: Tables) -> DataFrame:
    """How far apart the enrolled counts of a course's latest-term sections lie,
    for courses with several sections."""
    enrolled = (
        t.enrollments.where(F.col("status") == "enrolled")
        .groupBy("offering_id").agg(F.count_distinct("enrollment_id").alias("n"))
    )
    sections = steps.latest_offerings(t).select("offering_id", "course_id").join(enrolled, "offering_id", "left")
    n = F.coalesce("n", F.lit(0))
    per_course = sections.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("sections"), F.sum(n).alias("total_enrolled"),
        F.min(n).alias("min_enrolled"), F.max(n).alias("max_enrolled"),
    )
    return per_course.where("sections >= 2").join(t.courses.select("course_id", "course_code"), "course_id").select(
        "course_id", "course_code", "sections", "total_enrolled", "min_enrolled", "max_enrolled",
        (F.col("max_enrolled") - F.col("min_enrolled")).alias("spread"),
    )


def instructor_load_limits(t: Tables, limit: int = 12) -> DataFrame:
    """Instructors whose latest-term credit hours are above ``limit``."""
    taught = (
        steps.latest_offerings(t).select("course_id", "instructor_id")
        .join(t.courses.select("course_id", "credits"), "course_id")
        .groupBy("instructor_id").agg(F.count(F.lit(1)).alias("offerings_taught"), F.sum("credits").alias("credit_hours"))
    )
    return taught.where(F.col("credit_hours") > limit).join(
        t.instructors.select("instructor_id", "full_name"), "instructor_id"
    ).select(
        "instructor_id", "full_name", "offerings_taught", "credit_hours",
        (F.col("credit_hours") - limit).cast("long").alias("hours_over"),
    )

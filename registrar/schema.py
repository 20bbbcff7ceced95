"""Declared schemas and integrity rules of the registration tables.

The eight core tables model students enrolling in course offerings; three
more carry incoming work: registration requests, offering plans for a coming
term, and handbook prerequisite rules written with course codes.

Keys are BIGINT, times of day are INT seconds since midnight, weekday 1 is
Monday and timestamps carry no time zone.  Parquet enforces none of the rules
below, so they are kept as plain data and checked by the jobs in
``registrar.plans.quality``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

GRADE_TYPE = DecimalType(5, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "students": _schema(
        ("student_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("email", StringType()),
        ("created_at", TimestampNTZType()),
    ),
    "instructors": _schema(
        ("instructor_id", LongType()),
        ("full_name", StringType()),
        ("email", StringType()),
    ),
    "courses": _schema(
        ("course_id", LongType()),
        ("course_code", StringType()),
        ("title", StringType()),
        ("credits", IntegerType()),
    ),
    "terms": _schema(
        ("term_id", LongType()),
        ("name", StringType()),
        ("start_date", DateType()),
        ("end_date", DateType()),
    ),
    "course_offerings": _schema(
        ("offering_id", LongType()),
        ("course_id", LongType()),
        ("term_id", LongType()),
        ("instructor_id", LongType()),
        ("capacity", IntegerType()),
    ),
    "schedule_sessions": _schema(
        ("session_id", LongType()),
        ("offering_id", LongType()),
        ("day_of_week", IntegerType()),
        ("start_time", IntegerType()),
        ("end_time", IntegerType()),
    ),
    "enrollments": _schema(
        ("enrollment_id", LongType()),
        ("offering_id", LongType()),
        ("student_id", LongType()),
        ("status", StringType()),
        ("final_grade", GRADE_TYPE),
    ),
    "course_prerequisites": _schema(
        ("course_id", LongType()),
        ("prereq_course_id", LongType()),
    ),
    "registration_requests": _schema(
        ("request_id", LongType()),
        ("batch_id", LongType()),
        ("request_kind", StringType()),
        ("submitted_at", TimestampNTZType()),
        ("received_at", TimestampNTZType()),
        ("offering_id", LongType()),
        ("student_id", LongType()),
        ("status", StringType()),
        ("grade_text", StringType()),
        ("channel", StringType()),
    ),
    "offering_plans": _schema(
        ("plan_id", LongType()),
        ("term_name", StringType()),
        ("term_start", DateType()),
        ("term_end", DateType()),
        ("course_code", StringType()),
        ("section", IntegerType()),
        ("capacity", IntegerType()),
        ("instructor_email", StringType()),
        ("meeting_pattern", StringType()),
    ),
    "prerequisite_codes": _schema(
        ("rule_id", LongType()),
        ("course_code", StringType()),
        ("prereq_code", StringType()),
        ("catalog_year", IntegerType()),
    ),
}

# The eight tables of the registration model, parents before children.
CORE_TABLES: tuple[str, ...] = (
    "students",
    "instructors",
    "courses",
    "terms",
    "course_offerings",
    "schedule_sessions",
    "enrollments",
    "course_prerequisites",
)

# Allowed enrolment status values, compared exactly.
STATUSES: tuple[str, ...] = ("enrolled", "completed", "dropped")

# A passing grade is at least this mark.
PASS_MARK = 60

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "students": ("student_id",),
    "instructors": ("instructor_id",),
    "courses": ("course_id",),
    "terms": ("term_id",),
    "course_offerings": ("offering_id",),
    "schedule_sessions": ("session_id",),
    "enrollments": ("enrollment_id",),
    "course_prerequisites": ("course_id", "prereq_course_id"),
}

# Columns declared NOT NULL besides the primary-key columns.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "students": ("first_name", "last_name", "email"),
    "instructors": ("full_name", "email"),
    "courses": ("course_code", "title", "credits"),
    "terms": ("name", "start_date", "end_date"),
    "course_offerings": ("capacity",),
    "schedule_sessions": ("start_time", "end_time"),
    "enrollments": (),
    "course_prerequisites": (),
}

UNIQUE: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("students", ("email",)),
    ("instructors", ("email",)),
    ("courses", ("course_code",)),
    ("terms", ("name",)),
    ("enrollments", ("offering_id", "student_id")),
)


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_key: str
    on_delete: str  # "refuse" or "cascade"


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("course_offerings", "course_id", "courses", "course_id", "refuse"),
    ForeignKey("course_offerings", "term_id", "terms", "term_id", "refuse"),
    ForeignKey("course_offerings", "instructor_id", "instructors", "instructor_id", "refuse"),
    ForeignKey("schedule_sessions", "offering_id", "course_offerings", "offering_id", "cascade"),
    ForeignKey("enrollments", "offering_id", "course_offerings", "offering_id", "cascade"),
    ForeignKey("enrollments", "student_id", "students", "student_id", "cascade"),
    ForeignKey("course_prerequisites", "course_id", "courses", "course_id", "cascade"),
    ForeignKey("course_prerequisites", "prereq_course_id", "courses", "course_id", "cascade"),
)

# Inclusive ranges: (table, column, low, high); None means unbounded.
RANGE_CHECKS: tuple[tuple[str, str, int | None, int | None], ...] = (
    ("courses", "credits", 1, 10),
    ("course_offerings", "capacity", 1, None),
    ("schedule_sessions", "day_of_week", 1, 7),
)

# Two-column rules: (table, left, operator, right, rule name).
PAIR_CHECKS: tuple[tuple[str, str, str, str, str], ...] = (
    ("terms", "start_date", "<", "end_date", "start_before_end"),
    ("schedule_sessions", "start_time", "<", "end_time", "start_before_end"),
    ("course_prerequisites", "course_id", "<>", "prereq_course_id", "no_self_prerequisite"),
)


def row_ref_columns(table: str) -> tuple[str, ...]:
    """Columns that identify a row in violation reports: the first column,
    or both key columns for the prerequisite edges."""
    if table == "course_prerequisites":
        return ("course_id", "prereq_course_id")
    return (SCHEMAS[table].fieldNames()[0],)

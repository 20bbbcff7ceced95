"""Courses entered twice under one code, merged into one without losing their history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.sources.parquet import Tables


def duplicate_courses(courses: DataFrame) -> DataFrame:
    """``(course_id, merged_into)`` for each course that shares its code with one of a lower id.

    Codes are the same if only case and surrounding blanks differ.
    """
    code = F.lower(F.trim("course_code")).alias("code")
    coded = courses.select("course_id", code)
    lowest = coded.groupBy("code").agg(F.min("course_id").alias("merged_into"))
    return coded.join(lowest, "code").where("course_id <> merged_into").select("course_id", "merged_into")


def renamed(table: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``table`` with every merged course in ``column`` replaced by the one that remains."""
    target = merged.select(F.col("course_id").alias(column), "merged_into")
    return table.join(target, column, "left").withColumn(column, F.coalesce("merged_into", column)).select(*table.columns)


def merge_courses(t: Tables, merged: DataFrame) -> dict[str, DataFrame]:
    """The three tables that the merge changes.  Rules that become equal are one, and a course
    that would require itself no longer does."""
    rules = renamed(renamed(t.course_prerequisites, "course_id", merged), "prereq_course_id", merged)
    return {
        "courses": t.courses.join(merged, "course_id", "left_anti").select(*t.courses.columns),
        "course_offerings": renamed(t.course_offerings, "course_id", merged),
        "course_prerequisites": rules.where("course_id <> prereq_course_id").distinct(),
    }


def merge_report(t: Tables, merged: DataFrame) -> DataFrame:
    """Each removed course with the number of offerings and of prerequisite rows that named it."""
    sides = F.explode(F.array_distinct(F.array("course_id", "prereq_course_id"))).alias("course_id")
    count = lambda df, name: df.groupBy("course_id").agg(F.count("*").alias(name))
    return (
        merged.join(count(t.course_offerings, "offerings"), "course_id", "left")
        .join(count(t.course_prerequisites.select(sides), "rules"), "course_id", "left")
        .select(
            "course_id", "merged_into", F.coalesce("offerings", F.lit(0)).alias("offerings_moved"),
            F.coalesce("rules", F.lit(0)).alias("prerequisites_moved"),
        )
    )

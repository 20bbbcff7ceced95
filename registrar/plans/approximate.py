"""Approximate statistics whose sketches merge across tasks.

Distinct students use HyperLogLog sketches built per offering and merged per
course and term, so only sketches cross the shuffle.  Grade quantiles use
Spark's mergeable quantile summaries.  Course totals for the top-k are exact
counts, pre-aggregated by offering, which meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.sources.parquet import Tables

HLL_LG_K = 14  # about 0.8% relative standard error


def approx_distinct_students(t: Tables, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct students per (term_id, course_id)."""
    sketches = (
        t.enrollments.where(F.col("student_id").isNotNull() & F.col("offering_id").isNotNull())
        .groupBy("offering_id")
        .agg(F.hll_sketch_agg("student_id", lg_k).alias("sketch"))
    )
    offerings = t.course_offerings.where(
        F.col("course_id").isNotNull() & F.col("term_id").isNotNull()
    ).select("offering_id", "term_id", "course_id")
    return (
        sketches.join(offerings, "offering_id")
        .groupBy("term_id", "course_id")
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
        .select(
            "term_id",
            "course_id",
            F.hll_sketch_estimate("sketch").cast("double").alias("students_estimate"),
        )
    )


def approx_grade_quantiles(t: Tables, accuracy: int = 10_000) -> DataFrame:
    """Graded completions per course with approximate median and p90."""
    graded = t.enrollments.where(
        (F.col("status") == "completed") & F.col("final_grade").isNotNull()
    ).select("offering_id", F.col("final_grade").cast("double").alias("grade"))
    offerings = t.course_offerings.where(F.col("course_id").isNotNull()).select(
        "offering_id", "course_id"
    )
    return (
        graded.join(offerings, "offering_id")
        .groupBy("course_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("graded"),
            F.percentile_approx("grade", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("course_id", "graded", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_top_courses(t: Tables, k: int = 20) -> DataFrame:
    """The k courses with the most enrolment rows over all terms."""
    per_offering = (
        t.enrollments.where(F.col("offering_id").isNotNull())
        .groupBy("offering_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    offerings = t.course_offerings.where(F.col("course_id").isNotNull()).select(
        "offering_id", "course_id"
    )
    return (
        per_offering.join(offerings, "offering_id")
        .groupBy("course_id")
        .agg(F.sum("n").cast("long").alias("rows_estimate"))
        .orderBy(F.col("rows_estimate").desc(), "course_id")
        .limit(k)
    )

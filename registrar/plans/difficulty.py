"""How hard courses grade, with the strength of their students taken into account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.session import materialize, passing_tables
from registrar.sources.parquet import Tables

#: The search ends once the squared, weighted error has fallen to this share of what it was.
LEFT_ERROR = 1e-18


def changes(pairs: DataFrame, state: DataFrame) -> DataFrame:
    """``state`` with the ``change`` of each course's equation for the ``step`` of all eases.

    Every step would send all courses to every task if Spark took them for small, so they
    are shuffled to the pairs.  Pairs in order of their courses take less room on the way.
    """
    moved = pairs.join(state.select("course_id", "step").hint("merge"), "course_id")
    own = Window.partitionBy("student_id")
    share = F.sum(F.col("n") * F.col("step")).over(own) / (F.sum("n").over(own) + 1)
    taken = moved.select("course_id", "n", share.alias("share")).groupBy("course_id").agg(F.sum(F.col("n") * F.col("share")).alias("taken"))
    change = (F.col("completions") + 1) * F.col("step") - F.col("taken")
    return state.join(taken.hint("merge"), "course_id").withColumn("change", change).drop("taken")


def course_difficulty(t: Tables) -> DataFrame:
    """``(course_id, completions, adjusted_grade)``: the grade an average student may expect.

    A grade is taken as the mean of all plus a student's strength plus a course's ease.  The
    strengths and eases are those with the least sum of squared errors and of their own squares,
    which leaves few completions close to the mean.  Strengths follow from eases, so only the
    equations of the eases are solved, by conjugate gradients.  A step is a sum by student and
    one by course over the pairs of both.
    """
    courses = t.courses.select("course_id")
    offerings = t.course_offerings.select("offering_id", "course_id").join(courses, "course_id", "left_semi")
    spark = offerings.sparkSession
    with passing_tables(spark, "course-difficulty") as store:
        pairs = store(
            t.enrollments.where("status = 'completed' and final_grade is not null and student_id is not null")
            .dropDuplicates(["enrollment_id"]).join(offerings, "offering_id")
            .groupBy("student_id", "course_id").agg(F.count("*").alias("n"), F.sum("final_grade").cast("double").alias("grades"))
        )
        mean = pairs.agg(F.sum("grades") / F.sum("n")).first()[0] or 0.0
        above = F.sum(F.col("grades") - mean * F.col("n"))
        students = pairs.groupBy("student_id").agg((F.sum("n") + 1).alias("weight"), above.alias("above"))
        pairs = store(pairs.join(students, "student_id").select(
            "student_id", "course_id", "n", "weight", (F.col("grades") - mean * F.col("n")).alias("own"), "above"
        ).sortWithinPartitions("course_id", "student_id"))
        # What a course's grades have above the mean, less what its students have anywhere.
        error = F.sum(F.col("own") - F.col("n") * F.col("above") / F.col("weight"))
        state = store(
            pairs.groupBy("course_id").agg(F.sum("n").alias("completions"), error.alias("error"))
            .withColumn("ease", F.lit(0.0)).withColumn("step", F.col("error") / (F.col("completions") + 1))
        )
        size = F.coalesce(F.sum(F.col("error") * F.col("error") / (F.col("completions") + 1)), F.lit(0.0))
        left = start = state.agg(size).first()[0]
        while left > LEFT_ERROR * start:
            moved = store(changes(pairs, state))
            length = left / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
            moved = moved.select(
                "course_id", "completions", (F.col("error") - length * F.col("change")).alias("error"),
                (F.col("ease") + length * F.col("step")).alias("ease"), "step",
            )
            before, left = left, moved.agg(size).first()[0]
            state = moved.withColumn("step", F.col("error") / (F.col("completions") + 1) + left / before * F.col("step"))
        return materialize(
            state.select("course_id", "completions", (mean + F.col("ease")).alias("adjusted_grade")), "course-difficulty"
        )

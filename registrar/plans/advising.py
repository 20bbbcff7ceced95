"""What students may take next, whether prerequisites help, and who stays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.numeric import percent_2dp
from registrar.plans.steps import CURRENT_STATUSES, passed_courses
from registrar.schema import PASS_MARK
from registrar.sources.parquet import Tables


def course_eligibility(t: Tables) -> DataFrame:
    """``(student_id, course_id, prerequisites)``: courses whose prerequisites a student has all
    passed, without having passed the course itself.

    Students are never paired with all courses: each pass is matched with the courses that
    ask for it, and a course is open once the matches are as many as its prerequisites.
    """
    rules = t.course_prerequisites.select("course_id", "prereq_course_id").distinct()
    needed = rules.groupBy("course_id").agg(F.count("*").alias("prerequisites"))
    passed = passed_courses(t)
    matches = (
        passed.withColumnRenamed("course_id", "prereq_course_id").join(rules, "prereq_course_id")
        .groupBy("student_id", "course_id").agg(F.count("*").alias("met"))
    )
    return (
        matches.join(needed, "course_id").where("met = prerequisites")
        .join(t.courses.select("course_id"), "course_id", "left_semi")
        .join(t.students.select("student_id"), "student_id", "left_semi")
        .join(passed, ["student_id", "course_id"], "left_anti")
        .select("student_id", "course_id", "prerequisites")
    )


def prerequisite_effect(t: Tables) -> DataFrame:
    """Pass rates of each course with and without its prerequisite, one row per rule.

    An attempt is prepared if the student had passed the prerequisite in a term that
    started earlier.  Only the first pass of a course matters for that, so each attempt meets
    one row per rule, however often the prerequisite was taken.
    """
    terms = t.terms.select("term_id", "start_date")
    offerings = t.course_offerings.select("offering_id", "course_id", "term_id").join(terms, "term_id")
    attempts = (
        t.enrollments.where("status = 'completed' and final_grade is not null and student_id is not null")
        .dropDuplicates(["enrollment_id"])
        .join(offerings, "offering_id")
        .select("student_id", "course_id", "start_date", (F.col("final_grade") >= PASS_MARK).alias("passes"))
    )
    first_pass = attempts.where("passes").groupBy("student_id", F.col("course_id").alias("prereq_course_id")).agg(
        F.min("start_date").alias("passed_on")
    )
    rules = t.course_prerequisites.where("course_id <> prereq_course_id").select("course_id", "prereq_course_id").distinct()
    prepared = F.coalesce(F.col("passed_on") < F.col("start_date"), F.lit(False))
    judged = attempts.join(rules, "course_id").join(first_pass, ["student_id", "prereq_course_id"], "left").withColumn("prepared", prepared)
    counts = judged.groupBy("course_id", "prereq_course_id").agg(
        F.count_if("prepared").alias("prepared_attempts"), F.count_if(F.col("prepared") & F.col("passes")).alias("prepared_passes"),
        F.count_if(~F.col("prepared")).alias("unprepared_attempts"), F.count_if(~F.col("prepared") & F.col("passes")).alias("unprepared_passes"),
    )
    rate = lambda kind: percent_2dp(F.col(f"{kind}_passes"), F.nullif(F.col(f"{kind}_attempts"), F.lit(0))).alias(f"{kind}_pass_pct")
    return counts.select(
        "course_id", "prereq_course_id", "prepared_attempts", rate("prepared"), "unprepared_attempts", rate("unprepared")
    )


def student_retention(t: Tables) -> DataFrame:
    """Cohorts by first active term, and how many of each are active in every later term.

    A student's terms are gathered in one short list, so enrolments are shuffled once.
    Terms are few; joining them with each other fills the cells without students.
    """
    when = F.struct("start_date", "term_id")
    terms = t.terms.select(when.alias("term"))
    offerings = t.course_offerings.select("offering_id", "term_id").join(t.terms.select("term_id", "start_date"), "term_id")
    rows = t.enrollments.where(F.col("status").isin(*CURRENT_STATUSES) & F.col("student_id").isNotNull())
    active = rows.select("student_id", "offering_id").join(offerings, "offering_id").groupBy("student_id").agg(
        F.collect_set(when).alias("terms")
    )
    cells = active.select(F.array_min("terms").alias("entry"), F.explode("terms").alias("term")).groupBy("entry", "term").agg(
        F.count("*").alias("active_students")
    )
    cohorts = cells.where("entry = term").select("entry", F.col("active_students").alias("cohort_size"))
    grid = cohorts.join(terms, F.col("term") >= F.col("entry"))
    return grid.join(cells, ["entry", "term"], "left").select(
        F.col("entry.term_id").alias("entry_term_id"), F.col("term.term_id").alias("term_id"),
        "cohort_size", F.coalesce("active_students", F.lit(0)).alias("active_students"),
    )

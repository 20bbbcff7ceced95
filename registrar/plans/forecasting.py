"""Predictions learned from earlier terms: pass chance, drop risk and course
demand.

Features come only from terms that start before the latest term: smoothed
per-student and per-course pass and drop rates and mean grades.  They are
keyed aggregations joined back to the rows, and the models are Spark ML
logistic regressions, so training and scoring stay distributed.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.plans import steps
from registrar.schema import PASS_MARK
from registrar.session import materialize
from registrar.sources.parquet import Tables

PRIOR_WEIGHT = 5.0  # pseudo-rows pulling a sparse rate toward the overall rate


def _rows_with_term(t: Tables) -> DataFrame:
    """Enrolment rows once per enrollment_id, with the offering's course and whether the
    term is the latest or starts before it.  Rates, training and scoring all read the
    rows, so they are stored."""
    latest = steps.latest_term(t.terms).select(
        F.col("start_date").alias("_latest_start"), F.col("term_id").alias("_latest_id")
    )
    terms = t.terms.select("term_id", "start_date")
    offerings = t.course_offerings.select("offering_id", "course_id", "term_id")
    rows = (
        t.enrollments.dropDuplicates(["enrollment_id"])
        .join(offerings, "offering_id")
        .join(terms, "term_id", "left")
        .crossJoin(F.broadcast(latest))
        .withColumn("_earlier", F.col("start_date") < F.col("_latest_start"))
        .withColumn("_latest", F.col("term_id") == F.col("_latest_id"))
    )
    used = rows.where("_earlier or _latest").select(
        "enrollment_id", "student_id", "course_id", "status", "final_grade", "_earlier", "_latest"
    )
    return materialize(used, "enrollments-with-term")


def _rate_features(history: DataFrame, label: str) -> tuple[DataFrame, DataFrame, float]:
    """Hits and rows per student and per course, and the overall rate."""
    overall = history.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0
    hits, rows = F.sum(F.col(label).cast("double")), F.count(F.lit(1))
    per_student = history.groupBy("student_id").agg(hits.alias("_student_hits"), rows.alias("_student_rows"))
    per_course = history.groupBy("course_id").agg(hits.alias("_course_hits"), rows.alias("_course_rows"))
    return per_student, per_course, overall


def _featurize(
    rows: DataFrame, per_student: DataFrame, per_course: DataFrame, prefix: str, overall: float, label: str | None = None
) -> DataFrame:
    """Add smoothed rates.  With ``label``, a row's own label is taken out of its rates."""
    own_hit = F.col(label).cast("double") if label else F.lit(0.0)
    own_row = F.lit(1 if label else 0)

    def rate(of: str) -> F.Column:
        hits = F.coalesce(F.col(f"_{of}_hits") - own_hit, F.lit(0.0))
        total = F.coalesce(F.col(f"_{of}_rows") - own_row, F.lit(0))
        return (hits + PRIOR_WEIGHT * overall) / (total + PRIOR_WEIGHT)

    return rows.join(per_student, "student_id", "left").join(per_course, "course_id", "left").withColumns(
        {
            f"{prefix}_student": rate("student"),
            f"{prefix}_course": rate("course"),
            f"{prefix}_student_n": F.log1p(F.coalesce(F.col("_student_rows") - own_row, F.lit(0))),
        }
    )


def _fit_and_score(train: DataFrame, score: DataFrame, features: list[str], label: str, out: str) -> DataFrame:
    if train.isEmpty():  # nothing to learn from: no outcome is likelier than the other
        return score.select("enrollment_id", F.lit(0.5).alias(out))
    assembler = VectorAssembler(inputCols=features, outputCol="_x")
    model = LogisticRegression(featuresCol="_x", labelCol=label, maxIter=50, regParam=0.01).fit(
        assembler.transform(train.withColumn(label, F.col(label).cast("double")))
    )
    scored = model.transform(assembler.transform(score))
    return scored.select("enrollment_id", vector_to_array("probability")[1].alias(out))


def pass_probability(t: Tables, pass_mark: int = PASS_MARK) -> DataFrame:
    """Chance that each latest-term enrolled row passes."""
    rows = _rows_with_term(t)
    graded = rows.where((F.col("status") == "completed") & F.col("final_grade").isNotNull()).withColumn(
        "_passed", F.col("final_grade") >= pass_mark
    )
    history = graded.where(F.col("_earlier"))
    per_student, per_course, overall = _rate_features(history, "_passed")
    features = ["pass_student", "pass_student_n", "pass_course"]
    train = _featurize(history, per_student, per_course, "pass", overall, "_passed")
    score = _featurize(
        rows.where(F.col("_latest") & (F.col("status") == "enrolled")), per_student, per_course, "pass", overall
    )
    return _fit_and_score(train, score, features, "_passed", "p_pass")


def drop_risk(t: Tables) -> DataFrame:
    """Chance that each latest-term enrolment is dropped."""
    rows = _rows_with_term(t)
    decided = rows.where(F.col("status").isin("completed", "dropped")).withColumn(
        "_dropped", F.col("status") == "dropped"
    )
    history = decided.where(F.col("_earlier"))
    per_student, per_course, overall = _rate_features(history, "_dropped")
    features = ["drop_student", "drop_student_n", "drop_course"]
    train = _featurize(history, per_student, per_course, "drop", overall, "_dropped")
    score = _featurize(
        rows.where(F.col("_latest") & F.col("status").isin("enrolled", "completed", "dropped")),
        per_student,
        per_course,
        "drop",
        overall,
    )
    return _fit_and_score(train, score, features, "_dropped", "p_drop")


def _course_term_counts(t: Tables) -> DataFrame:
    """Enrolment rows per course and term (repeats counting), with the
    term's order by start date."""
    per_offering = (
        t.enrollments.where(F.col("offering_id").isNotNull())
        .groupBy("offering_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    offered = t.course_offerings.where(F.col("course_id").isNotNull()).select(
        "offering_id", "course_id", "term_id"
    ).join(t.terms.select("term_id", "start_date", season(F.col("name")).alias("season")), "term_id")
    return (
        offered.join(per_offering, "offering_id", "left")
        .groupBy("course_id", "term_id", "start_date", "season")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("double").alias("rows"))
    )


def season(name):
    """The season word of a term name such as '2025 Fall' or '2025 Summer
    Session II', lower-cased."""
    return F.lower(F.try_element_at(F.split(F.trim(name), r"\s+"), F.lit(2)))


def _candidates(history: DataFrame, target_season) -> DataFrame:
    """Per course, forecasts from its earlier terms: the median (which
    minimises absolute error), the mean, the last value, exponentially
    weighted means, and the mean and last value of the
    terms of the target's season (the overall mean when there are none)."""
    w = Window.partitionBy("course_id").orderBy(F.col("start_date").desc())
    same = F.col("season") == F.lit(target_season)
    ranked = history.withColumn("_age", F.row_number().over(w) - 1).withColumn(
        "_season_age",
        F.row_number().over(Window.partitionBy("course_id", same).orderBy(F.col("start_date").desc())) - 1,
    )
    aggs = [
        F.avg("rows").alias("mean"),
        F.median("rows").alias("median"),
        F.max(F.when(F.col("_age") == 0, F.col("rows"))).alias("last"),
        F.avg(F.when(same, F.col("rows"))).alias("_season_mean"),
        F.max(F.when(same & (F.col("_season_age") == 0), F.col("rows"))).alias("_season_last"),
    ]
    for alpha in (0.3, 0.5, 0.7):
        weight = F.pow(F.lit(1 - alpha), F.col("_age"))
        aggs.append((F.sum(weight * F.col("rows")) / F.sum(weight)).alias(f"ewm_{int(alpha * 10)}"))
    return (
        ranked.groupBy("course_id")
        .agg(*aggs)
        .withColumn("season_mean", F.coalesce("_season_mean", "mean"))
        .withColumn("season_last", F.coalesce("_season_last", "mean"))
        .drop("_season_mean", "_season_last")
    )


CANDIDATES = ("median", "mean", "last", "ewm_3", "ewm_5", "ewm_7", "season_mean", "season_last")


def course_demand_forecast(t: Tables) -> DataFrame:
    """Predicted latest-term enrolment rows per course offered before.

    Each candidate forecaster is backtested on the term before the latest
    (using only terms before that), and the one with the lowest mean
    absolute error there forecasts the latest term from all earlier terms.
    """
    counts = _course_term_counts(t)
    # The two latest terms by start date (the latest one as the reports pick it).
    latest = steps.latest_term(t.terms).select("term_id", "start_date", season(F.col("name")).alias("season")).first()
    if latest is None:
        return counts.limit(0).select("course_id", F.lit(0.0).alias("predicted_rows"))
    latest_start, latest_season = latest["start_date"], latest["season"]
    previous = (
        t.terms.where(F.col("start_date") < F.lit(latest_start))
        .orderBy(F.col("start_date").desc(), F.col("term_id").desc())
        .select("start_date", season(F.col("name")).alias("season"))
        .first()
    )
    earlier = counts.where(F.col("start_date") < F.lit(latest_start))
    choice = "median"
    if previous is not None:
        previous_start = previous["start_date"]
        back_hist = counts.where(F.col("start_date") < F.lit(previous_start))
        actual = counts.where(F.col("start_date") == F.lit(previous_start)).groupBy("course_id").agg(
            F.sum("rows").alias("actual")
        )
        errors = _candidates(back_hist, previous["season"]).join(actual, "course_id").agg(
            *[F.avg(F.abs(F.col(c) - F.col("actual"))).alias(c) for c in CANDIDATES]
        ).first()
        if errors is not None and errors[0] is not None:
            choice = min(CANDIDATES, key=lambda c: errors[c])
    latest_courses = counts.where(F.col("term_id") == F.lit(latest["term_id"])).select("course_id").distinct()
    return (
        _candidates(earlier, latest_season)
        .join(latest_courses, "course_id")
        .select("course_id", F.greatest(F.col(choice), F.lit(0.0)).cast("double").alias("predicted_rows"))
    )

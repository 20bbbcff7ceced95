"""Held-out quality of the prediction jobs on the latest term."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from registrar.plans import forecasting, steps
from registrar.sources.parquet import read_tables


def _latest_rows(t):
    term = steps.latest_term(t.terms).first()["term_id"]
    offerings = t.course_offerings.where(F.col("term_id") == term).select("offering_id")
    return t.enrollments.dropDuplicates(["enrollment_id"]).join(offerings, "offering_id")


def test_drop_risk_ranks_drops_first(spark, sf001):
    t = read_tables(spark, sf001)
    scored = forecasting.drop_risk(t)
    assert scored.where((F.col("p_drop") < 0) | (F.col("p_drop") > 1)).count() == 0
    labels = _latest_rows(t).select("enrollment_id", (F.col("status") == "dropped").cast("double").alias("y"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_drop", labelCol="y").evaluate(scored.join(labels, "enrollment_id"))
    assert auc >= 0.56


def test_pass_probability_on_latest_graded_completions(spark, sf001):
    t = read_tables(spark, sf001)
    latest = _latest_rows(t)
    graded = latest.where((F.col("status") == "completed") & F.col("final_grade").isNotNull())
    # Score the graded rows as if they were still enrolled; other latest rows are hidden.
    relabelled = (
        t.enrollments.dropDuplicates(["enrollment_id"])
        .join(graded.select("enrollment_id", F.lit(True).alias("_g")), "enrollment_id", "left")
        .withColumn(
            "status",
            F.when(F.col("_g"), F.lit("enrolled"))
            .when(F.col("status") == "enrolled", F.lit("hidden"))
            .otherwise(F.col("status")),
        )
        .drop("_g")
    )
    scored = forecasting.pass_probability(t.replace(enrollments=relabelled))
    labels = graded.select("enrollment_id", (F.col("final_grade") >= 60).cast("double").alias("y"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_pass", labelCol="y").evaluate(scored.join(labels, "enrollment_id"))
    assert auc >= 0.65


def test_demand_forecast_is_no_worse_than_the_mean(spark, sf001):
    t = read_tables(spark, sf001)
    counts = forecasting._course_term_counts(t)
    latest = steps.latest_term(t.terms).first()
    actual = counts.where(F.col("term_id") == latest["term_id"]).groupBy("course_id").agg(F.sum("rows").alias("a"))
    mean = counts.where(F.col("start_date") < F.lit(latest["start_date"])).groupBy("course_id").agg(F.avg("rows").alias("m"))
    joined = forecasting.course_demand_forecast(t).join(actual, "course_id").join(mean, "course_id")
    model_mae, mean_mae = joined.agg(
        F.avg(F.abs(F.col("predicted_rows") - F.col("a"))), F.avg(F.abs(F.col("m") - F.col("a")))
    ).first()
    assert joined.where(F.col("predicted_rows") < 0).count() == 0
    assert model_mae <= mean_mae + 1e-9

"""Structured Streaming jobs over the registration request stream.

Requests arrive as Parquet files in arrival order.  Every query keeps its
progress in a checkpoint folder, so a stopped query restarts where it left
off without losing or repeating a micro-batch.

* ``follow_requests`` keeps the earliest delivery of each request in keyed state, which
  Spark stores with the checkpoint.  No watermark drops late rows: a request counts however
  late it arrives.  Requests that a micro-batch changes go to a log, and a batch replayed
  after a crash logs the same rows again, which changes nothing.
* A late request can change the numbering of added enrolments and reject a
  whole batch.  So the enrolment table is worked out from the log when the
  stream has caught up, not after every micro-batch.  Seat counts need no
  numbering; they follow each micro-batch for the latest term's offerings alone.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.plans import requests as batch
from registrar.plans import steps
from registrar.schema import SCHEMAS
from registrar.sources.parquet import Tables, table_path


def read_request_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The registration_requests table of ``folder`` as a stream with its
    declared schema.  A table stored as one file is read through its folder
    with a file-name filter."""
    path = table_path(folder, "registration_requests")
    reader = spark.readStream.schema(SCHEMAS["registration_requests"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        return reader.parquet(folder)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def request_volume_windows(spark: SparkSession, folder: str, state_dir: str) -> DataFrame:
    """Hourly request counts per channel by submission time; each request counts
    once, as its earliest delivery, and late ones in their own hour."""
    hour = F.window("submitted_at", "1 hour").start.alias("window_start")
    counts = follow_requests(spark, folder, state_dir).groupBy(hour, "channel").agg(F.count("*").alias("requests"))
    return counts.select("window_start", "channel", "requests")


def _add_version(df: DataFrame, root: str, epoch: int) -> None:
    """Store a result as it stands after a micro-batch, beside the earlier ones."""
    df.withColumn("epoch", F.lit(epoch)).write.mode("append").parquet(root)


def _stored(spark: SparkSession, root: str) -> DataFrame | None:
    """What was written under ``root``, or None when nothing has been yet."""
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return None


def _last_version(spark: SparkSession, root: str, key: list[str]) -> DataFrame | None:
    """The newest result under ``root``; a replayed micro-batch stored its rows twice."""
    versions = _stored(spark, root)
    if versions is None:
        return None
    last = versions.agg(F.max("epoch")).first()[0]
    return versions.where(F.col("epoch") == F.lit(last)).drop("epoch").dropDuplicates(key)


def follow_requests(
    spark: SparkSession,
    folder: str,
    state_dir: str,
    after_batch: Callable[[DataFrame, int], None] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the stream to its present end and return each request once, as its
    earliest delivery.  ``after_batch`` gets the same after every micro-batch.

    The earliest delivery of every request is kept in the query's keyed state.  A micro-batch
    updates only the requests in it and logs them, without reading what was logged before.
    """
    root = os.path.join(state_dir, "requests")

    def take(df: DataFrame, epoch: int) -> None:
        df.write.mode("append").parquet(root)
        if after_batch is not None:
            after_batch(batch.first_deliveries(df.sparkSession.read.parquet(root)), epoch)

    query = (
        batch.first_deliveries(read_request_stream(spark, folder, files_per_batch))
        .writeStream.outputMode("update").foreachBatch(take)
        .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    logged = _stored(spark, root)
    if logged is None:
        return spark.createDataFrame([], SCHEMAS["registration_requests"])
    return batch.first_deliveries(logged)


def stream_apply(t: Tables, state_dir: str) -> DataFrame:
    """Apply the request stream to the enrolment table.

    The new table and the quarantine, every request held back with its reason,
    are written to a new folder under ``state_dir`` each time.
    """
    spark = t.spark
    log = follow_requests(spark, t.folder, state_dir)
    target = os.path.join(state_dir, f"applied-{uuid.uuid4().hex[:12]}")
    batch.judged_requests(t.replace(registration_requests=log)).write.parquet(f"{target}/judged")
    judged = spark.read.parquet(f"{target}/judged")
    batch.quarantined(judged).write.parquet(f"{target}/quarantine")
    batch.apply_requests(t.enrollments, batch.accepted_events(judged)).write.parquet(f"{target}/enrollments")
    return spark.read.parquet(f"{target}/enrollments")


def seat_counts(t: Tables, enrollments: DataFrame) -> DataFrame:
    """Enrolled rows per latest-term offering, with capacity, zeros included."""
    offerings = steps.latest_offerings(t).select("offering_id", "capacity")
    taken = steps.seats_taken(offerings, enrollments)
    return offerings.join(taken, "offering_id").select(
        "offering_id", "capacity", F.col("enrolled_now").cast("long")
    )


def _seats_after(t: Tables, log: DataFrame) -> DataFrame:
    """Seat counts with the logged requests applied to the latest term's offerings."""
    latest = steps.latest_offerings(t).select("offering_id")
    events = batch.accepted_events(batch.judged_requests(t.replace(registration_requests=log)))
    own = [df.join(latest, "offering_id", "left_semi").select(*df.columns) for df in (t.enrollments, events)]
    return seat_counts(t, batch.apply_requests(*own))


def live_seat_counts(t: Tables, state_dir: str, alerts_dir: str | None = None) -> DataFrame:
    """Seat counts kept current: stored after each micro-batch of requests, and
    in ``alerts_dir`` those of full offerings.  Returns the newest counts."""
    root = os.path.join(state_dir, "seat_counts")

    def publish(log: DataFrame, epoch: int) -> None:
        _add_version(_seats_after(t, log), root, epoch)
        if alerts_dir is not None:
            _add_version(full_offerings(_last_version(t.spark, root, ["offering_id"])), alerts_dir, epoch)

    log = follow_requests(t.spark, t.folder, state_dir, publish)
    counts = _last_version(t.spark, root, ["offering_id"])
    return _seats_after(t, log) if counts is None else counts


def full_offerings(counts: DataFrame) -> DataFrame:
    return counts.where(F.col("enrolled_now") >= F.col("capacity"))


def capacity_alerts(t: Tables, state_dir: str) -> DataFrame:
    """Latest-term offerings whose enrolled count reaches capacity, stored
    after each micro-batch."""
    return full_offerings(live_seat_counts(t, state_dir, os.path.join(state_dir, "alerts")))

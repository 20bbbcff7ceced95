"""Incoming registration requests: deduplication, validation and applying
them to the enrolment table.

Applying batches in order looks sequential, but each (offering, student) key
evolves on its own: the first event for an absent key adds one row; later
inserts are ignored; every upsert overwrites status and grade on all rows of
the key.  So after any run of batches a key ends with the values of its last
upsert, or, when it had no row before, with those of its first event.  The
only cross-key effects are the rejection of an upsert batch that repeats a
key and the numbering of added rows, which are a grouped count and a
distributed numbering.  The whole apply is therefore a handful of keyed
aggregations and joins, with no loop over batches and no hot key: the
campus-wide offering spreads over its many students.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions.numeric import grade_text_fits, parse_grade_text
from registrar.operators.numbering import next_id_after, number_rows
from registrar.schema import SCHEMAS, STATUSES
from registrar.session import materialize
from registrar.sources.parquet import Tables

KEY = ["offering_id", "student_id"]
ENROLLMENT_COLUMNS = SCHEMAS["enrollments"].fieldNames()


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest-received delivery.

    A min over a struct led by received_at is a partial aggregation, so a
    request delivered many times is combined before the shuffle; ties are
    identical copies and the struct order breaks them deterministically.
    """
    cols = requests.columns
    rest = [c for c in cols if c not in ("request_id", "received_at")]
    return (
        requests.groupBy("request_id")
        .agg(F.min(F.struct("received_at", *rest)).alias("_r"))
        .select("request_id", "_r.*")
        .select(*cols)
    )


def late_request_report(t: Tables, threshold_seconds: int = 3600) -> DataFrame:
    """Requests received more than ``threshold_seconds`` after submission."""
    micros = F.timestamp_diff("MICROSECOND", F.col("submitted_at"), F.col("received_at"))
    return (
        first_deliveries(t.registration_requests)
        .where(micros > threshold_seconds * 1_000_000)
        .select(
            "request_id",
            "batch_id",
            "submitted_at",
            "received_at",
            F.call_function("div", micros, F.lit(1_000_000)).cast("long").alias("delay_seconds"),
        )
    )


def normalized_status(status: Column) -> Column:
    return F.lower(F.trim(status))


def judged_requests(t: Tables) -> DataFrame:
    """First deliveries with a normalized status, parsed grade and ``reason``
    (NULL when the request may be applied)."""
    req = first_deliveries(t.registration_requests)
    students = t.students.select("student_id", F.lit(True).alias("_student"))
    offerings = t.course_offerings.select("offering_id", F.lit(True).alias("_offering"))
    judged = (
        req.join(students, "student_id", "left")
        .join(offerings, "offering_id", "left")
        .withColumn("status_norm", normalized_status(F.col("status")))
        .withColumn("grade", parse_grade_text(F.col("grade_text")))
        .withColumn(
            "reason",
            F.when(
                F.col("student_id").isNull() | F.col("_student").isNull(), "unknown_student"
            )
            .when(F.col("_offering").isNull(), "unknown_offering")
            .when(~F.col("status_norm").isin(list(STATUSES)), "bad_status")
            .when(~grade_text_fits(F.col("grade_text")), "bad_grade"),
        )
        .drop("_student", "_offering")
    )
    # Rejected batches are found from the judged rows, so these are stored instead of judged twice.
    judged = materialize(judged, "judged-requests")
    rejected = (
        judged.where(F.col("reason").isNull() & (F.col("request_kind") == "upsert"))
        .groupBy("batch_id", *KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("batch_id", F.lit(True).alias("_rejected"))
        .distinct()
    )
    return (
        judged.join(rejected, "batch_id", "left")
        .withColumn(
            "reason",
            F.coalesce(
                F.col("reason"),
                F.when(
                    F.col("_rejected") & (F.col("request_kind") == "upsert"), "rejected_batch"
                ),
            ),
        )
        .drop("_rejected")
    )


def quarantined(judged: DataFrame) -> DataFrame:
    """The judged requests that must be held back, with the first failing reason."""
    return judged.where(F.col("reason").isNotNull()).select("request_id", "batch_id", "reason")


def request_quarantine(t: Tables) -> DataFrame:
    return quarantined(judged_requests(t))


def dedup_enrollments(enrollments: DataFrame) -> DataFrame:
    """One row per enrollment_id; rows sharing an id are identical copies."""
    return enrollments.dropDuplicates(["enrollment_id"])


def apply_requests(enrollments: DataFrame, events: DataFrame) -> DataFrame:
    """Apply accepted request events to an enrolment table.

    ``events`` holds batch_id, request_id, request_kind, offering_id,
    student_id, status and final_grade of accepted requests of any number of
    batches.  Returns the new table, one row per enrollment_id.
    """
    base = dedup_enrollments(enrollments)
    value = F.struct("batch_id", "request_id", "status", "final_grade")
    per_key = events.groupBy(*KEY).agg(
        F.min(value).alias("first"),
        F.max(F.when(F.col("request_kind") == "upsert", value)).alias("last_upsert"),
    )
    present = (
        base.where(F.col("offering_id").isNotNull() & F.col("student_id").isNotNull())
        .select(*KEY)
        .distinct()
        .withColumn("_present", F.lit(True))
    )
    keyed = per_key.join(present, KEY, "left")
    updates = keyed.where(F.col("_present") & F.col("last_upsert").isNotNull()).select(
        *KEY,
        F.lit(True).alias("_updated"),
        F.col("last_upsert.status").alias("_status"),
        F.col("last_upsert.final_grade").alias("_grade"),
    )
    has_upsert = F.col("last_upsert").isNotNull()
    adds = keyed.where(F.col("_present").isNull()).select(
        *KEY,
        F.col("first.batch_id").alias("batch_id"),
        F.col("first.request_id").alias("request_id"),
        F.when(has_upsert, F.col("last_upsert.status"))
        .otherwise(F.col("first.status"))
        .alias("status"),
        F.when(has_upsert, F.col("last_upsert.final_grade"))
        .otherwise(F.col("first.final_grade"))
        .alias("final_grade"),
    )
    added = number_rows(
        adds, ["batch_id", "request_id"], "enrollment_id", next_id_after(enrollments, "enrollment_id")
    ).select(*ENROLLMENT_COLUMNS)
    kept = base.join(updates, KEY, "left").select(
        "enrollment_id",
        "offering_id",
        "student_id",
        F.when(F.col("_updated"), F.col("_status")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("_updated"), F.col("_grade"))
        .otherwise(F.col("final_grade"))
        .cast("decimal(5,2)")
        .alias("final_grade"),
    )
    return kept.unionByName(added.withColumn("final_grade", F.col("final_grade").cast("decimal(5,2)")))


def accepted_events(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull()).select(
        "batch_id",
        "request_id",
        "request_kind",
        *KEY,
        F.col("status_norm").alias("status"),
        F.col("grade").alias("final_grade"),
    )


def registration_batch_apply(t: Tables) -> DataFrame:
    """All request batches applied to the enrolment table, in batch order."""
    return apply_requests(t.enrollments, accepted_events(judged_requests(t)))


PROGRESS_SCHEMA = "step INT, last_batch BIGINT, snapshot STRING"


def _read_or_none(reader) -> DataFrame | None:
    try:
        return reader()
    except AnalysisException:
        return None


def apply_batches_resumable(t: Tables, state_dir: str, batches_per_step: int | None = None) -> str:
    """Apply request batches step by step, keeping progress in ``state_dir``.

    Each start judges the requests anew, so batches that came since the last one
    are found.  Each step applies the batches after the last applied one (all of
    them, or ``batches_per_step``) to the latest snapshot, writes the new enrolment
    snapshot and the step's quarantine to new folders, and only then appends
    a progress record with the last applied batch_id.  A restart reads the
    newest record and resumes after it, so no batch is applied twice.
    Returns the final snapshot path.
    """
    spark = t.spark
    progress_dir = f"{state_dir}/progress"
    run = uuid.uuid4().hex[:12]  # a stopped run may have left half-written folders
    progress = _read_or_none(lambda: spark.read.schema(PROGRESS_SCHEMA).json(progress_dir))
    latest = None if progress is None else progress.orderBy(F.col("step").desc()).first()
    step, last_batch, snapshot = (0, None, None) if latest is None else latest
    judged = judged_requests(t)
    if last_batch is not None:
        judged = judged.where(F.col("batch_id") > last_batch)
    judged.write.parquet(f"{state_dir}/judged-{run}")
    judged = spark.read.parquet(f"{state_dir}/judged-{run}")
    while True:
        ahead = judged if last_batch is None else judged.where(F.col("batch_id") > last_batch)
        batches = ahead.select("batch_id")
        if batches_per_step:
            batches = batches.distinct().orderBy("batch_id").limit(batches_per_step)
        until = batches.agg(F.max("batch_id")).first()[0]
        if until is None:
            break
        chunk = ahead.where(F.col("batch_id") <= until)
        current = spark.read.parquet(snapshot) if snapshot else t.enrollments
        step, last_batch, snapshot = step + 1, until, f"{state_dir}/enrollments-{step + 1:05d}-{run}"
        apply_requests(current, accepted_events(chunk)).write.parquet(snapshot)
        quarantined(chunk).write.parquet(f"{state_dir}/quarantine-{step:05d}-{run}")
        spark.createDataFrame([(step, until, snapshot)], PROGRESS_SCHEMA).coalesce(1).write.mode(
            "append"
        ).json(progress_dir)
    if snapshot is None:
        snapshot = f"{state_dir}/enrollments-00000-{run}"
        dedup_enrollments(t.enrollments).write.parquet(snapshot)
    return snapshot


# Single-batch table changes ---------------------------------------------------


def insert_ignore_enrollments(t: Tables) -> DataFrame:
    """Insert-kind requests whose pair is not enrolled yet, ignoring conflicts.

    The batch is ordered by batch_id, request_id; a pair already present, or
    taken by an earlier request, is skipped; a pair with a NULL never
    conflicts.  No other check is made.
    """
    req = first_deliveries(t.registration_requests).where(F.col("request_kind") == "insert")
    has_key = F.col("offering_id").isNotNull() & F.col("student_id").isNotNull()
    winners = (
        req.where(has_key)
        .groupBy(*KEY)
        .agg(F.min(F.struct("batch_id", "request_id", "status")).alias("_w"))
        .select(*KEY, "_w.*")
    )
    existing = t.enrollments.where(has_key).select(*KEY).distinct()
    fresh = winners.join(existing, KEY, "left_anti").unionByName(
        req.where(~has_key).select(*KEY, "batch_id", "request_id", "status")
    )
    return number_rows(
        fresh,
        ["batch_id", "request_id"],
        "enrollment_id",
        next_id_after(t.enrollments, "enrollment_id"),
    ).select("request_id", "enrollment_id", "offering_id", "student_id", "status")


class RepeatedKeyError(ValueError):
    """An upsert batch names one (offering, student) pair twice."""


def default_upsert_batch(t: Tables) -> int | None:
    row = (
        t.registration_requests.where(F.col("request_kind") == "upsert")
        .agg(F.min("batch_id").alias("b"))
        .first()
    )
    return None if row is None else row["b"]


def upsert_enrollments(t: Tables, batch_id: int | None = None) -> DataFrame:
    """Apply one upsert batch: update status and grade of enrolments with the
    request's pair, insert the others.  Raises RepeatedKeyError when two
    requests of the batch share a pair."""
    if batch_id is None:
        batch_id = default_upsert_batch(t)
    # A request belongs to the batch of its earliest delivery alone.  Only requests delivered in
    # the batch, and enrolments of their pairs, are looked at further; both are few, and are stored.
    delivered = t.registration_requests.where(F.col("batch_id") == batch_id).select("request_id").distinct()
    copies = t.registration_requests.join(materialize(delivered, "upsert-delivered"), "request_id", "left_semi")
    req = materialize(first_deliveries(copies).where(F.col("batch_id") == batch_id), "upsert-batch")
    has_key = F.col("offering_id").isNotNull() & F.col("student_id").isNotNull()
    repeated = req.where(has_key).groupBy(*KEY).count().where(F.col("count") > 1)
    if not repeated.isEmpty():
        raise RepeatedKeyError(f"upsert batch {batch_id} repeats an (offering, student) pair")
    incoming = req.select(
        "request_id",
        *KEY,
        F.col("status").alias("_status"),
        parse_grade_text(F.col("grade_text")).alias("_grade"),
    )
    matched = t.enrollments.join(incoming.where(has_key).select(*KEY), KEY, "left_semi")
    base = materialize(dedup_enrollments(matched), "upsert-matched")
    updated = base.join(incoming.where(has_key), KEY).select(
        "enrollment_id",
        *KEY,
        F.col("_status").alias("status"),
        F.col("_grade").alias("final_grade"),
        F.lit("updated").alias("change"),
    )
    matched_keys = base.select(*KEY).distinct()
    inserts = incoming.where(has_key).join(matched_keys, KEY, "left_anti").unionByName(
        incoming.where(~has_key)
    )
    inserted = number_rows(
        inserts, ["request_id"], "enrollment_id", next_id_after(t.enrollments, "enrollment_id")
    ).select(
        "enrollment_id",
        *KEY,
        F.col("_status").alias("status"),
        F.col("_grade").alias("final_grade"),
        F.lit("inserted").alias("change"),
    )
    return updated.unionByName(inserted)


def assign_request_keys(t: Tables) -> DataFrame:
    """New enrolment ids for every request, in (earliest received_at,
    request_id) order, after the greatest existing enrollment_id."""
    firsts = first_deliveries(t.registration_requests).select("request_id", "received_at")
    return number_rows(
        firsts,
        ["received_at", "request_id"],
        "new_id",
        next_id_after(t.enrollments, "enrollment_id"),
    ).select("request_id", "new_id")

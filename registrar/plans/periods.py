"""What applying request batches did to enrolments: every state they passed through, and
how the violations of the integrity rules changed with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.operators.numbering import next_id_after, number_rows
from registrar.plans.quality import breaking_rows, row_ref
from registrar.plans.requests import KEY, accepted_events, apply_requests, dedup_enrollments, judged_requests
from registrar.session import materialize
from registrar.sources.parquet import Tables

STATE = ("status", "final_grade")
AUDIT_KEY = ["table_name", "rule", "row_ref"]


def enrollment_periods(enrollments: DataFrame, events: DataFrame) -> DataFrame:
    """One row per enrolment and longest run of batches in which its status and grade stay the same.

    ``events`` are accepted requests.  An enrolment that was there before the first batch
    takes the state of each upsert of its pair.  A pair without one starts with its first
    event, whatever its kind.  So the states of a pair are its few events in order, and no
    batch is replayed.  ``from_batch`` is NULL for a state that held before all batches,
    ``to_batch`` for one that still holds.
    """
    state = F.struct("batch_id", "status", F.col("final_grade").cast("decimal(5,2)").alias("final_grade"))
    request = F.struct("batch_id", "request_id", "request_kind", state.alias("state"))
    by_pair = events.groupBy(*KEY).agg(F.sort_array(F.collect_list(request)).alias("events"))
    upserts = lambda found: F.transform(F.filter(found, lambda e: e["request_kind"] == "upsert"), lambda e: e["state"])

    before = F.struct(F.lit(None).cast("long").alias("batch_id"), *STATE)
    given = dedup_enrollments(enrollments).join(by_pair, KEY, "left").select(
        "enrollment_id", *KEY, F.concat(F.array(before), F.coalesce(upserts(F.col("events")), F.array())).alias("states")
    )
    first = F.col("events")[0]
    new = by_pair.join(enrollments.select(*KEY), KEY, "left_anti").select(
        *KEY, first["batch_id"].alias("batch_id"), first["request_id"].alias("request_id"),
        F.concat(F.array(first["state"]), upserts(F.slice("events", 2, F.greatest(F.size("events") - 1, F.lit(1))))).alias("states"),
    )
    added = number_rows(new, ["batch_id", "request_id"], "enrollment_id", next_id_after(enrollments, "enrollment_id"))
    rows = given.unionByName(added.select(*given.columns))

    same = lambda a, b: a["status"].eqNullSafe(b["status"]) & a["final_grade"].eqNullSafe(b["final_grade"])
    changes = F.filter("states", lambda s, i: (i == 0) | ~same(s, F.get("states", F.greatest(i - 1, F.lit(0)))))
    periods = rows.withColumn("states", changes).select("enrollment_id", *KEY, "states", F.posexplode("states").alias("at", "state"))
    return periods.select(
        "enrollment_id", *KEY, (F.col("at") + 1).alias("version"), "state.status", "state.final_grade",
        F.col("state.batch_id").alias("from_batch"), F.get("states", F.col("at") + 1)["batch_id"].alias("to_batch"),
    )


def enrollment_status_history(t: Tables) -> DataFrame:
    return enrollment_periods(t.enrollments, accepted_events(judged_requests(t)))


def state_after(history: DataFrame, batch_id: int) -> DataFrame:
    """The enrolment table as it was once all batches up to ``batch_id`` were applied."""
    began = F.col("from_batch").isNull() | (F.col("from_batch") <= batch_id)
    holds = F.col("to_batch").isNull() | (F.col("to_batch") > batch_id)
    return history.where(began & holds).select("enrollment_id", *KEY, *STATE)


def changed_violations(t: Tables, after: DataFrame, events: DataFrame, audit: DataFrame) -> DataFrame:
    """Violations whose number of rows differs once ``events`` have turned the enrolments into ``after``.

    ``audit`` is the integrity audit of the tables before.  Only enrolments of a pair with
    events or with repeated copies can break other rules than before, so the rules are checked on
    these alone; what they broke before is looked up in ``audit``.
    """
    repeated = t.enrollments.groupBy("enrollment_id", *KEY).agg(F.count("*").alias("n")).where("n > 1")
    pairs = events.select(*KEY).unionByName(repeated.select(*KEY)).distinct()
    touched = after.join(pairs, KEY, "left_semi").unionByName(
        # A pair with a NULL joins nothing.
        after.where("offering_id is null or student_id is null").join(repeated.select("enrollment_id"), "enrollment_id", "left_semi")
        .select(*after.columns)
    )
    touched = materialize(touched, "touched-enrollments")
    now = breaking_rows(t.replace(enrollments=touched), "enrollments").groupBy(*AUDIT_KEY).agg(F.sum("rows").alias("rows_after"))
    # Enrolments are never removed, so the rows touched after are also those touched before.
    known = touched.select(row_ref("enrollments").alias("row_ref")).distinct()
    earlier = audit.where("table_name = 'enrollments'").join(known, "row_ref", "left_semi").withColumnRenamed("rows", "rows_before")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return earlier.join(now, AUDIT_KEY, "full").select(*AUDIT_KEY, count("rows_before"), count("rows_after")).where("rows_before <> rows_after")


def updated_audit(audit: DataFrame, changes: DataFrame) -> DataFrame:
    """The audit with the changed violations put in place of the earlier ones."""
    left = audit.join(changes, AUDIT_KEY, "left_anti").select(*AUDIT_KEY, "rows")
    return left.unionByName(changes.where("rows_after > 0").select(*AUDIT_KEY, F.col("rows_after").alias("rows")))


def applied_with_events(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The enrolments after all batches, and the accepted requests that changed them."""
    events = materialize(accepted_events(judged_requests(t)), "events")
    return apply_requests(t.enrollments, events), events

"""Entry points: one function per job, taking a session and a table folder.

Each function reads the tables it needs from ``folder`` (one
``<table>.parquet`` dataset per table) with their declared schemas and
returns the job's result as a DataFrame.  Jobs that change tables or must
keep state write into a new folder from ``registrar.session.work_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.plans import (
    advising,
    approximate,
    catalog,
    changes,
    cleaning,
    difficulty,
    exams,
    forecasting,
    history,
    periods,
    prerequisites,
    quality,
    reports,
    requests,
    seating,
    steps,
)
from registrar.schema import CORE_TABLES
from registrar.streaming import requests as streams
from registrar.session import work_dir
from registrar.sources.parquet import read_table, read_tables, table_path, write_snapshot


# Reports -------------------------------------------------------------------


def course_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.course_enrollment(read_tables(spark, folder))


def instructor_workload(spark: SparkSession, folder: str) -> DataFrame:
    return reports.instructor_workload(read_tables(spark, folder))


def grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.grade_distribution(read_tables(spark, folder))


def prerequisite_violations(spark: SparkSession, folder: str) -> DataFrame:
    return reports.prerequisite_violations(read_tables(spark, folder))


def schedule_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.schedule_conflicts(read_tables(spark, folder))


def capacity_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.capacity_status(read_tables(spark, folder))


# Steps ---------------------------------------------------------------------


def latest_term(spark: SparkSession, folder: str) -> DataFrame:
    return steps.latest_term(read_tables(spark, folder).terms)


def offering_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return steps.offering_catalog(read_tables(spark, folder))


def sessions_per_offering(spark: SparkSession, folder: str) -> DataFrame:
    return steps.sessions_per_offering(read_tables(spark, folder).schedule_sessions)


def seats_taken(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return steps.seats_taken(t.course_offerings, t.enrollments)


def graded_completions(spark: SparkSession, folder: str) -> DataFrame:
    return steps.graded_completions(read_tables(spark, folder))


def current_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    return steps.current_enrollments(read_tables(spark, folder))


def required_prerequisites(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return steps.required_prerequisites(steps.current_enrollments(t), t.course_prerequisites)


def passed_courses(spark: SparkSession, folder: str) -> DataFrame:
    return steps.passed_courses(read_tables(spark, folder))


def student_timetable(spark: SparkSession, folder: str) -> DataFrame:
    return steps.student_timetable(read_tables(spark, folder))


def overlapping_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overlapping_session_pairs(read_tables(spark, folder))


# Data quality ----------------------------------------------------------------


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_violations(read_tables(spark, folder))


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.primary_key_violations(read_tables(spark, folder))


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unique_violations(read_tables(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.foreign_key_violations(read_tables(spark, folder))


def range_check_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.range_check_violations(read_tables(spark, folder))


def pair_check_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.pair_check_violations(read_tables(spark, folder))


def status_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.status_value_violations(read_tables(spark, folder))


def type_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.type_violations(read_tables(spark, folder))


def delete_blockers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.delete_blockers(read_tables(spark, folder))


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write the violation rows as a table in a new work folder; return it."""
    target = work_dir(spark, "integrity_audit")
    quality.integrity_audit(read_tables(spark, folder)).write.parquet(target)
    return spark.read.parquet(target)


def registrar_snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    """Check all rules; write a snapshot to a new folder only when clean."""
    base = work_dir(spark, "snapshot_load")
    return quality.snapshot_load(
        read_tables(spark, folder), f"{base}/snapshot", f"{base}/audit"
    )


# History and records -----------------------------------------------------------


def course_demand_by_term(spark: SparkSession, folder: str) -> DataFrame:
    return history.course_demand_by_term(read_tables(spark, folder))


def pass_rate_by_term(spark: SparkSession, folder: str) -> DataFrame:
    return history.pass_rate_by_term(read_tables(spark, folder))


def instructor_workload_by_term(spark: SparkSession, folder: str) -> DataFrame:
    return history.instructor_workload_by_term(read_tables(spark, folder))


def student_transcript_summary(spark: SparkSession, folder: str) -> DataFrame:
    return history.student_transcript_summary(read_tables(spark, folder))


def course_retakes(spark: SparkSession, folder: str) -> DataFrame:
    return history.course_retakes(read_tables(spark, folder))


def student_credit_load(spark: SparkSession, folder: str) -> DataFrame:
    return history.student_credit_load(read_tables(spark, folder))


def grade_status_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return history.grade_status_anomalies(read_tables(spark, folder))


def term_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return history.term_overlaps(read_tables(spark, folder))


def email_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return history.email_near_duplicates(read_tables(spark, folder))


def offering_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return history.offering_gaps(read_tables(spark, folder))


def instructor_double_booking(spark: SparkSession, folder: str) -> DataFrame:
    return history.instructor_double_booking(read_tables(spark, folder))


# Registration requests -------------------------------------------------------


def late_request_report(spark: SparkSession, folder: str) -> DataFrame:
    return requests.late_request_report(read_tables(spark, folder))


def request_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write accepted requests and the quarantine to a new folder; return
    the quarantine."""
    base = work_dir(spark, "request_quarantine")
    judged = requests.judged_requests(read_tables(spark, folder))
    judged.write.parquet(f"{base}/judged")
    judged = spark.read.parquet(f"{base}/judged")
    judged.where("reason IS NULL").drop("reason").write.parquet(f"{base}/accepted")
    held = judged.where("reason IS NOT NULL").select("request_id", "batch_id", "reason")
    held.write.parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def enrollment_row_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated enrolments to a new folder and return them."""
    target = work_dir(spark, "enrollment_row_dedup")
    requests.dedup_enrollments(read_tables(spark, folder).enrollments).write.parquet(target)
    return spark.read.parquet(target)


def assign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return requests.assign_request_keys(read_tables(spark, folder))


def insert_ignore_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    return requests.insert_ignore_enrollments(read_tables(spark, folder))


def upsert_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    return requests.upsert_enrollments(read_tables(spark, folder))


def registration_batch_apply(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Apply every request batch.  Given the ``state_dir`` of an earlier run, resume after its last batch."""
    state = state_dir or work_dir(spark, "registration_batch_apply")
    snapshot = requests.apply_batches_resumable(read_tables(spark, folder), state)
    return spark.read.parquet(snapshot)


# Prerequisite graph ------------------------------------------------------------


def prerequisite_closure(spark: SparkSession, folder: str) -> DataFrame:
    return prerequisites.prerequisite_closure(read_tables(spark, folder))


def prerequisite_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return prerequisites.prerequisite_cycles(read_tables(spark, folder))


def course_depth(spark: SparkSession, folder: str) -> DataFrame:
    return prerequisites.course_depth(read_tables(spark, folder))


def transitive_prerequisite_violations(spark: SparkSession, folder: str) -> DataFrame:
    return prerequisites.transitive_prerequisite_violations(read_tables(spark, folder))


def resolve_prerequisite_codes(spark: SparkSession, folder: str) -> DataFrame:
    return prerequisites.resolve_prerequisite_codes(read_tables(spark, folder))


def prerequisite_code_import(spark: SparkSession, folder: str) -> DataFrame:
    """Append the new edges to a new prerequisite snapshot, report refused
    rules beside it, and return the added edges."""
    base = work_dir(spark, "prerequisite_code_import")
    t = read_tables(spark, folder)
    added_path = f"{base}/added_edges"
    prerequisites.new_prerequisite_edges(t).write.parquet(added_path)
    added = spark.read.parquet(added_path)
    t.course_prerequisites.unionByName(added).write.parquet(
        f"{base}/course_prerequisites.parquet"
    )
    prerequisites.unresolved_rules(t).write.parquet(f"{base}/refused_rules")
    return added


# Planning and table changes ------------------------------------------------------


def open_offerings(spark: SparkSession, folder: str) -> DataFrame:
    return changes.open_offerings(read_tables(spark, folder))


def assign_round_robin(spark: SparkSession, folder: str) -> DataFrame:
    return changes.assign_round_robin(read_tables(spark, folder))


def expand_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return changes.expand_sessions(read_tables(spark, folder))


def cohort_enrollment(spark: SparkSession, folder: str) -> DataFrame:
    """Enrol every student in the campus-wide module of 2026 Fall; append the
    added rows to a new enrolment snapshot and return them."""
    base = work_dir(spark, "cohort_enrollment")
    t = read_tables(spark, folder)
    changes.cohort_enrollment(t).write.parquet(f"{base}/added")
    added = spark.read.parquet(f"{base}/added")
    t.enrollments.unionByName(added).write.parquet(table_path(base, "enrollments"))
    return added


def withdraw_students(spark: SparkSession, folder: str, student_ids: DataFrame) -> DataFrame:
    """Delete the listed students and their enrolments into a new snapshot;
    one row per changed table with row counts before and after."""
    base = work_dir(spark, "student_withdrawal")
    t = read_tables(spark, folder)
    after = changes.withdraw_students(t, student_ids)
    write_snapshot(after, base)
    rows = []
    for name in ("students", "enrollments"):
        rows.append(
            t[name].agg(F.count(F.lit(1)).alias("rows_before")).crossJoin(
                read_table(spark, base, name).agg(F.count(F.lit(1)).alias("rows_after"))
            ).select(F.lit(name).alias("table_name"), "rows_before", "rows_after")
        )
    return rows[0].unionByName(rows[1])


def retire_courses(spark: SparkSession, folder: str, course_ids: DataFrame) -> DataFrame:
    """Retire the listed courses all or nothing: refused when any is offered,
    else write new courses and prerequisite snapshots without them."""
    base = work_dir(spark, "course_retirement")
    t = read_tables(spark, folder)
    plan_path = f"{base}/plan"
    changes.retirement_plan(t, course_ids).write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    blocked = not plan.where(F.col("blocking_offerings") > 0).isEmpty()
    if not blocked:
        write_snapshot(changes.retire_courses(t, course_ids), base)
    outcome = "refused" if blocked else "deleted"
    return plan.select(
        "course_id",
        "blocking_offerings",
        (F.lit(0) if blocked else F.col("edges")).cast("long").alias("edges_removed"),
        F.lit(outcome).alias("outcome"),
    )


def cancel_offerings(spark: SparkSession, folder: str, offering_ids: DataFrame) -> DataFrame:
    """Cancel the listed offerings with their sessions and enrolments into a new
    snapshot; one row per cancelled offering."""
    base = work_dir(spark, "offering_cancellation")
    t = read_tables(spark, folder)
    changes.cancelled_offerings(t, offering_ids).write.parquet(f"{base}/cancelled")
    cancelled = spark.read.parquet(f"{base}/cancelled")
    write_snapshot(changes.cancel_offerings(t, cancelled), base)
    return cancelled


def remove_instructors_and_terms(
    spark: SparkSession, folder: str, instructor_ids: DataFrame, term_ids: DataFrame
) -> DataFrame:
    """Remove each list whole into a new snapshot, unless offerings still name one of its members."""
    base = work_dir(spark, "instructor_term_removal")
    t = read_tables(spark, folder)
    judged = []
    for table, key, ids in (("instructors", "instructor_id", instructor_ids), ("terms", "term_id", term_ids)):
        path = f"{base}/{table}-blockers"
        changes.removal_blockers(t, table, key, ids).write.parquet(path)
        blockers = spark.read.parquet(path)
        refused = not blockers.where("blocking_offerings > 0").isEmpty()
        if not refused:
            write_snapshot({table: t[table].join(ids.select(key).distinct(), key, "left_anti")}, base)
        judged.append(blockers.withColumn("outcome", F.lit("refused" if refused else "deleted")))
    return judged[0].unionByName(judged[1])


def course_section_balance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.course_section_balance(read_tables(spark, folder))


def instructor_load_limits(spark: SparkSession, folder: str) -> DataFrame:
    return reports.instructor_load_limits(read_tables(spark, folder))


def reset_tables(spark: SparkSession, folder: str, names: tuple[str, ...] = ("courses",)) -> DataFrame:
    """Empty the named tables and their dependants as new empty snapshots."""
    base = work_dir(spark, "reset_tables")
    t = read_tables(spark, folder)
    emptied = changes.tables_to_empty(names)
    write_snapshot({n: t[n].limit(0) for n in emptied}, base)
    frames = []
    for name in CORE_TABLES:
        if name in emptied:
            counted = read_table(spark, base, name).agg(F.count(F.lit(1)).alias("rows_after"))
        else:
            counted = t[name].agg(F.count(F.lit(1)).alias("rows_after"))
        frames.append(
            counted.select(
                F.lit(name).alias("table_name"),
                F.lit(name in emptied).alias("emptied"),
                F.col("rows_after").cast("long"),
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def term_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the six latest-term reports on one fixed latest term, write each
    sorted report to its own folder and return their row counts."""
    base = work_dir(spark, "term_report_run")
    t = read_tables(spark, folder)
    steps.latest_term(t.terms).write.parquet(f"{base}/latest_term")
    fixed = t.replace(terms=spark.read.parquet(f"{base}/latest_term"))
    frames = []
    for name in reports.REPORTS:
        getattr(reports, name)(fixed).write.parquet(f"{base}/{name}")
        frames.append(
            spark.read.parquet(f"{base}/{name}")
            .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
            .select(F.lit(name).alias("report"), "row_count")
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# Seats, exams and advising -----------------------------------------------------------


def seat_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Give free seats to new requests in order of submission; write the new enrolment table,
    the waitlist and a report of courses by length of waitlist, and return every outcome."""
    base = work_dir(spark, "seat_allocation")
    t = read_tables(spark, folder)
    seating.allocate_seats(t).write.parquet(f"{base}/outcome")
    outcome = spark.read.parquet(f"{base}/outcome")
    t.enrollments.unionByName(seating.seated_enrollments(t, outcome)).write.parquet(table_path(base, "enrollments"))
    outcome.where("outcome = 'waitlisted'").drop("outcome").write.parquet(f"{base}/waitlist")
    seating.waitlist_report(t, outcome).write.parquet(f"{base}/waitlist_report")
    return outcome


def conflict_section_swaps(spark: SparkSession, folder: str) -> DataFrame:
    return seating.section_swaps(read_tables(spark, folder))


def exam_slot_plan(spark: SparkSession, folder: str) -> DataFrame:
    return exams.exam_slot_plan(read_tables(spark, folder))


def course_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    return advising.course_eligibility(read_tables(spark, folder))


def prerequisite_effect(spark: SparkSession, folder: str) -> DataFrame:
    return advising.prerequisite_effect(read_tables(spark, folder))


def student_retention(spark: SparkSession, folder: str) -> DataFrame:
    return advising.student_retention(read_tables(spark, folder))


def course_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    return difficulty.course_difficulty(read_tables(spark, folder))


def clean_snapshot_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write a snapshot that meets every rule, and the rejected rows with their reasons beside it."""
    base = work_dir(spark, "clean_snapshot")
    return cleaning.build_clean_snapshot(read_tables(spark, folder), f"{base}/clean", f"{base}/rejected")


def course_catalog_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge courses entered twice under one code; write the three changed tables and return the removed courses."""
    base = work_dir(spark, "course_catalog_merge")
    t = read_tables(spark, folder)
    catalog.duplicate_courses(t.courses).write.parquet(f"{base}/merged")
    merged = spark.read.parquet(f"{base}/merged")
    write_snapshot(catalog.merge_courses(t, merged), base)
    return catalog.merge_report(t, merged)


def enrollment_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of every enrolment while the request batches were applied, written as a table."""
    base = work_dir(spark, "enrollment_status_history")
    periods.enrollment_status_history(read_tables(spark, folder)).write.parquet(f"{base}/history")
    return spark.read.parquet(f"{base}/history")


def incremental_audit(spark: SparkSession, folder: str, audit: DataFrame | None = None) -> DataFrame:
    """Violations that came, went or changed with the request batches; the updated audit is written as a table.

    ``audit`` is the stored audit of the tables before; without one it is made first.
    """
    base = work_dir(spark, "incremental_audit")
    t = read_tables(spark, folder)
    if audit is None:
        quality.integrity_audit(t).write.parquet(f"{base}/audit_before")
        audit = spark.read.parquet(f"{base}/audit_before")
    after, events = periods.applied_with_events(t)
    after.write.parquet(table_path(base, "enrollments"))
    periods.changed_violations(t, read_table(spark, base, "enrollments"), events, audit).write.parquet(f"{base}/changes")
    changes_ = spark.read.parquet(f"{base}/changes")
    periods.updated_audit(audit, changes_).write.parquet(f"{base}/audit")
    return changes_


# Approximate statistics ----------------------------------------------------------


def approx_distinct_students(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_distinct_students(read_tables(spark, folder))


def approx_grade_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_grade_quantiles(read_tables(spark, folder))


def approx_top_courses(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_top_courses(read_tables(spark, folder))


# Request stream ------------------------------------------------------------------
# Each job goes on from where the last run with the same state_dir stopped; by default it starts anew.


def request_volume_windows(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    return streams.request_volume_windows(spark, folder, state_dir or work_dir(spark, "request_volume_windows"))


def stream_dedup_requests(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    return streams.follow_requests(spark, folder, state_dir or work_dir(spark, "stream_dedup_requests"))


def registration_stream_apply(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or work_dir(spark, "registration_stream_apply")
    return streams.stream_apply(read_tables(spark, folder), state)


def live_seat_counts(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    return streams.live_seat_counts(read_tables(spark, folder), state_dir or work_dir(spark, "live_seat_counts"))


def capacity_alerts_stream(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    return streams.capacity_alerts(read_tables(spark, folder), state_dir or work_dir(spark, "capacity_alerts"))


def next_term_opening(spark: SparkSession, folder: str) -> DataFrame:
    """Append the planned term's terms, offerings and sessions into a new
    snapshot folder, write rejected plans beside it, return the summary."""
    base = work_dir(spark, "next_term_opening")
    t = read_tables(spark, folder)
    opened = changes.next_term_opening(t)
    opened["summary"].write.parquet(f"{base}/summary")
    opened["rejected_plans"].write.parquet(f"{base}/rejected_plans")
    for name in ("terms", "course_offerings", "schedule_sessions"):
        t[name].unionByName(opened[name]).write.parquet(table_path(base, name))
    return spark.read.parquet(f"{base}/summary")


# Predictions ---------------------------------------------------------------------


def pass_probability(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.pass_probability(read_tables(spark, folder))


def drop_risk(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.drop_risk(read_tables(spark, folder))


def course_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecasting.course_demand_forecast(read_tables(spark, folder))

"""Integrity rules of the registration model as data-quality jobs.

Parquet enforces no key, uniqueness, check or foreign-key rule, so each job
returns the rows that break one.  NULL passes checks, unique rules and
foreign keys; values compare exactly, case and blanks counting.

Foreign-key checks first reduce the child column to its distinct values (a
partial aggregation, so a hot offering costs one row per task), anti-join
those with the parent keys, and only then go back to the child rows that
hold a missing value.  The missing values are stored first: Spark then knows
how few they are, and need not sort a hot offering's rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions.numeric import grade_text_fits
from registrar.schema import (
    CORE_TABLES,
    FOREIGN_KEYS,
    NOT_NULL,
    PAIR_CHECKS,
    PRIMARY_KEYS,
    RANGE_CHECKS,
    STATUSES,
    UNIQUE,
    ForeignKey,
    row_ref_columns,
)
from registrar.session import materialize
from registrar.sources.parquet import Tables, write_snapshot


def key_text(columns: Iterable[str]) -> Column:
    """Key parts as text joined by '|', a NULL part shown as 'NULL'."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in columns]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def row_ref(table: str) -> Column:
    return key_text(row_ref_columns(table))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def not_null_columns(table: str, include_key: bool = True) -> tuple[str, ...]:
    key = PRIMARY_KEYS[table] if include_key else ()
    return tuple(dict.fromkeys((*key, *NOT_NULL[table])))


# Single-rule checks ---------------------------------------------------------


def null_violations(t: Tables) -> DataFrame:
    """NULL counts per table and not-null column, for columns with any.

    Each table is scanned once with one aggregate per column.
    """
    frames = []
    for table in CORE_TABLES:
        cols = not_null_columns(table)
        counts = t[table].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        frames.append(
            counts.unpivot([], list(cols), "column_name", "null_rows").select(
                F.lit(table).alias("table_name"),
                "column_name",
                F.col("null_rows").cast("long").alias("null_rows"),
            )
        )
    return _union_all(frames).where(F.col("null_rows") > 0)


def primary_key_violations(t: Tables) -> DataFrame:
    """Key values that are NULL in any part or held by several rows."""
    frames = []
    for table in CORE_TABLES:
        key = PRIMARY_KEYS[table]
        any_null = F.lit(False)
        for c in key:
            any_null = any_null | F.col(c).isNull()
        grouped = t[table].groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
        frames.append(
            grouped.where((F.col("rows") > 1) | any_null).select(
                F.lit(table).alias("table_name"),
                key_text(key).alias("key_value"),
                F.col("rows").cast("long").alias("rows"),
            )
        )
    return _union_all(frames)


def _repeated_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    present = df
    for c in key:
        present = present.where(F.col(c).isNotNull())
    return present.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def unique_violations(t: Tables) -> DataFrame:
    """Values of unique columns held by more than one row; NULLs exempt."""
    frames = []
    for table, key in UNIQUE:
        frames.append(
            _repeated_keys(t[table], key).select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(key)).alias("unique_columns"),
                F.concat_ws("|", *[F.col(c).cast("string") for c in key]).alias("key_value"),
                F.col("rows").cast("long").alias("rows"),
            )
        )
    return _union_all(frames)


def missing_references(t: Tables, fk: ForeignKey) -> DataFrame:
    """Distinct non-NULL values of a foreign-key column without a parent."""
    values = t[fk.child].select(F.col(fk.column).alias("missing_id")).where(
        F.col("missing_id").isNotNull()
    ).distinct()
    parents = t[fk.parent].select(F.col(fk.parent_key).alias("missing_id"))
    return materialize(values.join(parents, "missing_id", "left_anti"), "missing-references")


def orphan_rows(t: Tables, fk: ForeignKey) -> DataFrame:
    """Child rows whose non-NULL reference has no parent."""
    missing = missing_references(t, fk).withColumnRenamed("missing_id", fk.column)
    return t[fk.child].join(missing, fk.column, "left_semi")


def foreign_key_violations(t: Tables) -> DataFrame:
    """References to absent parents, grouped by child row reference."""
    frames = []
    for fk in FOREIGN_KEYS:
        frames.append(
            orphan_rows(t, fk)
            .groupBy(row_ref(fk.child).alias("row_ref"), F.col(fk.column).alias("missing_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(fk.child).alias("table_name"),
                F.lit(fk.column).alias("column_name"),
                "row_ref",
                F.col("missing_id").cast("long").alias("missing_id"),
                F.col("rows").cast("long").alias("rows"),
            )
        )
    return _union_all(frames)


def _range_breaks(column: str, low: int | None, high: int | None) -> Column:
    c = F.col(column)
    broken = F.lit(False)
    if low is not None:
        broken = broken | (c < low)
    if high is not None:
        broken = broken | (c > high)
    return c.isNotNull() & broken


def range_check_violations(t: Tables) -> DataFrame:
    """Credits, capacities and weekdays outside their declared ranges."""
    frames = []
    for table, column, low, high in RANGE_CHECKS:
        frames.append(
            t[table]
            .where(_range_breaks(column, low, high))
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                row_ref(table).alias("row_ref"),
                F.col(column).cast("int").alias("value"),
            )
        )
    return _union_all(frames)


def _pair_breaks(left: str, op: str, right: str) -> Column:
    a, b = F.col(left), F.col(right)
    holds = (a < b) if op == "<" else (a != b)
    return a.isNotNull() & b.isNotNull() & ~holds


def pair_check_violations(t: Tables) -> DataFrame:
    """Rows that do not start before they end; courses requiring themselves."""
    frames = []
    for table, left, op, right, rule in PAIR_CHECKS:
        frames.append(
            t[table]
            .where(_pair_breaks(left, op, right))
            .groupBy(row_ref(table).alias("row_ref"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(table).alias("table_name"),
                "row_ref",
                F.lit(rule).alias("rule"),
                F.col("rows").cast("long").alias("rows"),
            )
        )
    return _union_all(frames)


def _status_breaks() -> Column:
    return F.col("status").isNotNull() & ~F.col("status").isin(list(STATUSES))


def status_value_violations(t: Tables) -> DataFrame:
    """Enrolment status values outside the allowed list, with row counts."""
    return (
        t.enrollments.where(_status_breaks())
        .groupBy("status")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )


def type_violations(t: Tables) -> DataFrame:
    """Typed grades of incoming requests that do not fit DECIMAL(5,2)."""
    return (
        t.registration_requests.where(~grade_text_fits(F.col("grade_text")))
        .groupBy("grade_text")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )


def delete_blockers(t: Tables) -> DataFrame:
    """Existing courses, terms and instructors that offerings refer to."""
    frames = []
    for fk in FOREIGN_KEYS:
        if fk.child != "course_offerings":
            continue
        counts = (
            t.course_offerings.where(F.col(fk.column).isNotNull())
            .groupBy(F.col(fk.column).alias("parent_id"))
            .agg(F.count(F.lit(1)).alias("blocking_offerings"))
        )
        parents = t[fk.parent].select(F.col(fk.parent_key).alias("parent_id"))
        frames.append(
            counts.join(parents, "parent_id", "left_semi").select(
                F.lit(fk.parent).alias("parent_table"),
                F.col("parent_id").cast("long").alias("parent_id"),
                F.col("blocking_offerings").cast("long").alias("blocking_offerings"),
            )
        )
    return _union_all(frames)


# The whole rule set -----------------------------------------------------------


def check_rules(table: str) -> list[tuple[str, Column]]:
    rules = []
    for tbl, column, low, high in RANGE_CHECKS:
        if tbl == table:
            rules.append((f"check:{column}", _range_breaks(column, low, high)))
    for tbl, left, op, right, _ in PAIR_CHECKS:
        if tbl == table:
            name = right if op == "<>" else left
            rules.append((f"check:{name}", _pair_breaks(left, op, right)))
    if table == "enrollments":
        rules.append(("check:status", _status_breaks()))
    return rules


def breaking_rows(t: Tables, table: str) -> DataFrame:
    """(table_name, rule, row_ref, rows) for the rows of ``table`` breaking a
    rule, copies included; a reference may appear in several parts and its
    counts add up."""
    df = t[table]
    ref = row_ref(table).alias("row_ref")
    one = F.lit(1).cast("long").alias("rows")
    frames = []
    key = PRIMARY_KEYS[table]
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    # The row reference of every table is its primary key, so the key rule
    # is counted straight from the key aggregation.
    frames.append(
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("rows"), F.max(any_null).alias("_null"))
        .where((F.col("rows") > 1) | F.col("_null"))
        .select(F.lit("primary_key").alias("rule"), key_text(key).alias("row_ref"), F.col("rows").cast("long"))
    )
    row_rules = [(f"not_null:{c}", F.col(c).isNull()) for c in not_null_columns(table, include_key=False)]
    row_rules += check_rules(table)
    if row_rules:
        # Rules that look at one row only are checked together in one scan.
        flags = F.filter(
            F.array(*[F.when(cond, F.lit(name)) for name, cond in row_rules]),
            lambda name: name.isNotNull(),
        )
        frames.append(
            df.select(flags.alias("_rules"), ref)
            .where(F.size("_rules") > 0)
            .select(F.explode("_rules").alias("rule"), "row_ref", one)
        )
    for tbl, ukey in UNIQUE:
        if tbl == table:
            dup = _repeated_keys(df, ukey).select(*ukey)
            frames.append(
                df.join(dup, list(ukey), "left_semi").select(
                    F.lit(f"unique:{','.join(ukey)}").alias("rule"), ref, one
                )
            )
    for fk in FOREIGN_KEYS:
        if fk.child == table:
            frames.append(
                orphan_rows(t, fk).select(F.lit(f"foreign_key:{fk.column}").alias("rule"), ref, one)
            )
    return _union_all(frames).select(F.lit(table).alias("table_name"), "rule", "row_ref", "rows")


def integrity_audit(t: Tables) -> DataFrame:
    """Every breach across the eight tables: one row per table, rule and
    row reference, with the number of input rows behind it."""
    return (
        _union_all([breaking_rows(t, table) for table in CORE_TABLES])
        .groupBy("table_name", "rule", "row_ref")
        .agg(F.sum("rows").cast("long").alias("rows"))
    )


def table_health(t: Tables, audit: DataFrame) -> DataFrame:
    """Per table: input rows and rows breaking at least one rule.

    A row reference names one row or identical copies of it, so the rows
    behind a reference are its largest count over the rules it breaks.
    """
    bad = (
        audit.groupBy("table_name", "row_ref")
        .agg(F.max("rows").alias("rows"))
        .groupBy("table_name")
        .agg(F.sum("rows").alias("bad_rows"))
    )
    counts = _union_all(
        [
            t[table].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count"
            )
            for table in CORE_TABLES
        ]
    )
    return counts.join(bad, "table_name", "left").select(
        "table_name",
        F.col("row_count").cast("long").alias("row_count"),
        F.coalesce(F.col("bad_rows"), F.lit(0)).cast("long").alias("bad_rows"),
    )


def snapshot_load(t: Tables, target: str, audit_target: str) -> DataFrame:
    """Check every rule and write the eight tables to ``target`` only when
    no row breaks one.  ``target`` must be a new folder; nothing is written
    there otherwise.  The audit is stored first so that it is computed once.
    """
    spark = t.spark
    integrity_audit(t).write.mode("errorifexists").parquet(audit_target)
    audit = spark.read.parquet(audit_target)
    health = table_health(t, audit)
    rows = health.collect()  # one row per table: eight rows
    clean = all(r["bad_rows"] == 0 for r in rows)
    if clean:
        write_snapshot({name: t[name] for name in CORE_TABLES}, target)
    return health.select(
        "table_name", "row_count", "bad_rows", F.lit(clean).alias("snapshot_written")
    )

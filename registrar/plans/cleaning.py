"""A snapshot that meets every declared rule, made from raw tables by setting rows aside.

Tables are cleaned parents first, so that a row set aside takes along the rows that refer
to it.  No value is repaired.  A row goes for the first reason that applies:

missing       a key or not-null column is NULL
failed_check  a check fails
orphaned      a reference names a row that is absent or was set aside
repeated      another row left has the same key or unique value, and comes first by key
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.plans.quality import check_rules, missing_references, not_null_columns
from registrar.schema import CORE_TABLES, FOREIGN_KEYS, PRIMARY_KEYS, UNIQUE
from registrar.session import materialize
from registrar.sources.parquet import Tables, read_tables, table_path

REASONS = ("missing", "failed_check", "orphaned", "repeated")


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _with_orphans(rows: DataFrame, table: str, kept: Tables) -> DataFrame:
    """Mark rows as orphaned.  Only references without a parent are joined back, and these are few."""
    given = kept.replace(**{table: rows})
    for fk in FOREIGN_KEYS:
        if fk.child == table:
            absent = missing_references(given, fk).select(F.col("missing_id").alias(fk.column), F.lit(True).alias("_absent"))
            reason = F.coalesce("_reason", F.when(F.col("_absent"), "orphaned"))
            rows = rows.join(absent, fk.column, "left").withColumn("_reason", reason).drop("_absent")
    return rows


def _with_repeats(rows: DataFrame, key: tuple[str, ...], order: list[str]) -> DataFrame:
    """Mark all but the first row by ``order`` of those left that share ``key``; a NULL in it exempts.

    Rows that are not compared form a group each, so that they are not gathered in one task.
    """
    alone = F.when(F.col("_reason").isNotNull() | _any([F.col(c).isNull() for c in key]), F.col("_row"))
    place = F.row_number().over(Window.partitionBy(*key, alone).orderBy(*order))
    return rows.withColumn("_place", place).withColumn("_reason", F.coalesce("_reason", F.when(F.col("_place") > 1, "repeated"))).drop("_place")


def judge_rows(t: Tables, table: str, kept: Tables) -> DataFrame:
    """The rows of a table with ``_reason``, NULL for those that stay; ``kept`` holds its clean parents.

    The judged rows are stored, since both the rows that stay and the others are read from them.
    """
    broken = F.when(_any([F.col(c).isNull() for c in not_null_columns(table)]), "missing").when(
        _any([rule for _, rule in check_rules(table)]), "failed_check"
    )
    columns = t[table].columns
    rows = _with_orphans(t[table].withColumn("_reason", broken), table, kept).withColumn("_row", F.monotonically_increasing_id())
    key = PRIMARY_KEYS[table]
    rows = _with_repeats(rows, key, [*(c for c in columns if c not in key), "_row"])
    for owner, unique in UNIQUE:
        if owner == table:
            rows = _with_repeats(rows, unique, list(key))
    return materialize(rows.select(*columns, "_reason"), f"judged-{table}")


def build_clean_snapshot(t: Tables, target: str, rejected: str) -> DataFrame:
    """Write the rows that can stay to ``target`` and the others, with table and reason, to ``rejected``.

    Returns one row per table with the number of rows given, rejected for each reason, and kept.
    """
    kept = read_tables(t.spark, target)
    counts = []
    for table in CORE_TABLES:
        rows = judge_rows(t, table, kept)
        rows.where("_reason is null").drop("_reason").write.parquet(table_path(target, table))
        aside = rows.where("_reason is not null").withColumn("table_name", F.lit(table)).withColumnRenamed("_reason", "reason")
        aside.write.parquet(table_path(rejected, table))
        given = t[table].agg(F.count("*").alias("row_count"))
        stay = kept[table].agg(F.count("*").alias("kept"))
        by_reason = t.spark.read.parquet(table_path(rejected, table)).agg(
            *(F.count_if(F.col("reason") == reason).alias(reason) for reason in REASONS)
        )
        one = lambda df, name: df.select(name).scalar().alias(name)
        counts.append(t.spark.range(1).select(
            F.lit(table).alias("table_name"), one(given, "row_count"), *(one(by_reason, r) for r in REASONS), one(stay, "kept")
        ))
    return reduce(DataFrame.unionByName, counts)

"""Reading the registration tables with their declared types, and writing
snapshots of them.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.  A
snapshot is written to a folder that does not exist yet, never over one that
a running plan may still be reading; the folder becomes visible as a whole
once its ``_SUCCESS`` marker exists.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.schema import SCHEMAS


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Scan one table with its declared schema; no inference."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


class Tables:
    """An immutable bundle of table DataFrames, loaded lazily from a folder.

    ``replace`` returns a new bundle with some tables swapped, which is how
    the change jobs hand their results to the next step.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @property
    def spark(self) -> SparkSession:
        return self._spark

    @property
    def folder(self) -> str | None:
        return self._folder

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            if table not in SCHEMAS:
                raise KeyError(table)
            if self._folder is None:
                raise KeyError(f"table {table} is not in this bundle")
            self._frames[table] = read_table(self._spark, self._folder, table)
        return self._frames[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        try:
            return self[table]
        except KeyError as exc:
            raise AttributeError(table) from exc

    def replace(self, **frames: DataFrame) -> Tables:
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self._spark, self._folder, merged)


def read_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def from_rows(spark: SparkSession, table: str, rows: Iterable[tuple]) -> DataFrame:
    """Literal rows as a typed batch of one of the declared tables."""
    return spark.createDataFrame(list(rows), SCHEMAS[table])


def write_snapshot(
    tables: Mapping[str, DataFrame], folder: str, names: Iterable[str] | None = None
) -> str:
    """Write the given tables into a new snapshot folder.

    Fails when a table's target already exists, so a snapshot is never
    written over data that may be read by the plan producing it.
    """
    for name in names or tables.keys():
        tables[name].write.mode("errorifexists").parquet(table_path(folder, name))
    return folder


def series_rows(spark: SparkSession, low: int, high: int, **columns) -> DataFrame:
    """One row per integer ``n`` from ``low`` to ``high``, both included,
    with columns built from it: each keyword maps a name to a function of
    the ``n`` column, e.g. ``email=lambda n: concat(lit('s'), n, lit('@x'))``."""
    n = F.col("id")
    return spark.range(low, high + 1).select(
        *[build(n).alias(name) for name, build in columns.items()]
    )


def append_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The target table with the batch's rows added, matched by column name."""
    return target.unionByName(batch.select(*target.columns))

"""Spark session settings and the shared working folders of the jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins at run time
# (broadcasting a side only once its real size is known to be small) and splits
# skewed shuffle partitions, such as the one holding the campus-wide module.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str = "local[*]",
    app_name: str = "registrar",
    shuffle_partitions: int = 8,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The folder comes from the context or from ``spark.checkpoint.dir``.  Only a
    local session without one gets a fresh private folder; on a cluster the
    setting must name shared storage, so its absence is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="registrar-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints"
        )
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job's outputs.

    It lies under ``spark.registrar.work.dir`` when that is set, else beside the
    checkpoints, so it is shared storage wherever checkpoints are.
    """
    base = spark.conf.get("spark.registrar.work.dir", None)
    if not base:
        base = ensure_checkpoint_dir(spark).rstrip("/") + "/registrar-work"
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a new Parquet folder beside the checkpoints and
    read it back, which cuts its lineage like a reliable checkpoint."""
    return _stored(df, work_dir(df.sparkSession, job))


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Nothing reads the shuffle files of this write again, so they are removed at its end."""
    spark = df.sparkSession
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


@contextmanager
def passing_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that stores a table as ``materialize`` does, until the ``with`` block ends.

    Results that are read later must be stored by other means before then.
    """
    paths: list[str] = []

    def store(df: DataFrame) -> DataFrame:
        paths.append(work_dir(spark, job))
        return _stored(df, paths[-1])

    try:
        yield store
    finally:
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

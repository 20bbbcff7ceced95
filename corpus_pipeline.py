"""Clean a text corpus and encode it, one stored stage after the other.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame.  All but the
last return the columns of ``documents``, so stages can be run on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import byte_bpe, decontamination, quality, secret_scan, simhash
from registrar.llm.jobs import GOOD_FROM
from registrar.session import work_dir
from registrar.sources.parquet import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    model = quality.train_quality_model(docs, labels)
    return quality.with_quality(docs, model, score_col="_score").where(F.col("_score") >= GOOD_FROM).drop("_score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")), window=10)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of every credential and count the characters again."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text."""
    ids = byte_bpe.encode_text(F.col("text"), byte_bpe.rank_file())
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", remove_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each is stored before the next starts."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

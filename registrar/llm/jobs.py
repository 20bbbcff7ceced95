"""The operators of this package applied to the tables of a folder.

Every job takes ``(spark, folder)``, reads its whole tables and returns one row
per input row (or per query and rank) with digests of the operator's output, so
that two runs can be compared without storing texts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import (
    byte_bpe, chat_windows, decontamination, main_text, part_codes, quality, secret_scan, simhash, suffix_tree,
    token_shards, vector_links, vector_search, whitening,
)
from registrar.llm.joins import small_side
from registrar.session import materialize
from registrar.sources.parquet import table_path


def _read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table)).select(*columns)


def _fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    path = byte_bpe.rank_file()

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(rows: pa.Array) -> pa.Array:
        encoder = byte_bpe.encoder(path)
        sizes, listed, decoded = [], [], []
        for row in rows:
            ids = row.values.to_numpy()
            sizes.append(len(ids))
            listed.append(hashlib.sha256(encoder.written(ids.tolist()).encode()).hexdigest())
            decoded.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
        columns = pa.array(sizes, pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = _read(spark, folder, "documents", "doc_id", "text")
    return docs.select("doc_id", digests(byte_bpe.encode_text(F.col("text"), path)).alias("d")).select("doc_id", "d.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words found in each document."""
    docs = _read(spark, folder, "documents", "doc_id", "text")
    found = decontamination.find_contamination(docs, _read(spark, folder, "benchmark", "item_id", "text"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


#: A document counts as good from this score on.
GOOD_FROM = 0.3


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = _read(spark, folder, "documents", "doc_id", "text")
    labels = _read(spark, folder, "labels", "doc_id", "quality")
    model = quality.train_quality_model(docs, labels.where(_fold(F.col("doc_id")) != 0))
    return quality.with_quality(docs, model).select(
        "doc_id", (_fold(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by base kind and all spans."""
    docs = _read(spark, folder, "documents", "doc_id", "text")
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id", *map(count, secret_scan.BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group it belongs to."""
    docs = _read(spark, folder, "documents", "doc_id", "text")
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = main_text.with_main_text(_read(spark, folder, "pages", "page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    vectors = _read(spark, folder, "embeddings", F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = vector_search.top_inner_products(vectors, F.col("id") % 20 == 0, k=20, scale=64)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of every vector: number of links, group, and whether it is the one to keep."""
    vectors = _read(spark, folder, "embeddings", F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = vector_links.link_vectors(vectors, least_cosine=0.9)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen-byte code of every vector, with its error and that of all vectors of its label."""
    vectors = _read(spark, folder, "embeddings", F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    codes, codebooks = part_codes.compress_vectors(vectors, parts=16, entries=64, rounds=2, scale=256)
    codes = materialize(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(small_side(by_label), F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 strongest whitened components of every vector."""
    vectors = _read(spark, folder, "embeddings", F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = whitening.whiten_vectors(vectors, components=32, scale=64)
    return found.withColumn("deviation", F.col("deviation").try_cast("long")).withColumnRenamed("id", "vec_id")


def chat_examples(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back from the examples: one row each, with
    digests of all turns and of all text that is learned."""
    examples = chat_windows.format_conversations(turns)
    read = examples.select(
        "conv_id", "example", F.length("formatted").alias("size"),
        F.slice(chat_windows.read_turns(F.col("formatted")), F.col("n_context") + 1, F.lit(1 << 30)).alias("turns"),
        chat_windows.learned_text(F.col("formatted"), F.col("loss")).alias("learned"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    part = F.struct("example", said.alias("said"), "learned")
    whole = read.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"), F.sum("size").alias("formatted_chars"),
        F.sort_array(F.collect_list(part)).alias("parts"),
    )
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars",
    )


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from four fifths of them."""
    docs = _read(spark, folder, "documents", "doc_id", "text").withColumn("train", _fold(F.col("doc_id")) != 1)
    scores = suffix_tree.score_texts(docs)
    return scores.select(
        "doc_id", (_fold(F.col("doc_id")) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's ids, read back from the shards."""
    docs = _read(spark, folder, "documents", "doc_id", "text")
    read = token_shards.read_token_shards(token_shards.write_token_shards(docs, token_shards.tokenizer_file()))
    return read.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )

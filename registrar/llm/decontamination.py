"""Find benchmark passages in documents, with DataFrame functions only.

A passage is a window of consecutive words of a benchmark item.  All words of a
window must occur, so the prefix that two sides have to share is one word: the
window's rarest in the documents.  Only places where that word occurs are
candidates; position and length bounds place the window there, and an exact
comparison of all its words decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.joins import small_side
from registrar.session import materialize

#: Windows are joined in blocks of at most this many, which bounds what one join broadcasts.
WINDOWS_PER_BLOCK = 50_000
#: Likewise for the words that are counted.
WORDS_PER_BLOCK = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and lower-case letters parts words.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text after lower-casing A-Z; none for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(plain, _BETWEEN_WORDS), "")


def item_windows(items: DataFrame, window: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct ``(item_id, words)`` windows; an item with fewer words is one window."""
    own = items.select(F.col(id_col).alias("item_id"), words(F.col(text_col)).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return (
        own.select("item_id", "all", F.explode(starts).alias("start"))
        .select("item_id", F.slice("all", F.col("start"), window).alias("words"))
        .distinct()
    )


def anchored_windows(windows: DataFrame, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Number the distinct windows and give each its rarest word and that word's place.

    Rarity is counted over all documents.  A window with a word that no document
    has cannot occur and is dropped.
    """
    vocabulary = materialize(windows.select(F.explode("words").alias("word")).distinct(), "decontamination")
    blocks = -(-vocabulary.count() // WORDS_PER_BLOCK) or 1
    block = F.pmod(F.xxhash64("word"), F.lit(blocks))
    said = docs.select(F.explode(words(F.col(text_col))).alias("word"))
    # Frequent words are counted where they stand and never sent to one task.
    met = [said.join(F.broadcast(vocabulary.where(block == k)), "word", "left_semi") for k in range(blocks)]
    counted = reduce(DataFrame.unionByName, met).groupBy("word").agg(F.count("*").alias("n"))
    distinct = windows.select("words").distinct()
    places = distinct.select("words", F.posexplode("words").alias("place", "word")).join(counted, "word", "left")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("rarest")
    return (
        places.groupBy("words").agg(rarest).where("rarest.n > 0")
        .select(F.col("words").alias("window"), F.col("rarest.word").alias("anchor"), F.col("rarest.place").alias("place"))
    )


def occurrences(docs: DataFrame, anchored: DataFrame, text_col: str = "text") -> DataFrame:
    """``(doc_key, start, window)`` for every place where a window occurs, start from 0."""
    split = docs.select(_doc_key(text_col).alias("doc_key"), words(F.col(text_col)).alias("all"))
    at = split.select("doc_key", "all", F.posexplode("all").alias("position", "word"))
    start = F.col("position") - F.col("place")
    fits = (start >= 0) & (start + F.size("window") <= F.size("all"))
    same = F.slice("all", start + 1, F.size("window")) == F.col("window")
    return (
        at.join(F.broadcast(anchored), F.col("word") == F.col("anchor"))  # one block of windows
        .where(F.when(fits, same).otherwise(False))
        .select("doc_key", start.alias("start"), "window")
    )


def _doc_key(text_col: str) -> Column:
    """Rows with the same text have the same hits, so the text's hashes stand for it."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"), F.length(text).alias("c"))


def _stored_occurrences(docs, items, window, text_col, windows_per_block) -> tuple[DataFrame, DataFrame]:
    """The windows of all items, and where they occur."""
    listed = materialize(item_windows(items, window), "decontamination")
    anchored = materialize(anchored_windows(listed, docs, text_col), "decontamination")
    blocks = max(1, -(-anchored.count() // windows_per_block))
    block = F.pmod(F.xxhash64("window"), F.lit(blocks))
    found = reduce(
        DataFrame.unionByName, [occurrences(docs, anchored.where(block == k), text_col) for k in range(blocks)]
    )
    return listed, materialize(found.distinct(), "decontamination")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text", windows_per_block: int = WINDOWS_PER_BLOCK
) -> DataFrame:
    """Keep the rows whose text holds no window of any item.  Columns stay as they are."""
    _, found = _stored_occurrences(docs, items, window, text_col, windows_per_block)
    hit = materialize(found.select("doc_key.a", "doc_key.b").distinct(), "decontamination")
    key = _doc_key(text_col)
    return docs.join(small_side(hit), (key["a"] == hit["a"]) & (key["b"] == hit["b"]), "left_anti")


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text", windows_per_block: int = WINDOWS_PER_BLOCK
) -> DataFrame:
    """Add to every row ``n_words``, ``n_hit`` (words inside any occurring window),
    ``items`` (sorted ids, as strings, of the items with occurring windows) and ``contaminated``.

    Null and empty texts have no words and no hits; items without words have no
    window.  Item ids of null are kept out of ``items``.  Repeated documents and
    items are judged alike.  Input columns with the names of added ones are replaced.
    """
    listed, found = _stored_occurrences(docs, items, window, text_col, windows_per_block)
    # Each occurrence covers the words from its start up to the next start or its own end;
    # the furthest end so far decides, as a short item's window may lie inside another.
    spans = found.groupBy("doc_key", "start").agg(F.max(F.size("window")).alias("size"))
    ordered = spans.groupBy("doc_key").agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("spans"))
    zero = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("end"))
    covered = F.aggregate(
        "spans",
        zero,
        lambda done, s: F.struct(
            (done["hit"] + F.greatest(s["start"] + s["size"] - F.greatest(s["start"], done["end"]), F.lit(0))).cast("long").alias("hit"),
            F.greatest(done["end"], s["start"] + s["size"]).alias("end"),
        ),
    )
    hits = ordered.select("doc_key", covered["hit"].alias("n_hit"))
    named = (
        found.select("doc_key", F.col("window").alias("words")).distinct().join(listed, "words")
        .groupBy("doc_key").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    per_text = hits.join(named, "doc_key", "left").select("doc_key", "n_hit", "items")
    added = ("n_words", "n_hit", "items", "contaminated")
    own = docs.drop(*added).withColumn("n_words", F.size(words(F.col(text_col))).cast("long"))
    return (
        own.withColumn("doc_key", _doc_key(text_col)).join(per_text, "doc_key", "left").drop("doc_key")
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long")))
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
        .withColumn("contaminated", F.col("n_hit") > 0)
    )

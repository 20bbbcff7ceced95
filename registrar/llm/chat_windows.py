"""Format conversations as training examples within a token budget, with DataFrame
functions only.

Running sums of the turns' tokens cut a conversation into spans of whole turns.
Every example starts with the conversation's system turn and a few earlier turns as
history, both outside the loss, followed by the turns of its own span.  So every
assistant text is a target in exactly one example.

Template: ``<|role|>`` opens a turn, ``<|end|>`` closes it.  Inside texts a backslash
is doubled and ``<|`` is written ``<\\|``, so no text can hold a control string, and
``unescape`` gives the text back.  In roles ``|>`` is written ``|\\>`` as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OPEN, _CLOSE, _END = "<|", "|>", "<|end|>"


@dataclass(frozen=True)
class Budget:
    """Token limits of one example.  A token is a stretch of text without white space."""

    span: int = 1024  # own turns; a longer single turn stands alone and whole
    history: int = 256  # repeated turns before them
    history_turns: int = 2


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit(_CLOSE), F.lit("|\\>"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("|\\>"), F.lit(_CLOSE)))


def _placed_turns(turns: DataFrame, budget: Budget) -> DataFrame:
    """Turns with their place, their span and what later spans repeat of them."""
    own = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("size", F.size(F.split("text", r"\s+")).cast("long"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A turn of more than half the budget has a span of its own.
    own = own.withColumn("long", F.col("size") > budget.span // 2).withColumn("short", F.when(F.col("long"), 0).otherwise(F.col("size")))
    placed = own.select(
        "*", F.row_number().over(order).alias("place"), F.sum("size").over(upto).alias("total"),
        F.sum("short").over(upto).alias("short_total"), F.max("short").over(Window.partitionBy("conv_id")).alias("largest"),
    )
    # The others begin one where their running sum passes a multiple of the stride.  With the
    # longest of them as margin the last turn of a span still fits.
    stride = F.greatest(F.lit(budget.span) - F.col("largest"), F.lit(1))
    placed = placed.withColumn("cut", F.floor((F.col("short_total") - F.col("short")) / stride))
    begins = ((F.col("cut") != F.lag("cut").over(order)) | F.col("long") | F.lag("long").over(order)).cast("int")
    begins = F.when(F.col("place") > 1, begins)
    placed = placed.withColumn("span", F.sum(F.coalesce(begins, F.lit(0))).over(upto))
    placed = placed.withColumn("spans", F.max("span").over(Window.partitionBy("conv_id")))
    later = []
    for k in range(1, budget.history_turns + 1):
        span, total, size = (F.lead(c, k).over(order) for c in ("span", "total", "size"))
        between = F.lead("span", k - 1).over(order) if k > 1 else F.col("span")
        near = total - size - F.col("total") + F.col("size") <= budget.history
        later.append(F.when((span != between) & near, span))
    return placed.withColumn("later", F.array_distinct(F.array_compact(F.array(*later))))


def format_conversations(turns: DataFrame, budget: Budget = Budget()) -> DataFrame:
    """Examples of ``turns(conv_id, turn, role, text)``: ``(conv_id, example, formatted, n_context, loss)``.

    ``formatted`` is the whole example, ``n_context`` the number of repeated turns it
    begins with, ``loss`` an array of ``struct<start, length>`` in code points, start
    from 0, of the assistant texts to learn.  Turns are taken in the order of
    ``turn``, ties by role and text.  A null role or text counts as empty, a null
    conversation id is a conversation of its own, and repeated rows are repeated
    turns.  A system turn is retained if it is the first one.
    """
    placed = _placed_turns(turns, budget)
    first = (F.col("place") == 1) & (F.col("role") == "system")
    every = F.when(F.col("spans") > 0, F.sequence(F.lit(1).cast("long"), F.col("spans"))).otherwise(F.array().cast("array<long>"))
    context = F.when(first, every).otherwise(F.col("later"))
    uses = F.concat(F.array(F.struct("span", F.lit(True).alias("own"))),
                    F.transform(context, lambda s: F.struct(s.alias("span"), F.lit(False).alias("own"))))
    head = F.concat(F.lit(_OPEN), _escape_role(F.col("role")), F.lit(_CLOSE))
    used = placed.select(
        "conv_id", "place", "role", head.alias("head"), escape(F.col("text")).alias("body"), F.explode(uses).alias("use")
    ).select("*", F.col("use.span").alias("example"), F.col("use.own").alias("own"))
    before = Window.partitionBy("conv_id", "example").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(_END)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    learn = F.col("own") & (F.col("role") == "assistant")
    span = F.when(learn, F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    turn = F.struct("place", F.concat("head", "body", F.lit(_END)).alias("written"), "own", "span")
    return (
        used.withColumn("span", span).groupBy("conv_id", "example")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id", "example", F.array_join("turns.written", "").alias("formatted"),
            F.size(F.filter("turns.own", lambda own: ~own)).alias("n_context"), F.array_compact("turns.span").alias("loss"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of an example as array of ``struct<role, text>``, unescaped."""
    written = F.slice(F.split(formatted, r"<\|end\|>"), 1, F.size(F.split(formatted, r"<\|end\|>")) - 1)
    return F.transform(
        written,
        lambda t: F.struct(
            _unescape_role(F.substring_index(F.substring(t, len(_OPEN) + 1, 1 << 30), _CLOSE, 1)).alias("role"),
            unescape(F.substring(t, F.instr(t, _CLOSE) + len(_CLOSE), F.lit(1 << 30))).alias("text"),
        ),
    )


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, in order, with nothing between."""
    cut = F.transform(loss, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(cut, "")

"""Dense, repeatable row numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the ordering and sorted inside each range;
a row's number is the count of rows in earlier ranges plus its position in its
own range.  The per-range counts are one row per partition, so broadcasting
them is bounded by the partition count, not by the data.

The ranged and positioned rows are written once and read back, so that the counts
and the numbers come from the same split even if a task is recomputed.  The
ordering should be total (end it with a unique key); the numbers then do not
depend on how the input is split or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.session import materialize, shuffle_partitions

_PART = "_range_part"
_POS = "_range_pos"
_BEFORE = "_range_before"


def _sort_keys(order_by: Sequence[str | Column]) -> list[Column]:
    keys = []
    for key in order_by:
        col = F.col(key) if isinstance(key, str) else key
        keys.append(col)
    return keys


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_column: str,
    start_after: Column | int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_column`` numbering rows 1, 2, ... in ``order_by`` order, plus
    ``start_after`` (an integer or a one-row scalar column)."""
    keys = _sort_keys(order_by)
    parts = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    tagged = materialize(
        ranged.withColumn(_PART, F.spark_partition_id()).withColumn(
            _POS,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
        ),
        "numbering",
    )
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        _PART, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias(_BEFORE)
    )
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    numbered = tagged.join(F.broadcast(offsets), _PART).withColumn(
        id_column, (base + F.col(_BEFORE) + F.col(_POS) + 1).cast("long")
    )
    return numbered.drop(_PART, _POS, _BEFORE)


def number_rows_within(df: DataFrame, group: str, order_by: Sequence[str | Column], id_column: str) -> DataFrame:
    """Add ``id_column`` numbering the rows of every ``group`` from 1 in ``order_by`` order.

    All rows are numbered at once and the first number of the group is taken off, so a
    group of any size is spread over many tasks, where a window would sort it in one.
    """
    numbered = number_rows(df, [group, *order_by], id_column)
    first = numbered.groupBy(group).agg(F.min(id_column).alias("_first"))
    return numbered.join(first, group).withColumn(id_column, F.col(id_column) - F.col("_first") + 1).drop("_first")


def next_id_after(df: DataFrame, id_column: str) -> Column:
    """The greatest existing id (0 for an empty table) as a scalar column."""
    return df.select(F.coalesce(F.max(id_column), F.lit(0)).cast("long")).scalar()

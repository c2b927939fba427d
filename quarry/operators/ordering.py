"""Ordering operators: global positions, top-k and per-group top-k.

A 1-based position over a total order is the one thing a plain window cannot
do at scale: ``row_number()`` over an unpartitioned window sends every row to
a single task.  ``with_position`` instead range-partitions the rows on the
sort keys, sorts each range, numbers rows inside each range, and adds to each
range the number of rows in all earlier ranges.  The per-range counts form a
table with one row per range, so broadcasting it is bounded by the partition
count, not by the data.

The ranged rows are saved with a reliable checkpoint before they are counted:
range boundaries come from sampling, and the counts and the numbering must
see the very same ranges even when a lost executor forces a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

_RANGE = "__range"
_ROW = "__row"


def _cols(order: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_position(df: DataFrame, order: Sequence, name: str = "position",
                  num_ranges: int | None = None, as_long: bool = False) -> DataFrame:
    """Add ``name``: the 1-based place of each row in the order ``order``.

    ``order`` holds column names (ascending, NULLs first) or sort expressions
    such as ``F.desc("n")``.  ``num_ranges`` fixes the number of ranges;
    by default adaptive execution chooses it from the data size.  Rows that
    tie on every key get distinct consecutive positions in an unspecified
    order, so callers that need a unique answer end the order with a unique
    key.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = _cols(order)
    # Without a fixed count, adaptive execution sizes the ranges from the
    # data: it merges neighbouring ranges, which keeps them in order.
    ranged = df.repartitionByRange(*keys) if num_ranges is None \
        else df.repartitionByRange(num_ranges, *keys)
    ranged = (ranged
              .sortWithinPartitions(*keys)
              .withColumn(_RANGE, F.spark_partition_id())
              .withColumn(_ROW, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    before = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(_RANGE).agg(F.count(F.lit(1)).alias("__n"))
               .withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
               .select(_RANGE, "__offset"))
    local_index = F.col(_ROW) - F.shiftleft(F.col(_RANGE).cast("bigint"), 33)
    position = F.col("__offset") + local_index + 1
    out = (ranged.join(F.broadcast(offsets), _RANGE)
           .withColumn(name, position if as_long else position.cast("int"))
           .drop(_RANGE, _ROW, "__offset"))
    return out


def top_k(df: DataFrame, order: Sequence, k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` with positions 1..k.

    Spark plans this as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so ``k`` (not the data) bounds the final task.
    """
    keys = _cols(order)
    best = df.orderBy(*keys).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*keys)))


def top_k_per_group(df: DataFrame, group: Sequence, order: Sequence, k: int,
                    name: str = "position") -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k within the group.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so even a group holding a large share of the rows
    ships at most ``k`` rows from each input partition.
    """
    w = Window.partitionBy(*_cols(group)).orderBy(*_cols(order))
    return (df.withColumn(name, F.row_number().over(w))
            .filter(F.col(name) <= k))

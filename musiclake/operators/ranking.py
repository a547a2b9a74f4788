"""Ranking, top-k and "first row per group" helpers.

Two kinds of rank are needed:

* after a top-k limit the input is at most k rows, so a plain `row_number`
  over an unpartitioned window is bounded and cheap;
* over an unbounded result (a full search, a vocabulary, a dimension) an
  unpartitioned window would pull every row into one task. `with_global_rank`
  range-partitions instead and adds per-partition offsets, so the rank is
  computed in parallel and only one count per partition reaches a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def rank_small(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number the rows of a bounded frame (after a limit) from 1 in `order`."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in `order`; Spark plans this as TakeOrderedAndProject."""
    return df.orderBy(*order).limit(k)


def with_global_rank(
    df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add a 1-based rank in `order`, computed without a single-task window.

    `order` must be a total order (end it with a unique key). Rows are range
    partitioned and sorted inside each partition; a row's rank is its position
    in its partition plus the row count of all earlier partitions. The counts
    table has one row per partition, so broadcasting it is bounded. The sorted
    rows are written to the checkpoint folder.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
    )
    # Saved once: rows and counts must come from the same partitioning, which a
    # second evaluation with other columns would not repeat.
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + position + F.lit(1)).cast("int"))
        .drop("_mid", "_part", "_offset")
    )


def drop_repeats_small(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each `group` in `order`, for a bounded frame.

    Null group values are equal to each other.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_dup", F.row_number().over(w)).where(F.col("_dup") == 1).drop("_dup")

"""Top-k per group and distributed global ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, partition_by: Sequence[str | Column], order_by: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order_by``, numbered from 1.

    Spark plans ``row_number() <= k`` with a partial group limit before the
    shuffle, so each map task forwards at most ``k`` rows per group."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_row_number(df: DataFrame, order_by: Sequence[Column], col: str = "row_number") -> DataFrame:
    """Number all rows 1..n by ``order_by`` without moving them to one task.

    The rows are range-partitioned and sorted, the sorted result is
    checkpointed (so partition membership is fixed), and each row's number
    is its position within its partition plus the count of rows in earlier
    partitions. Only the per-partition counts, one row per partition, meet
    in one place."""
    sorted_df = df.orderBy(*order_by).checkpoint(eager=True)
    with_pos = sorted_df.withColumns({
        "__pid": F.spark_partition_id(),
        "__mid": F.monotonically_increasing_id(),
    })
    # monotonically_increasing_id puts the partition id in the upper bits
    # and the row's position within the partition in the lower 33 bits.
    with_pos = with_pos.withColumn("__in_part", F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33))
    counts = with_pos.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = with_pos.join(F.broadcast(offsets.select("__pid", "__offset")), "__pid")
    return numbered.withColumn(col, F.col("__offset") + F.col("__in_part") + 1).drop(
        "__pid", "__mid", "__in_part", "__offset")


def exact_median(df: DataFrame, group_col: str, value_col: str, out: str = "median") -> DataFrame:
    """The exact median of ``value_col`` per group (the mean of the two
    middle values for an even count), without holding a group in one task.

    Equal values are counted first, so a value that most rows share is one
    row of the global sort. Only the sorted partitions in which a group's
    middle lies are then searched. NULLs don't count; a group without values
    has no row."""
    key = [group_col, "__pid"]
    values = (df.where(F.col(value_col).isNotNull()).groupBy(group_col, value_col).agg(F.count("*").alias("__n"))
              .orderBy(group_col, value_col).checkpoint().withColumn("__pid", F.spark_partition_id()))
    group = Window.partitionBy(group_col)
    parts = values.groupBy(*key).agg(F.sum("__n").alias("__here"))
    parts = parts.select(*key, "__here", F.sum("__here").over(group).alias("__all"),
                         (F.sum("__here").over(group.orderBy("__pid")) - F.col("__here")).alias("__before"))
    parts = parts.select(*key, "__here", "__before", F.expr("(__all + 1) div 2").alias("__low"), F.expr("__all div 2 + 1").alias("__high"))
    parts = parts.where("__before < __high and __before + __here >= __low")
    upto = F.col("__before") + F.sum("__n").over(Window.partitionBy(*key).orderBy(value_col))
    ranked = values.join(parts, key).withColumn("__upto", upto)
    at = lambda rank: F.max(F.when((F.col(rank) <= F.col("__upto")) & (F.col(rank) > F.col("__upto") - F.col("__n")), F.col(value_col)))
    return ranked.groupBy(group_col).agg(((at("__low") + at("__high")) / 2).alias(out))

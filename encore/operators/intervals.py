"""Sweeps over intervals that belong to keys, such as what a user's devices played when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.timeparts import MICROS_PER_SECOND
from encore.operators.history import with_earlier


def disjoint_pieces(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Cut the intervals ``start`` to ``end`` (bigint microseconds) of each key so that every moment is covered once.
    An interval keeps what lies after the ends of all that start before it; pieces may touch."""
    longest = intervals.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    cut = with_earlier(longest, keys, "start", highest={"covered": F.col("end")})
    return cut.select(*keys, F.greatest("start", "covered").alias("start"), "end").where(F.col("start") < F.col("end"))


def simultaneous(intervals: DataFrame, owner: str, part: str, least: int = 2) -> DataFrame:
    """When at least ``least`` different ``part`` of an ``owner`` were active at once.

    ``intervals`` has both columns and ``start`` and ``end`` in microseconds. Returns a row per owner
    with any such time: ``overlap_sec`` (each moment once), ``first_overlap_ts`` and ``most`` (active
    at once). Intervals that only touch do not overlap."""
    pieces = disjoint_pieces(intervals, [owner, part])
    # What ends and starts at one instant is settled together, so touching pieces change nothing.
    changes = (pieces.select(owner, F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                                                      F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("c"))
               .groupBy(owner, F.col("c.at").alias("at")).agg(F.sum("c.step").alias("step")).where("step <> 0"))
    swept = with_earlier(changes, [owner], "at", sums={"before": F.col("step")}).withColumn("after", F.col("before") + F.col("step"))
    begins, ends = (F.col("before") < least) & (F.col("after") >= least), (F.col("before") >= least) & (F.col("after") < least)
    at = F.col("at").cast("decimal(20,0)")  # sums of instants outgrow a bigint
    return (swept.where(begins | ends | (F.col("after") > least)).groupBy(owner)
            .agg((F.sum(F.when(ends, at).when(begins, -at)) / MICROS_PER_SECOND).cast("double").alias("overlap_sec"),
                 F.timestamp_micros(F.min(F.when(begins, F.col("at")))).alias("first_overlap_ts"), F.max("after").cast("int").alias("most")))

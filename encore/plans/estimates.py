"""Approximate and sampled views of the listening history.

Distinct counts use mergeable sketches (HyperLogLog), so per-day sketches
can be combined into weekly figures without rescanning events; quantiles use
Spark's approximate percentile with a stated rank accuracy; the sample is a
hash of the event id, so it depends on neither row order nor partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timeparts import seconds_between, utc_date, week_start
from encore.operators.dedup import distinct_by
from encore.plans.listening import clean_listens, raw_listens

# log2 of the HyperLogLog register count for per-song sketches (about 1.6%
# error). Small counts are kept exactly as coupon lists, so songs with few
# listeners cost little and are counted exactly.
SONG_SKETCH_LG_K = 12
# log2 of the HyperLogLog register count for daily sketches (about 0.8% error).
DAILY_SKETCH_LG_K = 14
# Rank accuracy of approximate quantiles: error at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_listeners_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per song."""
    listens = clean_listens(spark, data_dir).where(F.col("song_id").isNotNull())
    sketches = listens.groupBy("song_id").agg(F.hll_sketch_agg("user_id", SONG_SKETCH_LG_K).alias("sketch"))
    return sketches.select("song_id", F.hll_sketch_estimate("sketch").cast("double").alias("listeners_est"))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per event day."""
    events = distinct_by(raw_listens(spark, data_dir).select("event_id", "event_ts", "received_ts"), ["event_id"])
    lags = events.where(F.col("event_ts").isNotNull()).select(
        utc_date("event_ts").alias("event_date"), seconds_between("received_ts", "event_ts").alias("lag"))
    q = lags.groupBy("event_date").agg(
        F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return q.select("event_date", F.col("q")[0].alias("p50_lag_sec"), F.col("q")[1].alias("p90_lag_sec"),
                    F.col("q")[2].alias("p99_lag_sec"))


def approx_daily_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per day and week-to-date.

    One sketch per day; the week-to-date figure unions the sketches of the
    same week up to the day, joining the small per-day sketch table with
    itself rather than rescanning events."""
    listens = clean_listens(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    daily = listens.groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.hll_sketch_agg("user_id", DAILY_SKETCH_LG_K).alias("sketch"))
    daily = daily.withColumn("week", week_start("event_date"))
    earlier = daily.select(F.col("event_date").alias("d2"), F.col("week").alias("w2"), F.col("sketch").alias("s2"))
    wtd = (daily.join(earlier, (daily["week"] == earlier["w2"]) & (earlier["d2"] <= daily["event_date"]))
           .groupBy("event_date").agg(F.hll_union_agg("s2").alias("wsketch")))
    out = daily.join(wtd, "event_date")
    return out.select("event_date",
                      F.hll_sketch_estimate("sketch").cast("double").alias("listeners_est"),
                      F.hll_sketch_estimate("wsketch").cast("double").alias("week_listeners_est"))


SAMPLE_BUCKETS = 1 << 20
# Candidates are drawn at this multiple of the target rate before the exact
# per-stratum cut, so each stratum's ranking window sees a small superset.
OVERSAMPLE = 3.0


def hash_uniform(key: str, seed: int):
    """A uniform draw in [0, 1) per key, repeatable for a seed."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(SAMPLE_BUCKETS)) / float(SAMPLE_BUCKETS)


# Hash draws below the oversampled rate are binned this finely to find each
# stratum's cut without ranking whole strata.
SAMPLE_BINS = 4096


def stratified_sample(df: DataFrame, strata: list, key: str, fraction: float, seed: int) -> DataFrame:
    """Exactly round(fraction * N) rows of each stratum of N rows: those
    with the smallest hash draws (ties by key).

    The choice depends only on the key and the seed, never on row order or
    partitioning. Candidates are rows drawn below ``OVERSAMPLE * fraction``;
    a per-stratum histogram of their draws locates the bin holding the cut,
    every candidate below that bin is kept, and only the rows of the cut bin
    are ranked. No task ever ranks a whole stratum."""
    from pyspark.sql import Window

    limit = min(1.0, OVERSAMPLE * fraction)
    sizes = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("__n"))
    sizes = sizes.withColumn("__k", F.round(F.col("__n") * fraction).cast("bigint"))
    cands = (df.withColumn("__u", hash_uniform(key, seed)).where(F.col("__u") < limit)
             .withColumn("__bin", F.least(F.floor(F.col("__u") / limit * SAMPLE_BINS), F.lit(SAMPLE_BINS - 1))))
    hist = cands.groupBy(*strata, "__bin").agg(F.count(F.lit(1)).alias("__c"))
    upto = Window.partitionBy(*strata).orderBy("__bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("__cum", F.sum("__c").over(upto)).join(sizes, strata)
    # The cut bin: the first whose cumulative count reaches k.
    cut = hist.where(F.col("__cum") >= F.col("__k")).groupBy(*strata).agg(
        F.min(F.struct("__bin", (F.col("__cum") - F.col("__c")).alias("__below"))).alias("__cut"))
    tagged = cands.join(sizes.select(*strata, "__k"), strata).join(cut, strata, "left")
    whole = tagged.where(F.col("__cut").isNull() | (F.col("__bin") < F.col("__cut.__bin")))
    boundary = tagged.where(F.col("__bin") == F.col("__cut.__bin"))
    ranked = boundary.withColumn(
        "__r", F.row_number().over(Window.partitionBy(*strata, "__bin").orderBy("__u", key)))
    picked = ranked.where(F.col("__r") <= F.col("__k") - F.col("__cut.__below")).drop("__r")
    return whole.unionByName(picked).drop("__u", "__bin", "__k", "__cut")


def stratified_listen_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                             seed: int = 7) -> DataFrame:
    """A one-percent sample of clean listens, drawn within every
    (day, action) stratum at the same rate."""
    from encore.operators.activity import LISTEN_COLUMNS

    listens = clean_listens(spark, data_dir).where(F.col("event_ts").isNotNull()).withColumn(
        "__day", utc_date("event_ts"))
    return stratified_sample(listens, ["__day", "action"], "event_id", fraction, seed).select(*LISTEN_COLUMNS)

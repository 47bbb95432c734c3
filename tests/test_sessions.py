"""Sessionization: gap boundary, equal times, sessions crossing time
buckets, and agreement with the plain per-user window formulation on
random event sets."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

BASE = datetime(2024, 1, 1)


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, u, BASE + timedelta(seconds=s), "play", 1) for i, (u, s) in enumerate(rows)],
        "event_id bigint, user_id bigint, event_ts timestamp, action string, song_id bigint")


def _naive(df, gap=1800):
    w = Window.partitionBy("user_id").orderBy("event_ts")
    prev = F.lag("event_ts").over(w)
    flagged = df.withColumn("opens", (prev.isNull() | (F.unix_micros("event_ts") - F.unix_micros(prev) > gap * 1_000_000))
                            .cast("int"))
    numbered = flagged.withColumn("sid", F.sum("opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = numbered.groupBy("user_id", "sid").agg(F.min("event_ts").alias("s"), F.max("event_ts").alias("e"),
                                               F.count(F.lit(1)).alias("n"))
    return sorted((r["user_id"], r["s"], r["e"], r["n"]) for r in g.collect())


def _actions(spark, rows):
    return spark.createDataFrame(
        [(i, u, BASE + timedelta(seconds=s), a, song) for i, (u, s, a, song) in enumerate(rows)],
        "event_id bigint, user_id bigint, event_ts timestamp, action string, song_id bigint")


def test_peak_concurrency_matches_direct_count(spark):
    from encore.plans.session_reports import peak_concurrency

    rng = random.Random(4)
    intervals = []
    for _ in range(60):
        start = rng.randrange(0, 4 * 3600)
        intervals.append((start, start + rng.choice([0, 59, 60, 61, 600, 3599, 3600, 5000])))
    df = spark.createDataFrame([(BASE + timedelta(seconds=a), BASE + timedelta(seconds=b)) for a, b in intervals],
                               "session_start timestamp, session_end timestamp")
    got = {r["hour_start"]: (r["peak_users"], r["peak_at"]) for r in peak_concurrency(df).collect()}
    want = {}
    hours = {h for a, b in intervals for h in range(a // 3600, b // 3600 + 1)}
    for h in hours:
        instants = {h * 3600} | {a for a, _ in intervals if a // 3600 == h}
        best = max(instants, key=lambda t: (sum(a <= t <= b for a, b in intervals), -t))
        want[BASE + timedelta(hours=h)] = (sum(a <= best <= b for a, b in intervals), BASE + timedelta(seconds=best))
    assert got == want

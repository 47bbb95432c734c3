"""Reports built on listening sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.timeparts import MICROS_PER_HOUR, MICROS_PER_SECOND, utc_date

MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
from encore.operators.ranking import exact_median
from encore.operators.sequences import next_in_sequence, number_events
from encore.operators.sessions import summarize_sessions
from encore.sources.workspace import ensure_checkpoint_dir
from encore.plans.listening import SESSION_EVENTS_SQL, SESSIONIZE_LISTENS_SQL, labelled_listens


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_sessions(labelled_listens(spark, data_dir))


def session_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per day with mean events, mean and median duration."""
    ensure_checkpoint_dir(spark)
    s = sessions(spark, data_dir).select(
        utc_date("session_start").alias("session_date"), "event_count",
        ((F.unix_micros("session_end") - F.unix_micros("session_start")) / MICROS_PER_SECOND).alias("duration"))
    stats = s.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("event_count").alias("avg_events"),
        F.avg("duration").alias("avg_duration_sec"))
    medians = exact_median(s, "session_date", "duration", "median_duration_sec")
    return stats.join(medians, "session_date")


def peak_concurrency(intervals: DataFrame, start_col: str = "session_start", end_col: str = "session_end") -> DataFrame:
    """Per UTC hour touched by a closed interval: the largest number of
    intervals covering one instant in the hour, and the earliest such instant.

    Coverage inside an hour changes only at interval starts (up) and after
    interval ends (down), so the peak is at the hour's first instant or at a
    start. The coverage entering each hour comes from hourly start and end
    counts accumulated over the hour grid (one row per hour); the sweep
    itself is partitioned by hour and minute."""
    iv = intervals.select(F.unix_micros(start_col).alias("s"), F.unix_micros(end_col).alias("e"))
    points = iv.select(F.col("s").alias("t"), F.lit(1).alias("d")).unionByName(
        iv.select(F.col("e").alias("t"), F.lit(-1).alias("d")))
    points = points.withColumn("h", F.floor(F.col("t") / MICROS_PER_HOUR))

    # Coverage at each hour's first instant from intervals that started
    # before it: starts before h minus intervals ending before h.
    hourly = points.groupBy("h").agg(
        F.count_if(F.col("d") == 1).alias("starts"), F.count_if(F.col("d") == -1).alias("ends"))
    bounds = hourly.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    grid = bounds.select(F.explode(F.sequence("lo", "hi")).alias("h"))
    g = grid.join(hourly, "h", "left").fillna(0, ["starts", "ends"])
    before = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("base", F.coalesce(F.sum(F.col("starts") - F.col("ends")).over(before), F.lit(0)))

    # Within an hour: starts at an instant count before ends at it. The
    # running sum is taken within (hour, minute) windows, plus the net change
    # of the hour's earlier minutes (a window over at most 60 rows), so even
    # a crowded hour is swept by many tasks.
    points = points.withColumn("m", F.floor(F.col("t") / MICROS_PER_MINUTE))
    w = Window.partitionBy("h", "m").orderBy("t", F.desc("d")).rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    minutes = points.groupBy("h", "m").agg(F.sum("d").alias("net"))
    earlier = Window.partitionBy("h").orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    minutes = minutes.select("h", "m", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    inside = points.withColumn("local", F.sum("d").over(w)).join(minutes, ["h", "m"]).withColumn(
        "run", F.col("before") + F.col("local"))
    at_starts = inside.where(F.col("d") == 1).groupBy("h", "t").agg(F.max("run").alias("run"))
    # Highest coverage first, then the earliest instant.
    best_start = at_starts.groupBy("h").agg(F.max(F.struct("run", (-F.col("t")).alias("neg_t"))).alias("b"))

    j = g.join(best_start, "h", "left")
    start_peak = F.col("base") + F.col("b.run")
    hour_start_us = F.col("h") * MICROS_PER_HOUR
    at_hour_start = F.col("base")  # when no interval starts exactly at the hour
    peak = F.greatest(at_hour_start, F.coalesce(start_peak, at_hour_start))
    peak_at = F.when(F.col("b.run").isNull() | (at_hour_start >= start_peak), hour_start_us).otherwise(-F.col("b.neg_t"))
    out = j.where((F.col("base") > 0) | F.col("b.run").isNotNull() | (F.col("ends") > 0))
    return out.select(
        F.timestamp_micros(hour_start_us).alias("hour_start"),
        peak.cast("bigint").alias("peak_users"),
        F.timestamp_micros(peak_at).alias("peak_at"))


def concurrent_listeners_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak number of users in a session at one moment, per hour."""
    return peak_concurrency(sessions(spark, data_dir))


def _session_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_listens(spark, data_dir)


def longest_skip_runs(labelled: DataFrame) -> DataFrame:
    """Longest run of consecutive skips per session. A run is a group of
    skips with a constant (position among all of the user's events minus
    position among the user's skips); grouping by session as well splits a
    run at a session boundary."""
    numbered = number_events(labelled, out="pos")
    skips = number_events(numbered.where(F.col("action") == "skip"), out="skip_pos")
    runs = skips.groupBy("user_id", "session_start", (F.col("pos") - F.col("skip_pos")).alias("run")).agg(
        F.count(F.lit(1)).alias("run_length"))
    return runs.groupBy("user_id", "session_start").agg(F.max("run_length").cast("int").alias("longest_skip_run"))


def skip_streaks(spark: SparkSession, data_dir: str, min_run: int = 5) -> DataFrame:
    """Sessions in which a listener skipped ``min_run`` or more songs in a row."""
    return longest_skip_runs(_session_ordered(spark, data_dir)).where(F.col("longest_skip_run") >= min_run)


def play_transitions(labelled: DataFrame) -> DataFrame:
    """Consecutive plays (other actions between them ignored) of the same
    session, as (from_song, to_song) rows."""
    plays = labelled.where((F.col("action") == "play") & F.col("song_id").isNotNull()).select(
        "user_id", "session_start", "event_ts", "event_id", "song_id")
    pairs = next_in_sequence(number_events(plays))
    return pairs.where(F.col("session_start") == F.col("prev_session_start")).select(
        F.col("prev_song_id").alias("from_song"), F.col("song_id").alias("to_song"))


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive play pairs within sessions."""
    return play_transitions(_session_ordered(spark, data_dir)).groupBy("from_song", "to_song").agg(
        F.count(F.lit(1)).alias("transitions"))


def device_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners who change device within a session, and how often. Events
    without a device are passed over."""
    listens = labelled_listens(spark, data_dir)
    sessions_of = listens.groupBy("user_id").agg(F.count_distinct("session_start").alias("sessions"))
    used = listens.where(F.col("device").isNotNull()).select("user_id", "session_start", "event_ts", "event_id", "device")
    switches = next_in_sequence(number_events(used)).where("session_start = prev_session_start and device <> prev_device")
    per_user = switches.groupBy("user_id").agg(
        F.count_distinct("session_start").alias("switching_sessions"), F.count("*").alias("switches"))
    return per_user.join(sessions_of, "user_id").select("user_id", "sessions", "switching_sessions", "switches")


# Session length bands by event count: (upper bound inclusive, label).
SESSION_LENGTH_BANDS = ((1, "1"), (5, "2-5"), (20, "6-20"))
SESSION_LENGTH_ABOVE = "21+"


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per day by length band (events per session), with each
    band's share of the day's sessions and its mean duration, to track
    engagement drift."""
    from encore.functions.buckets import bucket

    s = sessions(spark, data_dir).select(
        utc_date("session_start").alias("session_date"),
        bucket("event_count", SESSION_LENGTH_BANDS, SESSION_LENGTH_ABOVE).alias("length_band"),
        ((F.unix_micros("session_end") - F.unix_micros("session_start")) / MICROS_PER_SECOND).alias("duration"))
    g = s.groupBy("session_date", "length_band").agg(
        F.count(F.lit(1)).alias("sessions"), F.avg("duration").alias("avg_duration_sec"))
    # At most four bands per day: a tiny window.
    day = Window.partitionBy("session_date")
    return g.withColumn("share", F.col("sessions") / F.sum("sessions").over(day))


# ---- SQL statements of the results above (DuckDB, over the landed tables) ----

SESSION_STATS_DAILY_SQL = f"""
WITH s AS ({SESSIONIZE_LISTENS_SQL})
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions, avg(event_count) AS avg_events,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS avg_duration_sec,
       median((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS median_duration_sec
FROM s GROUP BY ALL
"""

CONCURRENT_LISTENERS_PEAK_SQL = f"""
WITH s AS ({SESSIONIZE_LISTENS_SQL}),
hours AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', session_start), date_trunc('hour', session_end),
                                                 INTERVAL 1 HOUR)) AS hour_start FROM s),
instants AS (SELECT h.hour_start, h.hour_start AS t FROM hours h
             UNION
             SELECT date_trunc('hour', session_start), session_start FROM s),
coverage AS (SELECT i.hour_start, i.t,
                    (SELECT count(*) FROM s WHERE s.session_start <= i.t AND s.session_end >= i.t) AS n
             FROM instants i),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, t) AS rn FROM coverage)
SELECT hour_start, n AS peak_users, t AS peak_at FROM r WHERE rn = 1
"""

SKIP_STREAKS_SQL = f"""
WITH e AS ({SESSION_EVENTS_SQL}),
o AS (SELECT *, sum(CASE WHEN action = 'skip' THEN 0 ELSE 1 END)
               OVER (PARTITION BY user_id, session_start ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS grp
      FROM e),
runs AS (SELECT user_id, session_start, grp, count(*) AS len FROM o WHERE action = 'skip' GROUP BY ALL)
SELECT user_id, session_start, CAST(max(len) AS INTEGER) AS longest_skip_run FROM runs GROUP BY ALL
HAVING max(len) >= 5
"""

NEXT_SONG_TRANSITIONS_SQL = f"""
WITH e AS (SELECT * FROM ({SESSION_EVENTS_SQL}) WHERE action = 'play' AND song_id IS NOT NULL),
p AS (SELECT lag(song_id) OVER (PARTITION BY user_id, session_start ORDER BY event_ts, event_id) AS from_song,
             song_id AS to_song FROM e)
SELECT from_song, to_song, count(*) AS transitions FROM p WHERE from_song IS NOT NULL GROUP BY ALL
"""

DEVICE_SWITCHING_SQL = f"""
WITH e AS ({SESSION_EVENTS_SQL}),
d AS (SELECT user_id, session_start,
             device <> lag(device) OVER (PARTITION BY user_id, session_start ORDER BY event_ts, event_id) AS switched
      FROM e WHERE device IS NOT NULL),
s AS (SELECT user_id, count(DISTINCT session_start) AS sessions FROM e GROUP BY ALL)
SELECT user_id, any_value(sessions) AS sessions, count(DISTINCT session_start) AS switching_sessions, count(*) AS switches
FROM d JOIN s USING (user_id) WHERE switched GROUP BY user_id
"""

SESSION_LENGTH_DISTRIBUTION_SQL = f"""
WITH s AS ({SESSIONIZE_LISTENS_SQL}),
b AS (SELECT CAST(session_start AS DATE) AS session_date,
             CASE WHEN event_count <= 1 THEN '1' WHEN event_count <= 5 THEN '2-5'
                  WHEN event_count <= 20 THEN '6-20' ELSE '21+' END AS length_band,
             (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS duration FROM s),
g AS (SELECT session_date, length_band, count(*) AS sessions, avg(duration) AS avg_duration_sec FROM b GROUP BY ALL)
SELECT *, sessions / sum(sessions) OVER (PARTITION BY session_date) AS share FROM g
"""

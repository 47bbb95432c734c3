"""Reports over clean listens: engagement, activity by period, arrival
quality, referential integrity and enrichment.

Every report starts from ``clean_listens`` (standardized events, one row per
event id). Grouped counts use partial aggregation, so the hot track that
takes a tenth of all plays is combined map-side before any shuffle; distinct
listener counts are planned by Spark as a two-level aggregation keyed by
(group, user), which spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timeparts import seconds_between, utc_date, week_start
from encore.operators import activity
from encore.operators.dedup import distinct_by
from encore.operators.sessions import label_sessions, summarize_sessions
from encore.plans import catalogue
from encore.sources import tables


def raw_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, tables.LISTEN_EVENTS)


def clean_listens(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per known event, with all columns or the event id and ``columns``."""
    return activity.standardize_events(raw_listens(spark, data_dir), *columns)


def session_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, time) rows of listens with a known action, copies included:
    the same (user, time) set as the clean listens without deduplicating,
    which is all the sessionizer's bucket summaries need."""
    raw = raw_listens(spark, data_dir)
    return raw.where(activity.normalized_action("action").isin(*activity.ACTIONS)).select("user_id", "event_ts")


def labelled_listens(spark: SparkSession, data_dir: str, keep_unlabelled: bool = False) -> DataFrame:
    """Clean listens with ``session_start``."""
    return label_sessions(clean_listens(spark, data_dir), keep_unlabelled=keep_unlabelled,
                          boundaries=session_boundaries(spark, data_dir))


def standardize_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listens: action normalized, unknown actions dropped, one row per event."""
    return clean_listens(spark, data_dir).select(*activity.LISTEN_COLUMNS)


def sessionize_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user sessions split by more than 30 minutes of inactivity."""
    return summarize_sessions(labelled_listens(spark, data_dir))


def with_sessions(listens: DataFrame, boundaries: DataFrame | None = None) -> DataFrame:
    """All listens with ``session_start``; NULL where user or time is NULL."""
    return label_sessions(listens, keep_unlabelled=True, boundaries=boundaries)


def attach_songs(listens: DataFrame, song_dim: DataFrame) -> DataFrame:
    """Left join song attributes by song_id. Spark broadcasts the catalogue
    only when its measured size is under the broadcast threshold; otherwise
    the sort-merge join's hot track partition is split by adaptive skew
    handling."""
    s = song_dim.select(
        F.col("song_id").cast("bigint").alias("__sid"), "song_title", "genre", "length_category",
        "duration_sec", "artist_id", "artist_name", "artist_country")
    return listens.join(s, listens["song_id"] == s["__sid"], "left").drop("__sid")


def attach_users(listens: DataFrame, user_dim: DataFrame) -> DataFrame:
    u = user_dim.select(F.col("user_id").alias("__uid"), "user_segment",
                        F.col("country").alias("user_country"), "subscription")
    return listens.join(u, listens["user_id"] == u["__uid"], "left").drop("__uid")


ENRICHED_COLUMNS = ("event_id", "event_ts", "user_id", "song_id", "action", "ms_played", "song_title",
                    "genre", "length_category", "artist_id", "artist_name", "artist_country",
                    "user_segment", "user_country", "session_start")


def enrich_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean listen with song, artist, user and session attributes.
    Titles and names, the widest columns, come last, so that no later join moves them."""
    listens = clean_listens(spark, data_dir, "event_ts", "user_id", "song_id", "action", "ms_played")
    out = attach_users(with_sessions(listens, session_boundaries(spark, data_dir)), catalogue.user_dim(spark, data_dir))
    out = attach_songs(out, catalogue.song_dim(spark, data_dir))
    return out.select(*ENRICHED_COLUMNS)


def engagement_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user action counts, skip and like rates and time listened."""
    g = activity.engagement(clean_listens(spark, data_dir, "user_id", "action", "ms_played"), "user_id")
    return g.select("user_id", "plays", "skips", "likes", "pauses", "skip_rate", "like_rate", "listened_ms")


def engagement_by_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-song action counts, distinct listeners, skip and like rates."""
    g = activity.engagement(clean_listens(spark, data_dir, "user_id", "song_id", "action", "ms_played"), "song_id", listeners=True)
    return g.select("song_id", "plays", "skips", "likes", "pauses", "listeners", "skip_rate", "like_rate")


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct listeners per UTC day and action."""
    return activity.period_activity(clean_listens(spark, data_dir, "event_ts", "user_id", "action"), "day")


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct listeners per Monday-starting week and action."""
    return activity.period_activity(clean_listens(spark, data_dir, "event_ts", "user_id", "action"), "week")


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct events and redelivered copies per arrival day."""
    g = (raw_listens(spark, data_dir)
         .groupBy(utc_date("received_ts").alias("received_date"))
         .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("event_id").alias("distinct_events")))
    return g.withColumn("redelivered", F.col("rows") - F.col("distinct_events"))


def _unique_timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = distinct_by(raw_listens(spark, data_dir).select("event_id", "event_ts", "received_ts"), ["event_id"])
    return events.where(F.col("event_ts").isNotNull()).withColumn(
        "lag_sec", seconds_between("received_ts", "event_ts"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late events reach the collector, per event day."""
    return (_unique_timed_events(spark, data_dir)
            .groupBy(utc_date("event_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("lag_sec") > 3600).cast("bigint").alias("late_events"),
                 F.count_if(F.col("lag_sec") > 86400).cast("bigint").alias("very_late_events"),
                 F.max("lag_sec").alias("max_lag_sec")))


def orphan_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: clean listens, anonymous ones, and those whose user or song
    is unknown."""
    listens = clean_listens(spark, data_dir).where(F.col("event_ts").isNotNull())
    users = tables.load(spark, data_dir, tables.USER_PROFILES).select(
        F.col("user_id").alias("__uid")).distinct().withColumn("__known_user", F.lit(True))
    songs = catalogue.clean_songs(spark, data_dir).where(F.col("song_id").isNotNull()).select(
        F.col("song_id").cast("bigint").alias("__sid")).withColumn("__known_song", F.lit(True))
    j = (listens.join(users, listens["user_id"] == users["__uid"], "left")
         .join(songs, listens["song_id"] == songs["__sid"], "left"))
    return j.groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("listens"),
        F.count_if(F.col("user_id").isNull()).cast("bigint").alias("anonymous"),
        F.count_if(F.col("user_id").isNotNull() & F.col("__known_user").isNull()).cast("bigint").alias("unknown_user"),
        F.count_if(F.col("song_id").isNull()).cast("bigint").alias("missing_song"),
        F.count_if(F.col("song_id").isNotNull() & F.col("__known_song").isNull()).cast("bigint").alias("unknown_song"),
    )


def hourly_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per UTC hour of day and device."""
    from encore.functions.timeparts import utc_hour

    plays = clean_listens(spark, data_dir).where((F.col("action") == "play") & F.col("event_ts").isNotNull())
    return plays.groupBy(utc_hour("event_ts").alias("hour_of_day"), "device").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct("user_id").alias("listeners"))


def device_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of listening events per device."""
    from pyspark.sql import Window

    g = (clean_listens(spark, data_dir).where(F.col("event_ts").isNotNull())
         .groupBy(utc_date("event_ts").alias("event_date"), "device")
         .agg(F.count(F.lit(1)).alias("events")))
    # At most one row per device per date, so this window is tiny.
    day = Window.partitionBy("event_date")
    return g.withColumn("share", F.col("events") / F.sum("events").over(day))


def listen_time_per_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and minutes listened per user and UTC day."""
    listens = clean_listens(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    return listens.groupBy("user_id", utc_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        (F.sum(activity.played_ms()) / 60000.0).alias("minutes_played"))


def user_song_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit-feedback matrix per user and song."""
    listens = clean_listens(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    return listens.groupBy("user_id", "song_id").agg(
        F.count_if(F.col("action") == "play").cast("bigint").alias("plays"),
        F.count_if(F.col("action") == "skip").cast("bigint").alias("skips"),
        F.count_if(F.col("action") == "like").cast("bigint").alias("likes"),
        F.sum(activity.played_ms()).cast("bigint").alias("listened_ms"),
        F.max("event_ts").alias("last_event_ts"))


def log_offset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker topic and partition: records, offset range and gaps, time range."""
    log = tables.load(spark, data_dir, tables.ACTIVITY_LOG)
    g = log.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"))
    return g.select("topic", "kafka_partition", "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
                    "first_broker_ts", "last_broker_ts")



# ---- SQL statements of the results above (DuckDB, over the landed tables) ----

CLEAN_LISTENS_SQL = """
SELECT DISTINCT ON (event_id) event_id, timezone('UTC', event_ts) AS event_ts, user_id, song_id,
       lower(trim(action, ' ')) AS action, device, ms_played, timezone('UTC', received_ts) AS received_ts
FROM listen_events
WHERE lower(trim(action, ' ')) IN ('play', 'pause', 'skip', 'like')
"""

STANDARDIZE_LISTENS_SQL = CLEAN_LISTENS_SQL

SESSION_EVENTS_SQL = f"""
WITH l AS ({CLEAN_LISTENS_SQL}),
e AS (SELECT * FROM l WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE
                 THEN 1 ELSE 0 END AS opens
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)
),
g AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_ts, opens DESC ROWS UNBOUNDED PRECEDING) AS sid
      FROM f)
SELECT *, min(event_ts) OVER (PARTITION BY user_id, sid) AS session_start FROM g
"""

SESSIONIZE_LISTENS_SQL = f"""
WITH g AS ({SESSION_EVENTS_SQL})
SELECT user_id, session_start, max(event_ts) AS session_end, count(*) AS event_count,
       count(*) FILTER (WHERE action = 'play') AS play_count, count(DISTINCT song_id) AS distinct_songs
FROM g GROUP BY user_id, session_start
"""

ENGAGEMENT_BY_USER_SQL = f"""
WITH l AS ({CLEAN_LISTENS_SQL})
SELECT user_id,
       count(*) FILTER (WHERE action = 'play') AS plays, count(*) FILTER (WHERE action = 'skip') AS skips,
       count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'pause') AS pauses,
       CASE WHEN count(*) FILTER (WHERE action = 'play') > 0 THEN
         count(*) FILTER (WHERE action = 'skip') / count(*) FILTER (WHERE action = 'play') END AS skip_rate,
       CASE WHEN count(*) FILTER (WHERE action = 'play') > 0 THEN
         count(*) FILTER (WHERE action = 'like') / count(*) FILTER (WHERE action = 'play') END AS like_rate,
       CAST(coalesce(sum(ms_played) FILTER (WHERE ms_played >= 0), 0) AS BIGINT) AS listened_ms
FROM l WHERE user_id IS NOT NULL GROUP BY user_id
"""

ENGAGEMENT_BY_SONG_SQL = f"""
WITH l AS ({CLEAN_LISTENS_SQL})
SELECT song_id,
       count(*) FILTER (WHERE action = 'play') AS plays, count(*) FILTER (WHERE action = 'skip') AS skips,
       count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'pause') AS pauses,
       count(DISTINCT user_id) AS listeners,
       CASE WHEN count(*) FILTER (WHERE action = 'play') > 0 THEN
         count(*) FILTER (WHERE action = 'skip') / count(*) FILTER (WHERE action = 'play') END AS skip_rate,
       CASE WHEN count(*) FILTER (WHERE action = 'play') > 0 THEN
         count(*) FILTER (WHERE action = 'like') / count(*) FILTER (WHERE action = 'play') END AS like_rate
FROM l WHERE song_id IS NOT NULL GROUP BY song_id
"""

DAILY_ACTIVITY_SQL = f"""
WITH l AS ({CLEAN_LISTENS_SQL})
SELECT CAST(event_ts AS DATE) AS event_date, action, count(*) AS events, count(DISTINCT user_id) AS listeners
FROM l WHERE event_ts IS NOT NULL GROUP BY ALL
"""

WEEKLY_ACTIVITY_SQL = f"""
WITH l AS ({CLEAN_LISTENS_SQL})
SELECT CAST(date_trunc('week', event_ts) AS DATE) AS week_start, action, count(*) AS events,
       count(DISTINCT user_id) AS listeners
FROM l WHERE event_ts IS NOT NULL GROUP BY ALL
"""

REDELIVERY_REPORT_SQL = """
SELECT CAST(timezone('UTC', received_ts) AS DATE) AS received_date, count(*) AS rows,
       count(DISTINCT event_id) AS distinct_events, count(*) - count(DISTINCT event_id) AS redelivered
FROM listen_events GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) event_id, event_ts, received_ts FROM listen_events
           WHERE event_ts IS NOT NULL),
g AS (SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
             (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6 AS lag FROM e)
SELECT event_date, count(*) AS events, count(*) FILTER (WHERE lag > 3600) AS late_events,
       count(*) FILTER (WHERE lag > 86400) AS very_late_events, max(lag) AS max_lag_sec
FROM g GROUP BY event_date
"""

ORPHAN_LISTENS_SQL = f"""
WITH l AS ({CLEAN_LISTENS_SQL}), songs AS ({catalogue.CLEAN_SONGS_SQL})
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS listens,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous,
       count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_profiles))
         AS unknown_user,
       count(*) FILTER (WHERE song_id IS NULL) AS missing_song,
       count(*) FILTER (WHERE song_id IS NOT NULL AND song_id NOT IN
         (SELECT song_id FROM songs WHERE song_id IS NOT NULL)) AS unknown_song
FROM l WHERE event_ts IS NOT NULL GROUP BY ALL
"""

HOURLY_LISTENING_PROFILE_SQL = f"""
WITH l AS ({CLEAN_LISTENS_SQL})
SELECT CAST(hour(event_ts) AS INTEGER) AS hour_of_day, device, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM l WHERE action = 'play' AND event_ts IS NOT NULL GROUP BY ALL
"""

DEVICE_MIX_DAILY_SQL = f"""
WITH l AS ({CLEAN_LISTENS_SQL}),
g AS (SELECT CAST(event_ts AS DATE) AS event_date, device, count(*) AS events FROM l
      WHERE event_ts IS NOT NULL GROUP BY ALL)
SELECT event_date, device, events, events / sum(events) OVER (PARTITION BY event_date) AS share FROM g
"""

LISTEN_TIME_PER_USER_DAY_SQL = f"""
WITH l AS ({CLEAN_LISTENS_SQL})
SELECT user_id, CAST(event_ts AS DATE) AS event_date, count(*) AS events,
       coalesce(sum(ms_played) FILTER (WHERE ms_played >= 0), 0) / 60000.0 AS minutes_played
FROM l WHERE user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
"""

USER_SONG_AFFINITY_SQL = f"""
WITH l AS ({CLEAN_LISTENS_SQL})
SELECT user_id, song_id, count(*) FILTER (WHERE action = 'play') AS plays,
       count(*) FILTER (WHERE action = 'skip') AS skips, count(*) FILTER (WHERE action = 'like') AS likes,
       CAST(coalesce(sum(ms_played) FILTER (WHERE ms_played >= 0), 0) AS BIGINT) AS listened_ms,
       max(event_ts) AS last_event_ts
FROM l WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL
"""

LOG_OFFSET_SUMMARY_SQL = """
SELECT topic, kafka_partition, count(*) AS records, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing_offsets,
       timezone('UTC', min(broker_ts)) AS first_broker_ts, timezone('UTC', max(broker_ts)) AS last_broker_ts
FROM activity_log GROUP BY ALL
"""

ENRICH_LISTENS_SQL = f"""
WITH l AS ({CLEAN_LISTENS_SQL}), s AS ({SESSION_EVENTS_SQL}),
songs AS ({catalogue.SONG_DIM_SQL}), users AS ({catalogue.USER_DIM_SQL})
SELECT l.event_id, l.event_ts, l.user_id, l.song_id, l.action, l.ms_played, songs.song_title, songs.genre,
       songs.length_category, songs.artist_id, songs.artist_name, songs.artist_country, users.user_segment,
       users.country AS user_country, s.session_start
FROM l LEFT JOIN s ON s.event_id = l.event_id
LEFT JOIN songs ON songs.song_id = l.song_id
LEFT JOIN users ON users.user_id = l.user_id
"""

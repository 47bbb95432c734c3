"""How listening splits: repeats, royalties per artist, and a cube of totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.timeparts import MICROS_PER_DAY, utc_date
from encore.operators.activity import played_ms
from encore.plans import catalogue
from encore.plans.listening import CLEAN_LISTENS_SQL, attach_users, clean_listens


def replays_by_day(plays: DataFrame) -> DataFrame:
    """Per UTC date, the plays and how many of them repeat a song that the
    same user started up to 24 hours before.

    ``plays`` has ``user_id``, ``song_id`` and ``event_ts``, none null. Only
    the latest earlier instant matters, and it lies on the same date or the
    one before. So windows hold one date of one user's song, and the last
    instant of each date is joined to the next date."""
    key = ["user_id", "song_id", "event_date"]
    instants = (plays.groupBy("user_id", "song_id", "event_ts").agg(F.count("*").alias("plays"))
                .withColumn("event_date", utc_date("event_ts")))
    day_before = instants.groupBy(*key).agg(F.max("event_ts").alias("last_before")).withColumn(
        "event_date", F.date_add("event_date", 1))
    same_day = F.lag("event_ts").over(Window.partitionBy(*key).orderBy("event_ts"))
    timed = instants.withColumn("same_day", same_day).join(day_before, key, "left")
    since = F.unix_micros("event_ts") - F.unix_micros(F.coalesce("same_day", "last_before"))
    replays = F.sum(F.when(since <= MICROS_PER_DAY, F.col("plays")).otherwise(0))
    return (timed.groupBy("event_date").agg(F.sum("plays").alias("plays"), replays.alias("replays"))
            .withColumn("replay_rate", F.col("replays") / F.col("plays")))


def replay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each day's plays that repeat a song from the last 24 hours."""
    return replays_by_day(clean_listens(spark, data_dir, "event_ts", "user_id", "song_id", "action").where(
        "action = 'play' and event_ts is not null and user_id is not null and song_id is not null"))


def split_royalties(plays: DataFrame) -> DataFrame:
    """Each artist's part of a month's royalties under two models: by share
    of all plays, and with every listener's money going to the artists they
    played. ``plays`` has ``month``, ``user_id`` and ``artist_id``."""
    per_listener = plays.groupBy("month", "user_id", "artist_id").agg(F.count("*").alias("n"))
    listener = Window.partitionBy("month", "user_id")
    parts = per_listener.withColumn("part", F.col("n") / F.sum("n").over(listener))
    months = per_listener.groupBy("month").agg(F.sum("n").alias("all_plays"), F.count_distinct("user_id").alias("listeners"))
    artists = parts.groupBy("month", "artist_id").agg(F.sum("n").alias("plays"), F.sum("part").alias("parts"))
    return artists.join(months, "month").select(
        "month", "artist_id", "plays", (F.col("plays") / F.col("all_plays")).alias("pool_share"),
        (F.col("parts") / F.col("listeners")).alias("listener_share"))


def royalty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly royalty split per artist, by all plays and by listener."""
    plays = clean_listens(spark, data_dir, "event_ts", "user_id", "song_id", "action").where(
        "action = 'play' and event_ts is not null and user_id is not null")
    songs = catalogue.clean_songs(spark, data_dir).select(F.col("song_id").cast("bigint").alias("song_id"), "artist_id")
    return split_royalties(plays.join(songs, "song_id").select(
        F.trunc(utc_date("event_ts"), "month").alias("month"), "user_id", "artist_id"))


CUBE = ("event_date", "user_segment", "genre", "device")


def with_subtotals(totals: DataFrame, attributes: tuple[str, ...]) -> DataFrame:
    """Every row once for each subset of ``attributes``, with NULL for those outside it. The bits of
    ``subset`` say which are in it, by their place in ``CUBE``; it may hold bits of others already."""
    bits = {c: 1 << CUBE.index(c) for c in attributes}
    subsets = [0]
    for bit in bits.values():
        subsets += [subset | bit for subset in subsets]
    spread = totals.withColumn("__in", F.explode(F.array(*map(F.lit, subsets))))
    inside = {c: F.when(F.col("__in").bitwiseAND(bit) != 0, F.col(c)) for c, bit in bits.items()}
    so_far = F.col("subset") if "subset" in totals.columns else F.lit(0)
    return spread.withColumns({**inside, "subset": so_far.bitwiseOR(F.col("__in"))}).drop("__in")


def listening_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and minutes by day, age segment, genre and device,
    with every subtotal; ``grouped_by`` names the attributes of a row's total.

    Listens are first added up per user, so subtotals expand those totals and not
    the events. All totals of a user then meet in one task, which counts the user once
    per group without another shuffle. As a user has one age segment, listeners
    of different segments are different, and their numbers can be added up."""
    listens = clean_listens(spark, data_dir, "event_ts", "user_id", "song_id", "action", "device", "ms_played").where(
        "event_ts is not null")
    genres = catalogue.clean_songs(spark, data_dir).select(F.col("song_id").cast("bigint").alias("song_id"), "genre")
    known = attach_users(listens.join(genres, "song_id", "left"), catalogue.user_dim(spark, data_dir))
    per_user = known.withColumn("event_date", utc_date("event_ts")).groupBy(*CUBE, "user_id").agg(
        F.count_if(F.col("action") == "play").alias("plays"), F.sum(played_ms()).alias("ms"))
    sums = [F.sum("plays").alias("plays"), F.sum("ms").alias("ms")]
    # Eight rows come of each, so the tasks are made smaller.
    tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    once = with_subtotals(per_user.repartition(tasks, "user_id"), ("event_date", "genre", "device")).groupBy("subset", *CUBE, "user_id").agg(*sums)
    by_segment = once.groupBy("subset", *CUBE).agg(*sums, F.count("user_id").alias("listeners"))
    totals = with_subtotals(by_segment, ("user_segment",)).groupBy("subset", *CUBE).agg(*sums, F.sum("listeners").alias("listeners"))
    names = F.concat_ws(",", *[F.when(F.col("subset").bitwiseAND(1 << i) != 0, F.lit(c)) for i, c in enumerate(CUBE)])
    return totals.select(names.alias("grouped_by"), *CUBE, "plays", "listeners", (F.coalesce("ms", F.lit(0)) / 60_000).alias("minutes_played"))


# ---- SQL statements of the results above (DuckDB, over the landed tables) ----

REPLAY_RATE_SQL = f"""
WITH p AS (SELECT event_id, event_ts, user_id, song_id FROM ({CLEAN_LISTENS_SQL})
           WHERE action = 'play' AND event_ts IS NOT NULL AND user_id IS NOT NULL AND song_id IS NOT NULL),
r AS (SELECT event_ts, EXISTS (SELECT 1 FROM p e WHERE e.user_id = p.user_id AND e.song_id = p.song_id
                               AND e.event_ts < p.event_ts AND e.event_ts >= p.event_ts - INTERVAL 24 HOUR) AS again FROM p)
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS plays, count(*) FILTER (again) AS replays,
       count(*) FILTER (again) / count(*) AS replay_rate
FROM r GROUP BY ALL
"""

ROYALTY_SHARES_SQL = f"""
WITH p AS (SELECT CAST(date_trunc('month', l.event_ts) AS DATE) AS month, l.user_id, s.artist_id
           FROM ({CLEAN_LISTENS_SQL}) l JOIN ({catalogue.CLEAN_SONGS_SQL}) s ON s.song_id = l.song_id
           WHERE l.action = 'play' AND l.event_ts IS NOT NULL AND l.user_id IS NOT NULL),
u AS (SELECT month, user_id, count(*) AS n FROM p GROUP BY ALL),
m AS (SELECT month, sum(n) AS n, count(*) AS users FROM u GROUP BY ALL)
SELECT p.month, p.artist_id, count(*) AS plays, count(*) / any_value(m.n) AS pool_share,
       sum(1.0::DOUBLE / u.n) / any_value(m.users) AS listener_share
FROM p JOIN u ON u.month = p.month AND u.user_id = p.user_id JOIN m ON m.month = p.month
GROUP BY p.month, p.artist_id
"""

LISTENING_CUBE_SQL = f"""
WITH e AS (SELECT CAST(l.event_ts AS DATE) AS event_date, u.user_segment, s.genre, l.device, l.action, l.user_id,
                  CASE WHEN l.ms_played >= 0 THEN l.ms_played ELSE 0 END AS ms
           FROM ({CLEAN_LISTENS_SQL}) l
           LEFT JOIN ({catalogue.CLEAN_SONGS_SQL}) s ON s.song_id = l.song_id
           LEFT JOIN ({catalogue.USER_DIM_SQL}) u ON u.user_id = l.user_id
           WHERE l.event_ts IS NOT NULL)
SELECT concat_ws(',', CASE WHEN GROUPING(event_date) = 0 THEN 'event_date' END,
                 CASE WHEN GROUPING(user_segment) = 0 THEN 'user_segment' END,
                 CASE WHEN GROUPING(genre) = 0 THEN 'genre' END, CASE WHEN GROUPING(device) = 0 THEN 'device' END) AS grouped_by,
       event_date, user_segment, genre, device, count(*) FILTER (action = 'play') AS plays,
       count(DISTINCT user_id) AS listeners, sum(ms) / 60000 AS minutes_played
FROM e GROUP BY CUBE (event_date, user_segment, genre, device)
"""

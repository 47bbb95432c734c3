"""Charts and catalogue-joined listening reports.

Songs and users are joined through their dimensions (``song_dim``,
``user_dim``). Spark chooses the join strategy from measured sizes: a
broadcast while the dimension is under the broadcast threshold, otherwise a
sort-merge join whose hot-track partition adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import canonical_country
from encore.functions.country import CANONICAL_COUNTRY_SQL
from encore.functions.timeparts import utc_date, week_start
from encore.operators import activity
from encore.operators.ranking import top_k
from encore.plans import catalogue
from encore.plans.listening import CLEAN_LISTENS_SQL, attach_songs, clean_listens

CANONICAL_LISTENER_COUNTRIES = ("India", "United States", "United Kingdom")


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listens(spark, data_dir).where(F.col("action") == "play")


def _songs_in_dim(listens: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """Listens whose song is in song_dim, with its attributes."""
    s = catalogue.song_dim(spark, data_dir).withColumn("__sid", F.col("song_id").cast("bigint")).drop("song_id")
    return listens.join(s, listens["song_id"] == s["__sid"], "inner").drop("__sid")


def _users_in_dim(listens: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    u = catalogue.user_dim(spark, data_dir).select(
        F.col("user_id").alias("__uid"), "user_segment", F.col("country").alias("user_country"), "subscription")
    return listens.join(u, listens["user_id"] == u["__uid"], "inner").drop("__uid")


def top_songs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played songs of each UTC day."""
    plays = _plays(spark, data_dir).where(F.col("event_ts").isNotNull() & F.col("song_id").isNotNull())
    counts = plays.groupBy(utc_date("event_ts").alias("event_date"), "song_id").agg(
        F.count(F.lit(1)).alias("plays"))
    top = top_k(counts, ["event_date"], [F.desc("plays"), F.asc("song_id")], 10)
    titles = catalogue.song_dim(spark, data_dir).select(F.col("song_id").cast("bigint").alias("__sid"), "song_title")
    out = top.join(titles, top["song_id"] == titles["__sid"], "left")
    return out.select("event_date", F.col("rank").cast("int").alias("rank"), "song_id", "plays", "song_title")


def weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly top-50 songs with each song's rank in the previous week's chart."""
    plays = _plays(spark, data_dir).where(F.col("event_ts").isNotNull() & F.col("song_id").isNotNull())
    counts = plays.groupBy(week_start(utc_date("event_ts")).alias("week_start"), "song_id").agg(
        F.count(F.lit(1)).alias("plays"))
    chart = top_k(counts, ["week_start"], [F.desc("plays"), F.asc("song_id")], 50).withColumn(
        "rank", F.col("rank").cast("int"))
    prev = chart.select(F.date_add("week_start", 7).alias("__week"), F.col("song_id").alias("__sid"),
                        F.col("rank").alias("prev_rank"))
    out = chart.join(prev, (chart["week_start"] == prev["__week"]) & (chart["song_id"] == prev["__sid"]), "left")
    return out.select("week_start", "rank", "song_id", "plays", "prev_rank")


def _plays_with_artist_and_listener(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = _plays(spark, data_dir)
    j = attach_songs(plays, catalogue.song_dim(spark, data_dir)).where(F.col("artist_country").isNotNull())
    j = _users_in_dim(j, spark, data_dir)
    return j.withColumn("listener_country", canonical_country("user_country"))


def top_artists_by_listener_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most played artists among listeners of each canonical country."""
    j = _plays_with_artist_and_listener(spark, data_dir)
    counts = j.groupBy("listener_country", "artist_id", "artist_name").agg(F.count(F.lit(1)).alias("plays"))
    top = top_k(counts, ["listener_country"], [F.desc("plays"), F.asc("artist_id")], 5)
    return top.select("listener_country", F.col("rank").cast("int").alias("rank"), "artist_id", "artist_name", "plays")


def home_country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of plays going to artists from the listener's own country."""
    j = _plays_with_artist_and_listener(spark, data_dir).where(
        F.col("listener_country").isin(*CANONICAL_LISTENER_COUNTRIES))
    g = j.groupBy("listener_country").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("artist_country") == F.col("listener_country")).cast("bigint").alias("home_plays"))
    return g.withColumn("home_share", F.col("home_plays") / F.col("plays"))


def genre_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily plays per genre over the whole date run, with a trailing
    seven-day average."""
    plays = _songs_in_dim(_plays(spark, data_dir).where(F.col("event_ts").isNotNull()), spark, data_dir)
    daily = plays.groupBy("genre", utc_date("event_ts").alias("event_date")).agg(F.count(F.lit(1)).alias("plays"))
    bounds = daily.agg(F.min("event_date").alias("__lo"), F.max("event_date").alias("__hi"))
    genres = daily.select("genre").distinct()
    # One row with the date run, broadcast to every genre.
    grid = genres.join(F.broadcast(bounds), how="cross").select(
        "genre", "__lo", F.explode(F.sequence("__lo", "__hi")).alias("event_date"))
    counted = daily.select(F.col("genre").alias("__g"), F.col("event_date").alias("__d"), F.col("plays").alias("__n"))
    filled = grid.join(counted, grid["genre"].eqNullSafe(counted["__g"]) & (grid["event_date"] == counted["__d"]),
                       "left").select("genre", "event_date", "__lo", F.coalesce("__n", F.lit(0)).alias("plays"))
    w = Window.partitionBy("genre").orderBy(F.unix_date("event_date")).rangeBetween(-6, 0)
    in_window = F.least(F.lit(7), F.datediff("event_date", "__lo") + 1)
    return filled.select("genre", "event_date", F.col("plays").cast("bigint").alias("plays"),
                         (F.sum("plays").over(w) / in_window).alias("plays_7d_avg"))


def skip_rate_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, skips and skip rate per song length category."""
    j = _songs_in_dim(clean_listens(spark, data_dir), spark, data_dir)
    g = j.groupBy("length_category").agg(
        F.count_if(F.col("action") == "play").cast("bigint").alias("plays"),
        F.count_if(F.col("action") == "skip").cast("bigint").alias("skips"))
    return g.withColumn("skip_rate", activity.rate("skips", "plays"))


def listening_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners, plays, skips and likes per user age segment."""
    j = _users_in_dim(clean_listens(spark, data_dir), spark, data_dir)
    g = j.groupBy("user_segment").agg(
        F.count_distinct("user_id").alias("listeners"),
        F.count_if(F.col("action") == "play").cast("bigint").alias("plays"),
        F.count_if(F.col("action") == "skip").cast("bigint").alias("skips"),
        F.count_if(F.col("action") == "like").cast("bigint").alias("likes"))
    return g.withColumn("plays_per_listener", F.col("plays") / F.col("listeners"))


def subscription_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, active users, plays and minutes per active user by tier."""
    per_user = clean_listens(spark, data_dir).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_if(F.col("action") == "play").cast("bigint").alias("__plays"),
        F.sum(activity.played_ms()).alias("__ms"))
    users = catalogue.user_dim(spark, data_dir).select("user_id", "subscription")
    j = users.join(per_user, "user_id", "left")
    g = j.groupBy("subscription").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.col("__plays")).alias("active_users"),
        F.coalesce(F.sum("__plays"), F.lit(0)).cast("bigint").alias("plays"),
        F.coalesce(F.sum("__ms"), F.lit(0)).alias("__ms"))
    return g.select("subscription", "users", "active_users", "plays",
                    F.when(F.col("active_users") > 0, F.col("__ms") / 60000.0 / F.col("active_users"))
                    .alias("minutes_per_active_user"))


def artist_reach_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly distinct listeners and plays per artist."""
    j = _songs_in_dim(clean_listens(spark, data_dir).where(F.col("event_ts").isNotNull()), spark, data_dir)
    return j.groupBy(week_start(utc_date("event_ts")).alias("week_start"), "artist_id").agg(
        F.count_distinct("user_id").alias("listeners"),
        F.count_if(F.col("action") == "play").cast("bigint").alias("plays"))


def song_completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average fraction of each song that its measured plays cover."""
    plays = _plays(spark, data_dir).where(F.col("ms_played") >= 0)
    j = _songs_in_dim(plays, spark, data_dir)
    completion = F.least(F.col("ms_played") / (F.col("duration_sec") * 1000.0), F.lit(1.0))
    return (j.withColumn("completion", completion)
            .groupBy(F.col("song_id").cast("int").alias("song_id"))
            .agg(F.count(F.lit(1)).alias("measured_plays"), F.avg("completion").alias("avg_completion")))


def song_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each song was first played and its first seven days."""
    plays = _plays(spark, data_dir).where(F.col("event_ts").isNotNull() & F.col("song_id").isNotNull())
    first = plays.groupBy("song_id").agg(F.min("event_ts").alias("first_play_ts"))
    week = plays.join(first, "song_id").where(
        F.col("event_ts") < F.col("first_play_ts") + F.expr("INTERVAL 7 DAYS"))
    # Grouped by song and listener first: an exchange on both after the join
    # lets adaptive execution split a hot song's partition.
    per_user = (week.repartition("song_id", "user_id").groupBy("song_id", "first_play_ts", "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("song_id", "first_play_ts").agg(
        F.sum("n").alias("first_week_plays"), F.count("user_id").alias("first_week_listeners"))


def user_top_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's favourite genre and its share of their plays."""
    plays = _plays(spark, data_dir).where(F.col("user_id").isNotNull())
    j = _songs_in_dim(plays, spark, data_dir).where(F.col("genre").isNotNull())
    per_genre = j.groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("n"))
    # Most plays first, then the smaller genre text: a min over a struct,
    # combined map-side.
    best = per_genre.groupBy("user_id").agg(
        F.sum("n").alias("total"), F.min(F.struct((-F.col("n")).alias("neg"), "genre", "n")).alias("best"))
    return best.select("user_id", F.col("best.genre").alias("top_genre"),
                       F.col("best.n").alias("genre_plays"),
                       (F.col("best.n") / F.col("total")).alias("genre_share"))


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs, played songs and unplayed songs per catalogue genre."""
    played = clean_listens(spark, data_dir).where(F.col("song_id").isNotNull()).select(
        F.col("song_id").alias("__sid")).distinct().withColumn("__played", F.lit(True))
    songs = catalogue.song_dim(spark, data_dir).select("song_id", "genre")
    j = songs.join(played, songs["song_id"].cast("bigint") == played["__sid"], "left")
    g = j.groupBy("genre").agg(F.count(F.lit(1)).alias("songs"),
                               F.count("__played").alias("played_songs"))
    return g.withColumn("unplayed_songs", F.col("songs") - F.col("played_songs"))


def heavy_hitter_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs taking at least one percent of a day's plays, with their plays.

    Counts per (day, song) are exact and cheap: partial aggregation folds
    each map task's rows into one row per (day, song) before the shuffle."""
    plays = _plays(spark, data_dir).where(F.col("event_ts").isNotNull() & F.col("song_id").isNotNull())
    per_song = plays.groupBy(utc_date("event_ts").alias("event_date"), "song_id").agg(
        F.count(F.lit(1)).alias("plays_est"))
    per_day = per_song.groupBy(F.col("event_date").alias("__d")).agg(F.sum("plays_est").alias("__total"))
    j = per_song.join(per_day, per_song["event_date"] == per_day["__d"])
    return j.where(F.col("plays_est") >= 0.01 * F.col("__total")).select("event_date", "song_id", "plays_est")


def artist_weekly_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week plays and listeners per catalogue artist, to spot
    rising artists: this week's figures beside the week before's (NULL when
    the artist had no listens that week) and the change in plays."""
    j = _songs_in_dim(clean_listens(spark, data_dir).where(F.col("event_ts").isNotNull()), spark, data_dir)
    weekly = j.groupBy(week_start(utc_date("event_ts")).alias("week_start"), "artist_id").agg(
        F.count_if(F.col("action") == "play").cast("bigint").alias("plays"),
        F.count_distinct("user_id").alias("listeners"))
    prev = weekly.select(F.date_add("week_start", 7).alias("__week"), F.col("artist_id").alias("__aid"),
                         F.col("plays").alias("prev_plays"), F.col("listeners").alias("prev_listeners"))
    out = weekly.join(prev, (weekly["week_start"] == prev["__week"]) & (weekly["artist_id"] == prev["__aid"]), "left")
    return out.select("week_start", "artist_id", "plays", "listeners", "prev_plays", "prev_listeners",
                      (F.col("plays") - F.col("prev_plays")).alias("play_change"))


# ---- SQL statements of the results above (DuckDB, over the landed tables) ----


_PLAYS = f"(SELECT * FROM ({CLEAN_LISTENS_SQL}) WHERE action = 'play')"

TOP_SONGS_DAILY_SQL = f"""
WITH p AS (SELECT CAST(event_ts AS DATE) AS event_date, song_id, count(*) AS plays FROM {_PLAYS}
           WHERE event_ts IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY event_date ORDER BY plays DESC, song_id) AS INTEGER) AS rank
      FROM p),
songs AS ({catalogue.SONG_DIM_SQL})
SELECT r.event_date, r.rank, r.song_id, r.plays, songs.song_title
FROM r LEFT JOIN songs ON songs.song_id = r.song_id WHERE r.rank <= 10
"""

WEEKLY_CHART_SQL = f"""
WITH p AS (SELECT CAST(date_trunc('week', event_ts) AS DATE) AS week_start, song_id, count(*) AS plays
           FROM {_PLAYS} WHERE event_ts IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL),
c AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id)
                                    AS INTEGER) AS rank FROM p) WHERE rank <= 50)
SELECT c.week_start, c.rank, c.song_id, c.plays, prev.rank AS prev_rank
FROM c LEFT JOIN c AS prev ON prev.song_id = c.song_id AND prev.week_start = c.week_start - INTERVAL 7 DAY
"""

_PLAYS_WITH_ARTIST_AND_LISTENER = f"""
SELECT p.*, s.artist_id, s.artist_name, s.artist_country,
       {CANONICAL_COUNTRY_SQL.replace("{x}", "u.country")} AS listener_country
FROM {_PLAYS} p
JOIN ({catalogue.SONG_DIM_SQL}) s ON s.song_id = p.song_id
JOIN ({catalogue.USER_DIM_SQL}) u ON u.user_id = p.user_id
WHERE s.artist_country IS NOT NULL
"""

TOP_ARTISTS_BY_LISTENER_COUNTRY_SQL = f"""
WITH j AS ({_PLAYS_WITH_ARTIST_AND_LISTENER}),
g AS (SELECT listener_country, artist_id, artist_name, count(*) AS plays FROM j GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY listener_country ORDER BY plays DESC, artist_id)
                     AS INTEGER) AS rank FROM g)
SELECT listener_country, rank, artist_id, artist_name, plays FROM r WHERE rank <= 5
"""

HOME_COUNTRY_SHARE_SQL = f"""
WITH j AS ({_PLAYS_WITH_ARTIST_AND_LISTENER})
SELECT listener_country, count(*) AS plays, count(*) FILTER (WHERE artist_country = listener_country) AS home_plays,
       count(*) FILTER (WHERE artist_country = listener_country) / count(*) AS home_share
FROM j WHERE listener_country IN ('India', 'United States', 'United Kingdom') GROUP BY ALL
"""

GENRE_DAILY_TREND_SQL = f"""
WITH j AS (SELECT s.genre, CAST(p.event_ts AS DATE) AS event_date FROM {_PLAYS} p
           JOIN ({catalogue.SONG_DIM_SQL}) s ON s.song_id = p.song_id WHERE p.event_ts IS NOT NULL),
bounds AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM j),
dates AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS event_date, lo FROM bounds),
genres AS (SELECT DISTINCT genre FROM j),
daily AS (SELECT genre, event_date, count(*) AS plays FROM j GROUP BY ALL),
grid AS (SELECT g.genre, d.event_date, d.lo, coalesce(daily.plays, 0) AS plays FROM genres g CROSS JOIN dates d
         LEFT JOIN daily ON daily.genre IS NOT DISTINCT FROM g.genre AND daily.event_date = d.event_date)
SELECT genre, event_date, plays,
       sum(plays) OVER (PARTITION BY genre ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         / least(7, event_date - lo + 1) AS plays_7d_avg
FROM grid
"""

SKIP_RATE_BY_LENGTH_SQL = f"""
WITH j AS (SELECT l.action, s.length_category FROM ({CLEAN_LISTENS_SQL}) l
           JOIN ({catalogue.SONG_DIM_SQL}) s ON s.song_id = l.song_id)
SELECT length_category, count(*) FILTER (WHERE action = 'play') AS plays,
       count(*) FILTER (WHERE action = 'skip') AS skips,
       CASE WHEN count(*) FILTER (WHERE action = 'play') > 0 THEN
         count(*) FILTER (WHERE action = 'skip') / count(*) FILTER (WHERE action = 'play') END AS skip_rate
FROM j GROUP BY ALL
"""

LISTENING_BY_SEGMENT_SQL = f"""
WITH j AS (SELECT l.user_id, l.action, u.user_segment FROM ({CLEAN_LISTENS_SQL}) l
           JOIN ({catalogue.USER_DIM_SQL}) u ON u.user_id = l.user_id)
SELECT user_segment, count(DISTINCT user_id) AS listeners, count(*) FILTER (WHERE action = 'play') AS plays,
       count(*) FILTER (WHERE action = 'skip') AS skips, count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'play') / count(DISTINCT user_id) AS plays_per_listener
FROM j GROUP BY ALL
"""

SUBSCRIPTION_ENGAGEMENT_SQL = f"""
WITH per_user AS (SELECT user_id, count(*) FILTER (WHERE action = 'play') AS plays,
                         coalesce(sum(ms_played) FILTER (WHERE ms_played >= 0), 0) AS ms
                  FROM ({CLEAN_LISTENS_SQL}) WHERE user_id IS NOT NULL GROUP BY user_id),
j AS (SELECT u.subscription, p.user_id AS active, p.plays, p.ms FROM ({catalogue.USER_DIM_SQL}) u
      LEFT JOIN per_user p ON p.user_id = u.user_id)
SELECT subscription, count(*) AS users, count(active) AS active_users, CAST(coalesce(sum(plays), 0) AS BIGINT) AS plays,
       CASE WHEN count(active) > 0 THEN coalesce(sum(ms), 0) / 60000.0 / count(active) END AS minutes_per_active_user
FROM j GROUP BY ALL
"""

ARTIST_REACH_WEEKLY_SQL = f"""
WITH j AS (SELECT l.*, s.artist_id FROM ({CLEAN_LISTENS_SQL}) l JOIN ({catalogue.SONG_DIM_SQL}) s
           ON s.song_id = l.song_id WHERE l.event_ts IS NOT NULL)
SELECT CAST(date_trunc('week', event_ts) AS DATE) AS week_start, artist_id, count(DISTINCT user_id) AS listeners,
       count(*) FILTER (WHERE action = 'play') AS plays
FROM j GROUP BY ALL
"""

SONG_COMPLETION_RATE_SQL = f"""
WITH j AS (SELECT s.song_id, least(p.ms_played / (s.duration_sec * 1000.0), 1.0) AS completion FROM {_PLAYS} p
           JOIN ({catalogue.SONG_DIM_SQL}) s ON s.song_id = p.song_id WHERE p.ms_played >= 0)
SELECT song_id, count(*) AS measured_plays, avg(completion) AS avg_completion FROM j GROUP BY ALL
"""

SONG_DISCOVERY_SQL = f"""
WITH p AS (SELECT * FROM {_PLAYS} WHERE event_ts IS NOT NULL AND song_id IS NOT NULL),
f AS (SELECT song_id, min(event_ts) AS first_play_ts FROM p GROUP BY song_id)
SELECT f.song_id, f.first_play_ts, count(*) AS first_week_plays, count(DISTINCT p.user_id) AS first_week_listeners
FROM f JOIN p ON p.song_id = f.song_id AND p.event_ts < f.first_play_ts + INTERVAL 7 DAY
GROUP BY ALL
"""

USER_TOP_GENRE_SQL = f"""
WITH j AS (SELECT p.user_id, s.genre FROM {_PLAYS} p JOIN ({catalogue.SONG_DIM_SQL}) s ON s.song_id = p.song_id
           WHERE p.user_id IS NOT NULL AND s.genre IS NOT NULL),
g AS (SELECT user_id, genre, count(*) AS n FROM j GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre) AS rn,
             sum(n) OVER (PARTITION BY user_id) AS total FROM g)
SELECT user_id, genre AS top_genre, n AS genre_plays, n / total AS genre_share FROM r WHERE rn = 1
"""

CATALOGUE_COVERAGE_SQL = f"""
WITH played AS (SELECT DISTINCT song_id FROM ({CLEAN_LISTENS_SQL}) WHERE song_id IS NOT NULL),
s AS (SELECT d.genre, d.song_id IN (SELECT song_id FROM played) AS was_played FROM ({catalogue.SONG_DIM_SQL}) d)
SELECT genre, count(*) AS songs, count(*) FILTER (WHERE was_played) AS played_songs,
       count(*) FILTER (WHERE NOT was_played) AS unplayed_songs
FROM s GROUP BY ALL
"""

HEAVY_HITTER_SONGS_EXACT_SQL = f"""
WITH p AS (SELECT CAST(event_ts AS DATE) AS event_date, song_id, count(*) AS plays_est FROM {_PLAYS}
           WHERE event_ts IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL)
SELECT event_date, song_id, plays_est FROM p
QUALIFY plays_est >= 0.01 * sum(plays_est) OVER (PARTITION BY event_date)
"""

ARTIST_WEEKLY_MOMENTUM_SQL = f"""
WITH j AS (SELECT l.*, s.artist_id FROM ({CLEAN_LISTENS_SQL}) l JOIN ({catalogue.SONG_DIM_SQL}) s
           ON s.song_id = l.song_id WHERE l.event_ts IS NOT NULL),
w AS (SELECT CAST(date_trunc('week', event_ts) AS DATE) AS week_start, artist_id,
             count(*) FILTER (WHERE action = 'play') AS plays, count(DISTINCT user_id) AS listeners
      FROM j GROUP BY ALL)
SELECT w.week_start, w.artist_id, w.plays, w.listeners, p.plays AS prev_plays, p.listeners AS prev_listeners,
       w.plays - p.plays AS play_change
FROM w LEFT JOIN w AS p ON p.artist_id = w.artist_id AND p.week_start = w.week_start - INTERVAL 7 DAY
"""

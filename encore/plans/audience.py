"""How far the audiences of artists overlap, from one small sketch per artist and week.

A theta sketch keeps the smallest hashes of the users seen. Sketches of any weeks merge
into that of the whole time, and two of them tell how many users both saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timeparts import utc_date, week_start
from encore.plans import catalogue
from encore.plans.listening import CLEAN_LISTENS_SQL, clean_listens
from encore.sources.workspace import job_dir

#: A sketch keeps 2 ** 18 hashes, 2 MB, at most. Up to so many users it is exact; beyond,
#: an overlap is off by a fifth of a percent of both audiences together in the usual case.
SKETCH_BITS = 18
#: Share of a week's users from which an artist is widely heard.
WIDELY = 0.01


def weekly_audiences(listens: DataFrame, songs: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Per week and artist: ``users`` (exact), their ``sketch``, and ``week_users``, those of the whole week."""
    artists = songs.where("artist_id is not null").select(F.col("song_id").cast("bigint").alias("song_id"), "artist_id")
    heard = (listens.where("event_ts is not null and user_id is not null").select("song_id", "user_id", week_start(utc_date("event_ts")).alias("week_start"))
             .join(artists, "song_id").select("week_start", "artist_id", "user_id").distinct())
    weeks = heard.groupBy("week_start").agg(F.count_distinct("user_id").alias("week_users"))
    return (heard.groupBy("week_start", "artist_id").agg(F.count("*").alias("users"), F.theta_sketch_agg("user_id", bits).alias("sketch"))
            .join(weeks, "week_start"))


def audience_overlaps(audiences: DataFrame, share: float = WIDELY, bits: int = SKETCH_BITS) -> DataFrame:
    """Shared users of every two artists that are widely heard in a week: in that week, and up to its end."""
    wide = audiences.where(F.col("users") >= share * F.col("week_users")).select("week_start", "artist_id", F.col("sketch").alias("week"))
    earlier = audiences.select("artist_id", F.col("week_start").alias("since"), "sketch")
    so_far = (wide.select("week_start", "artist_id").join(earlier, "artist_id").where("since <= week_start")
              .groupBy("week_start", "artist_id").agg(F.theta_union_agg("sketch", bits).alias("total")))
    wide = wide.join(so_far, ["week_start", "artist_id"])
    side = lambda x: wide.select("week_start", *[F.col(c).alias(f"{n}_{x}") for c, n in (("artist_id", "artist"), ("week", "week"), ("total", "total"))])
    shared = lambda kind: F.theta_sketch_estimate(F.theta_intersection(f"{kind}_a", f"{kind}_b")).cast("double").alias(f"{kind}_shared_est")
    return side("a").join(side("b"), "week_start").where("artist_a < artist_b").select("week_start", "artist_a", "artist_b", shared("week"), shared("total"))


def artist_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners that widely heard artists share, per week and to date."""
    stored = f"{job_dir(spark, 'artist_audience_overlap', data_dir)}/audiences"
    weekly_audiences(clean_listens(spark, data_dir, "event_ts", "user_id", "song_id"), catalogue.song_dim(spark, data_dir)).write.mode("overwrite").parquet(stored)
    return audience_overlaps(spark.read.parquet(stored))


# ---- SQL statement of the exact overlaps (DuckDB, over the landed tables) ----

AUDIENCE_OVERLAP_EXACT_SQL = f"""
WITH l AS ({CLEAN_LISTENS_SQL}), songs AS ({catalogue.SONG_DIM_SQL}),
h AS (SELECT DISTINCT CAST(date_trunc('week', l.event_ts) AS DATE) AS week_start, s.artist_id, l.user_id
      FROM l JOIN songs s ON s.song_id = l.song_id WHERE l.event_ts IS NOT NULL AND l.user_id IS NOT NULL AND s.artist_id IS NOT NULL),
w AS (SELECT week_start, artist_id FROM h GROUP BY week_start, artist_id
      HAVING count(*) >= 0.01 * (SELECT count(DISTINCT user_id) FROM h t WHERE t.week_start = h.week_start)),
p AS (SELECT a.week_start, a.artist_id AS artist_a, b.artist_id AS artist_b FROM w a JOIN w b ON a.week_start = b.week_start AND a.artist_id < b.artist_id),
f AS (SELECT artist_id, user_id, min(week_start) AS since FROM h GROUP BY ALL),
now AS (SELECT p.*, count(*) AS n FROM p JOIN h a ON a.week_start = p.week_start AND a.artist_id = artist_a
        JOIN h b ON b.week_start = p.week_start AND b.artist_id = artist_b AND a.user_id = b.user_id GROUP BY ALL),
ever AS (SELECT p.*, count(*) AS n FROM p JOIN f a ON a.since <= p.week_start AND a.artist_id = artist_a
         JOIN f b ON b.since <= p.week_start AND b.artist_id = artist_b AND a.user_id = b.user_id GROUP BY ALL)
SELECT p.*, CAST(coalesce(now.n, 0) AS DOUBLE) AS week_shared_est, CAST(coalesce(ever.n, 0) AS DOUBLE) AS total_shared_est
FROM p LEFT JOIN now USING (week_start, artist_a, artist_b) LEFT JOIN ever USING (week_start, artist_a, artist_b)
"""

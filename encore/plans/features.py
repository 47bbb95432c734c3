"""Features of listens as they stood at the time, for models that must not see the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timeparts import seconds_between
from encore.operators.history import join_as_of, with_earlier
from encore.plans import catalogue
from encore.plans.listening import CLEAN_LISTENS_SQL, clean_listens


def build_point_in_time_features(listens: DataFrame, profiles: DataFrame) -> DataFrame:
    """Plays and skips of ``listens`` with what was known just before each: the
    listener's and the song's history and the version of the profile that was valid."""
    events = (listens.where(F.col("action").isin("play", "skip")).dropna(subset=["event_ts", "user_id", "song_id"])
              .select("event_id", "event_ts", "user_id", "song_id", (F.col("action") == "skip").alias("skipped"), F.unix_micros("event_ts").alias("at")))
    one, skip = F.lit(1).cast("bigint"), F.col("skipped").cast("bigint")
    out = with_earlier(events, ["song_id"], "at", sums={"song_events": one, "song_skips": skip})
    # The listener's history and profile come from one pass, whose summaries don't need the song's figures.
    out = join_as_of(out, profiles, "user_id", "event_ts", "valid_from", ["subscription", "user_segment"], sums={"user_events": one, "user_skips": skip},
                     highest={"previous": F.col("event_ts")}, summarized=events)
    return out.select("event_id", "event_ts", "user_id", "song_id", "skipped", "user_events", "user_skips", "song_events", "song_skips",
                      seconds_between("event_ts", "previous").alias("sec_since_previous"), "subscription", "user_segment")


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play or skip with the song's, listener's and profile's state at that moment."""
    return build_point_in_time_features(clean_listens(spark, data_dir, "event_ts", "user_id", "song_id", "action"), catalogue.user_dim_history(spark, data_dir))


# ---- SQL statement of the features (DuckDB, over the landed tables) ----

POINT_IN_TIME_FEATURES_SQL = f"""
WITH l AS ({CLEAN_LISTENS_SQL}), versions AS ({catalogue.USER_DIM_HISTORY_SQL}),
e AS (SELECT event_id, event_ts, user_id, song_id, action = 'skip' AS skipped FROM l
      WHERE action IN ('play', 'skip') AND event_ts IS NOT NULL AND user_id IS NOT NULL AND song_id IS NOT NULL)
SELECT e.event_id, e.event_ts, e.user_id, e.song_id, e.skipped,
       count(*) OVER u AS user_events, count(*) FILTER (WHERE e.skipped) OVER u AS user_skips,
       count(*) OVER s AS song_events, count(*) FILTER (WHERE e.skipped) OVER s AS song_skips,
       (epoch_us(e.event_ts) - epoch_us(max(e.event_ts) OVER u)) / 1e6 AS sec_since_previous, v.subscription, v.user_segment
FROM e LEFT JOIN versions v ON v.user_id = e.user_id AND v.valid_from <= e.event_ts AND (v.valid_to > e.event_ts OR v.valid_to IS NULL)
WINDOW u AS (PARTITION BY e.user_id ORDER BY e.event_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       s AS (PARTITION BY e.song_id ORDER BY e.event_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

"""Listening events: standardization and per-event enrichment.

``standardize_events`` produces the clean listens every report starts from:
the action trimmed and lower-cased, unknown actions dropped, one row per
event id. Rows sharing an event id are identical redelivered copies, so any
copy serves: the deduplication keeps the first value of each column per
event id, combined map-side. Columns a report does not use drop out of that
aggregate, so the Parquet scan reads only the columns the report needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.text import ACTIONS, normalized_action
from encore.functions.timeparts import utc_date, week_start

LISTEN_COLUMNS = ("event_id", "event_ts", "user_id", "song_id", "action", "device", "ms_played", "received_ts")


def standardize_events(events: DataFrame, *columns: str) -> DataFrame:
    """Normalize ``action``, keep play/pause/skip/like, one row per event_id.

    With ``columns``, only the event id and those are kept. Copies are then
    equal rows, which Spark removes in a hash aggregate without sorting."""
    out = events.withColumn("action", normalized_action("action")).where(F.col("action").isin(*ACTIONS))
    return out.select("event_id", *columns).distinct() if columns else out.dropDuplicates(["event_id"])


def played_ms(col: str = "ms_played") -> Column:
    """ms_played where it is a real duration (non-null, not negative), else 0."""
    return F.when(F.col(col) >= 0, F.col(col)).otherwise(F.lit(0))


def action_counts(action_col: str = "action") -> list[Column]:
    """plays, skips, likes and pauses as bigint counts."""
    return [
        F.count_if(F.col(action_col) == a).cast("bigint").alias(f"{a}s")
        for a in ("play", "skip", "like", "pause")
    ]


def rate(numerator: str, denominator: str) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    return F.when(F.col(denominator) > 0, F.col(numerator).cast("double") / F.col(denominator))


def engagement(listens: DataFrame, key: str, listeners: bool = False) -> DataFrame:
    """Per-``key`` action counts, skip and like rates and time listened."""
    aggs = action_counts() + [F.sum(played_ms()).cast("bigint").alias("listened_ms")]
    if listeners:
        aggs.append(F.count_distinct("user_id").alias("listeners"))
    g = listens.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return g.withColumns({
        "skip_rate": rate("skips", "plays"),
        "like_rate": rate("likes", "plays"),
        "listened_ms": F.coalesce("listened_ms", F.lit(0)).cast("bigint"),
    })


def with_event_date(listens: DataFrame, col: str = "event_date") -> DataFrame:
    return listens.withColumn(col, utc_date("event_ts"))


def period_activity(listens: DataFrame, period: str = "day") -> DataFrame:
    """Events and distinct listeners per period and action."""
    day = utc_date("event_ts")
    key = day.alias("event_date") if period == "day" else week_start(day).alias("week_start")
    return (listens.where(F.col("event_ts").isNotNull())
            .groupBy(key, "action")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("listeners")))

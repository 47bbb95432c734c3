"""Landed tables: one Parquet dataset per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTEN_EVENTS = "listen_events"
ACTIVITY_LOG = "activity_log"
USER_PROFILES = "user_profiles"
SONG_FEED = "song_feed"
ARTIST_FEED = "artist_feed"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; columns are pruned and filters
    pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))

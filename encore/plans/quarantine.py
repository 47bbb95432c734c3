"""The raw rows that the ingest jobs drop as invalid, kept with their reason.

Each raw table is read once: rejected rows are written with all their columns,
and the rows seen and accepted are counted on the way.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore.functions import numbers
from encore.functions.text import CLEAN_SONG_TITLE_SQL
from encore.operators import cleaning
from encore.sources import files, tables
from encore.sources.workspace import job_dir

log = logging.getLogger("encore.quarantine")


def _first_failed(*checks: tuple[str, Column]) -> Column:
    """The name of the first check that is false or null; null for rows that pass all."""
    reason = F.lit(None).cast("string")
    for name, passes in reversed(checks):
        reason = F.when(F.coalesce(passes, F.lit(False)), reason).otherwise(name)
    return reason


def user_reason(users: DataFrame) -> DataFrame:
    return users.withColumn("reason", _first_failed(("age", cleaning.numeric_view(users, "age").between(13, 85))))


def artist_reason(artists: DataFrame) -> DataFrame:
    return artists.withColumn("reason", _first_failed(("artist_id", numbers.lenient_int("artist_id", artists.schema["artist_id"].dataType) > 0)))


def song_reason(songs: DataFrame) -> DataFrame:
    cleaned = cleaning.cast_ints(cleaning.clean_song_titles(songs), cleaning.SONG_INT_COLUMNS)
    return cleaned.withColumn("reason", _first_failed(("duration_sec", F.col("duration_sec") > 60), ("song_title", F.length("song_title") > 1),
                                                      ("artist_id", F.col("artist_id") > 0)))


#: Dataset, its raw table, its key and how its rows are judged.
DATASETS = (("users", tables.USER_PROFILES, "user_id", user_reason), ("artists", tables.ARTIST_FEED, "artist_id", artist_reason),
            ("songs", tables.SONG_FEED, "song_id", song_reason))


@dataclass
class Quarantine:
    """``rows`` were read; those ``rejected`` are in ``rejects``, with all raw columns and ``reason``."""

    rejects: DataFrame
    rows: int
    accepted: int
    rejected: int


def quarantine(raw: DataFrame, judge: Callable[[DataFrame], DataFrame], path: str) -> Quarantine:
    """Write the rows to which ``judge`` gives a ``reason`` to ``path``, unchanged, and count all rows in the same pass."""
    counts = Observation()
    judged = judge(raw.withColumn("__raw", F.struct(*[F.col(c) for c in raw.columns])))
    seen = judged.select("__raw", "reason").observe(counts, F.count(F.lit(1)).alias("rows"), F.count("reason").alias("rejected"))
    files.write_parquet(seen.where("reason is not null").select("__raw.*", "reason"), path)
    rows, rejected = counts.get["rows"], counts.get["rejected"]
    return Quarantine(raw.sparkSession.read.parquet(path), rows, rows - rejected, rejected)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw user, artist and song rows that the ingest jobs drop as invalid, each with its reason."""
    root, found = job_dir(spark, "ingest_rejects", data_dir), []
    for dataset, table, key, judge in DATASETS:
        kept = quarantine(tables.load(spark, data_dir, table), judge, f"{root}/{dataset}")
        log.info("%s: %d rows, %d accepted, %d rejected", dataset, kept.rows, kept.accepted, kept.rejected)
        found.append(kept.rejects.select(F.lit(dataset).alias("dataset"), F.col(key).cast("string").alias("record_id"), "updated_ts", "reason"))
    users, artists, songs = found
    return users.union(artists).union(songs)


# ---- SQL statement of the rejects (DuckDB, over the landed tables) ----

def _int(column: str) -> str:
    return numbers.LENIENT_INT_SQL.replace("{x}", column)


INGEST_REJECTS_SQL = f"""
WITH songs AS (SELECT song_id, updated_ts, {_int('duration_sec')} AS duration, {CLEAN_SONG_TITLE_SQL.replace('{x}', 'song_title')} AS title,
                      {_int('artist_id')} AS artist FROM song_feed),
judged AS (
  SELECT 'users' AS dataset, CAST(user_id AS VARCHAR) AS record_id, updated_ts, CASE WHEN age BETWEEN 13 AND 85 THEN NULL ELSE 'age' END AS reason FROM user_profiles
  UNION ALL
  SELECT 'artists', artist_id, updated_ts, CASE WHEN {_int('artist_id')} > 0 THEN NULL ELSE 'artist_id' END FROM artist_feed
  UNION ALL
  SELECT 'songs', song_id, updated_ts, CASE WHEN duration IS NULL OR duration <= 60 THEN 'duration_sec' WHEN title IS NULL OR length(title) < 2 THEN 'song_title'
                                            WHEN artist IS NULL OR artist <= 0 THEN 'artist_id' END FROM songs)
SELECT dataset, record_id, timezone('UTC', updated_ts) AS updated_ts, reason FROM judged WHERE reason IS NOT NULL
"""

"""Streaming upserts of song and artist metadata into the cleaned catalogue.

The base catalogue is the cleaned feed, every row as version 1. Each
micro-batch of metadata records is cleaned exactly as the feed is (records
failing a filter are ignored) and stored beside it, and the
newest candidate per key is kept: highest version, then latest update time,
then largest broker position, feed rows last. A batch writes only its own
updates (see ``encore.streaming.store``), and a replayed one replaces them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import cleaning
from encore.plans.catalogue import CLEAN_ARTISTS_SQL, CLEAN_SONGS_SQL, artist_rows_sql, song_rows_sql
from encore.sources import broker, tables
from encore.sources.workspace import job_dir
from encore.streaming.ingest import _json_int
from encore.streaming.sources import log_stream, run_to_end
from encore.streaming.store import MergedStore


@dataclass(frozen=True)
class CatalogueSpec:
    key: str
    columns: tuple
    clean_rows: Callable[[DataFrame], DataFrame]
    updates: Callable[[DataFrame], DataFrame]


SONGS = CatalogueSpec(
    key="song_id",
    columns=("song_id", "song_title", "artist_id", "genre", "duration_sec", "length_category", "version",
             "updated_ts"),
    clean_rows=cleaning.clean_song_rows,
    updates=broker.song_updates,
)
ARTISTS = CatalogueSpec(
    key="artist_id",
    columns=("artist_id", "artist_name", "country", "version", "updated_ts"),
    clean_rows=cleaning.clean_artist_rows,
    updates=broker.artist_updates,
)

def newest_first() -> list:
    return [-F.col("version"), -F.unix_micros("updated_ts"), -F.col("kafka_partition"), -F.col("kafka_offset")]


def base_candidates(feed_clean: DataFrame, spec: CatalogueSpec) -> DataFrame:
    return feed_clean.select(
        *[c for c in spec.columns if c != "version"],
        F.lit(1).cast("bigint").alias("version"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"))


def update_candidates(records: DataFrame, spec: CatalogueSpec) -> DataFrame:
    raw = spec.updates(records)
    cleaned = spec.clean_rows(raw)
    return cleaned.select(*[c for c in spec.columns if c != "version"], "version", "kafka_partition", "kafka_offset")


def catalogue_store(root: str, candidates: DataFrame, spec: CatalogueSpec) -> MergedStore:
    schema = ", ".join(f"{name} {kind}" for name, kind in candidates.dtypes)
    return MergedStore(f"{root}/catalogue", schema, spec.key, newest_first)


def run_upsert(spark: SparkSession, feed_clean: DataFrame, log_source: str, root: str, spec: CatalogueSpec,
               max_files_per_trigger: int | None = None) -> DataFrame:
    base = base_candidates(feed_clean, spec)
    store = catalogue_store(root, base, spec)
    store.begin(base)
    query = (log_stream(spark, log_source, max_files_per_trigger).writeStream
             .foreachBatch(lambda df, bid: store.add(update_candidates(df, spec).select(*base.columns), bid))
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    run_to_end(query)
    return store.current(spark).select(*spec.columns)


def stream_song_catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song catalogue after applying streamed song metadata updates."""
    feed = cleaning.clean_songs(tables.load(spark, data_dir, tables.SONG_FEED))
    return run_upsert(spark, feed, tables.table_path(data_dir, tables.ACTIVITY_LOG),
                      job_dir(spark, "stream_song_catalogue_upsert", data_dir), SONGS)


def stream_artist_catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The artist catalogue after applying streamed artist metadata updates."""
    feed = cleaning.clean_artists(tables.load(spark, data_dir, tables.ARTIST_FEED))
    return run_upsert(spark, feed, tables.table_path(data_dir, tables.ACTIVITY_LOG),
                      job_dir(spark, "stream_artist_catalogue_upsert", data_dir), ARTISTS)


# ---- SQL statements of the results above (DuckDB, over the landed tables) ----

def _updates_sql(topic: str, fields: tuple) -> str:
    cols = ", ".join(f"doc ->> '$.{f}' AS {f}" for f in fields)
    docs = (f"(SELECT *, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS doc FROM "
            f"(SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN payload END AS valid_json "
            f"FROM activity_log WHERE topic = '{topic}'))")
    return (f"(SELECT {cols}, broker_ts AS updated_ts, {_json_int('version')} AS version, kafka_partition, "
            f"kafka_offset FROM {docs} WHERE doc IS NOT NULL)")


_SONG_UPDATES = _updates_sql("song_metadata", broker.SONG_FIELDS)
_ARTIST_UPDATES = _updates_sql("artist_metadata", broker.ARTIST_FIELDS)

_NEWEST = ("ORDER BY version DESC, updated_ts DESC, kafka_partition DESC NULLS LAST, "
           "kafka_offset DESC NULLS LAST")

_UPDATE_COLUMNS = ("version", "kafka_partition", "kafka_offset")

STREAM_SONG_CATALOGUE_UPSERT_SQL = f"""
WITH u AS (SELECT * FROM {_SONG_UPDATES} WHERE version IS NOT NULL),
candidates AS (
  SELECT song_id, song_title, artist_id, genre, duration_sec, length_category, CAST(1 AS BIGINT) AS version,
         updated_ts, CAST(NULL AS INTEGER) AS kafka_partition, CAST(NULL AS BIGINT) AS kafka_offset
  FROM ({CLEAN_SONGS_SQL})
  UNION ALL
  SELECT song_id, song_title, artist_id, genre, duration_sec, length_category, version, updated_ts,
         kafka_partition, kafka_offset
  FROM ({song_rows_sql('u', _UPDATE_COLUMNS)})
),
r AS (SELECT *, row_number() OVER (PARTITION BY song_id {_NEWEST}) AS rn FROM candidates)
SELECT song_id, song_title, artist_id, genre, duration_sec, length_category, version,
       timezone('UTC', updated_ts) AS updated_ts
FROM r WHERE rn = 1
"""

STREAM_ARTIST_CATALOGUE_UPSERT_SQL = f"""
WITH u AS (SELECT * FROM {_ARTIST_UPDATES} WHERE version IS NOT NULL),
candidates AS (
  SELECT artist_id, artist_name, country, CAST(1 AS BIGINT) AS version, updated_ts,
         CAST(NULL AS INTEGER) AS kafka_partition, CAST(NULL AS BIGINT) AS kafka_offset
  FROM ({CLEAN_ARTISTS_SQL})
  UNION ALL
  SELECT artist_id, artist_name, country, version, updated_ts, kafka_partition, kafka_offset
  FROM ({artist_rows_sql('u', _UPDATE_COLUMNS)})
),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_id {_NEWEST}) AS rn FROM candidates)
SELECT artist_id, artist_name, country, version, timezone('UTC', updated_ts) AS updated_ts
FROM r WHERE rn = 1
"""

"""Streaming readers for the landed listening events and broker log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.sources.broker import LOG_SCHEMA

LISTEN_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("song_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("ms_played", T.LongType()),
    T.StructField("received_ts", T.TimestampType()),
])


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/"))


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` as a stream, with a declared schema.

    A file stream watches a folder; when ``path`` is a single file, its
    folder is watched with a filter on the file's name."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(path)


def listen_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, LISTEN_SCHEMA, max_files_per_trigger)


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, LOG_SCHEMA, max_files_per_trigger)


def broker_columns(records: DataFrame) -> DataFrame:
    """Records as a broker connector delivers them (``topic``, ``partition``,
    ``offset``, ``timestamp`` and binary ``key`` and ``value``), in the
    columns of the landed log. Keys and values are UTF-8 text."""
    return records.select(
        "topic", F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"), F.col("timestamp").alias("broker_ts"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("payload"))


def broker_stream(spark: SparkSession, options: dict[str, str], source_format: str = "kafka") -> DataFrame:
    """The live log from a broker. ``options`` go to the connector as they are,
    such as ``kafka.bootstrap.servers`` and ``subscribe``."""
    return broker_columns(spark.readStream.format(source_format).options(**options).load())


@dataclass
class StreamPaths:
    """Where a streaming job writes: its sink and its checkpoint."""

    sink: str
    checkpoint: str

    @classmethod
    def under(cls, root: str, name: str = "sink") -> "StreamPaths":
        return cls(f"{root}/{name}", f"{root}/_checkpoint_{name}")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

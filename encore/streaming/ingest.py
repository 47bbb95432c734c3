"""Streaming ingest of the user_activity topic with a quarantine.

Each micro-batch is parsed and validated with Spark expressions. Valid
events are stored with their place in the broker log,
once per event id and batch; the record with the smallest
partition and offset counts, whichever batch brought it (see
``encore.streaming.store``). Invalid records go
to the quarantine with their reason. Both outputs are written into folders
named by batch id with overwrite, so a batch replayed after a failure
replaces its own output instead of duplicating it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources import broker, tables
from encore.sources.workspace import job_dir
from encore.streaming.sources import log_stream, run_to_end
from encore.streaming.store import MergedStore

EVENT_SCHEMA = ("event_id bigint, event_ts timestamp, user_id bigint, song_id bigint, action string, device string, "
                "ms_played bigint, kafka_partition int, kafka_offset bigint")
REJECT_COLUMNS = ("kafka_partition", "kafka_offset", "payload", "reason")


@dataclass
class IngestOutputs:
    root: str

    @property
    def events(self) -> MergedStore:
        return MergedStore(f"{self.root}/events", EVENT_SCHEMA, "event_id", lambda: [F.col("kafka_partition"), F.col("kafka_offset")])

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/rejects"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def ingest_batch(batch: DataFrame, batch_id: int, out: IngestOutputs) -> None:
    checked = broker.validate_activity(broker.activity_records(batch)).cache()
    try:
        rejects = checked.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
        rejects.write.mode("overwrite").parquet(f"{out.rejects_path}/batch_id={batch_id}")

        valid = checked.where(F.col("reason").isNull()).select(
            *broker.EVENT_COLUMNS, "kafka_partition", "kafka_offset")
        out.events.add(valid, batch_id)
    finally:
        checked.unpersist()


def start_activity_ingest(spark: SparkSession, source: str, out: IngestOutputs,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = log_stream(spark, source, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, out))
              .option("checkpointLocation", out.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


@dataclass
class IngestResult:
    events: DataFrame
    rejects: DataFrame


def read_outputs(spark: SparkSession, out: IngestOutputs) -> IngestResult:
    rejects = spark.read.schema(
        "kafka_partition int, kafka_offset bigint, payload string, reason string, batch_id int"
    ).parquet(out.rejects_path)
    return IngestResult(out.events.current(spark).select(*broker.EVENT_COLUMNS), rejects.select(*REJECT_COLUMNS))


def run_activity_ingest(spark: SparkSession, data_dir: str) -> IngestResult:
    out = IngestOutputs(job_dir(spark, "stream_activity_ingest", data_dir))
    run_to_end(start_activity_ingest(spark, tables.table_path(data_dir, tables.ACTIVITY_LOG), out))
    return read_outputs(spark, out)


def stream_activity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated, deduplicated user_activity events from the broker log."""
    return run_activity_ingest(spark, data_dir).events


def activity_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_activity records that failed validation, with the reason."""
    return run_activity_ingest(spark, data_dir).rejects


# ---- SQL statements of the results above (DuckDB, over the landed tables) ----

def _json_int(field: str, doc: str = "doc") -> str:
    return (f"(CASE WHEN json_type({doc}, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST({doc} ->> '$.{field}' AS BIGINT) "
            f"WHEN json_type({doc}, '$.{field}') = 'VARCHAR' AND regexp_full_match({doc} ->> '$.{field}', '[0-9]+') "
            f"THEN TRY_CAST({doc} ->> '$.{field}' AS BIGINT) END)")


_ISO_WITH_ZONE = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)"

_EVENT_TS = (f"(CASE WHEN json_type(doc, '$.event_ts') IN ('BIGINT', 'UBIGINT') "
             f"THEN make_timestamp(TRY_CAST(doc ->> '$.event_ts' AS BIGINT) * 1000) "
             f"WHEN json_type(doc, '$.event_ts') = 'VARCHAR' "
             f"AND regexp_full_match(doc ->> '$.event_ts', '{_ISO_WITH_ZONE}') "
             f"THEN timezone('UTC', TRY_CAST(doc ->> '$.event_ts' AS TIMESTAMPTZ)) END)")

_MISSING = " OR ".join(
    f"coalesce(json_type(doc, '$.{f}'), 'NULL') = 'NULL'"
    for f in ("event_id", "user_id", "song_id", "event_ts", "action"))

# ``doc`` is the payload when it is a JSON object, else NULL.
CHECKED_ACTIVITY_SQL = f"""
WITH r AS (SELECT kafka_partition, kafka_offset, payload,
                  CASE WHEN coalesce(json_valid(payload), false) THEN payload END AS valid_json
           FROM activity_log WHERE topic = 'user_activity'),
d AS (SELECT *, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS doc FROM r),
t AS (SELECT *,
             {_json_int('event_id')} AS event_id, {_json_int('user_id')} AS user_id,
             {_json_int('song_id')} AS song_id, {_EVENT_TS} AS event_ts,
             lower(trim(doc ->> '$.action', ' ')) AS action, doc ->> '$.device' AS device,
             {_json_int('ms_played')} AS ms_played
      FROM d)
SELECT *, CASE WHEN doc IS NULL THEN 'malformed'
               WHEN {_MISSING} THEN 'missing_field'
               WHEN event_id IS NULL OR user_id IS NULL OR song_id IS NULL OR event_ts IS NULL
                    OR action NOT IN ('play', 'pause', 'skip', 'like') THEN 'bad_value' END AS reason
FROM t
"""

STREAM_ACTIVITY_INGEST_SQL = f"""
WITH c AS ({CHECKED_ACTIVITY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_partition, kafka_offset) AS rn
      FROM c WHERE reason IS NULL)
SELECT event_id, event_ts, user_id, song_id, action, device, ms_played FROM r WHERE rn = 1
"""

ACTIVITY_REJECTS_SQL = f"""
SELECT kafka_partition, kafka_offset, payload, reason FROM ({CHECKED_ACTIVITY_SQL}) WHERE reason IS NOT NULL
"""

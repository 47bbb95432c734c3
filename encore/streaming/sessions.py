"""Listening sessions over the event stream.

Events are first summed up per user and ten minutes, which takes place for each
slot on its own, so a user with a large share of all events is still spread
over many tasks. Only these short summaries meet per user, where they
extend the open session or close it.

``write_sessions`` lands sessions in a folder. What it carries from one micro-batch to the next,
open sessions and the ids of recent events, lies in Parquet files, so a batch of any size is
summed up like a table. ``closed_sessions`` is a stream again, for further steps to follow; it keeps
a state for each event and user, and a timer closes sessions that nothing follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from encore.functions.text import ACTIONS, normalized_action
from encore.functions.timeparts import MICROS_PER_SECOND
from encore.operators.sessions import DEFAULT_BUCKET_SECONDS, DEFAULT_GAP_SECONDS
from encore.sources import tables
from encore.sources.workspace import finished_batches, job_dir
from encore.streaming.listens import WATERMARK, dedup_stream
from encore.streaming.sources import StreamPaths, listen_stream, run_to_end

SESSION = "user_id long, session_start timestamp, session_end timestamp, event_count long, play_count long, distinct_songs long"
_STATE = "first long, last long, events long, plays long, songs array<long>"
_KEPT = f"user_id long, {_STATE}, closed boolean"
_RECENT = "event_id long, event_ts timestamp"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def session_events(listens: DataFrame) -> DataFrame:
    """Listens that can belong to a session: those with a user, a time and a known action."""
    return listens.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull() & normalized_action("action").isin(*ACTIONS))


def session_parts(listens: DataFrame, slot_seconds: int, delay: str = WATERMARK) -> DataFrame:
    """What each user did in each slot, once the watermark has passed it. Repeated deliveries count once."""
    events = session_events(listens).select("event_id", "event_ts", "user_id", "song_id", (normalized_action("action") == "play").alias("play"))
    at = F.unix_micros("event_ts")
    return (dedup_stream(events, delay)  # holding numbers only, which Spark hashes instead of sorting
            .groupBy("user_id", F.window("event_ts", f"{slot_seconds} seconds"))
            .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count("*").alias("events"),
                 F.count_if("play").alias("plays"), F.collect_set("song_id").alias("songs")))


class SessionState(StatefulProcessor):
    """Joins a user's parts to sessions. Parts arrive in order of time from batch to batch, as the watermark
    passes their slots; within a batch they are sorted here. The state holds the open session."""

    def __init__(self, gap_seconds: int, slot_seconds: int):
        self.gap, self.slot = gap_seconds * MICROS_PER_SECOND, slot_seconds * MICROS_PER_SECOND

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", _STATE)

    def _over_at(self, last: int) -> int:
        """Milliseconds at which every slot that could continue a session has been seen."""
        return ((last + self.gap) // self.slot + 1) * self.slot // 1000

    def _closed(self, user: int, session: tuple) -> Row:
        first, last, events, plays, songs = session
        return Row(user_id=user, session_start=_time(first), session_end=_time(last), event_count=events,
                   play_count=plays, distinct_songs=len(songs))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        session = self.open.get() if self.open.exists() else None
        for part in sorted(rows, key=lambda part: part["first"]):
            if session is not None and part["first"] - session[1] > self.gap:
                yield self._closed(key[0], session)
                session = None
            first, _, events, plays, songs = session or (part["first"], None, 0, 0, ())
            session = (first, part["last"], events + part["events"], plays + part["plays"], list({*songs, *part["songs"]}))
        self.open.update(session)
        self.handle.registerTimer(self._over_at(session[1]))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        # A session that went on has a later timer, and its earlier ones pass.
        session = self.open.get() if self.open.exists() else None
        if session is not None and self._over_at(session[1]) <= expiredTimerInfo.getExpiryTimeInMs():
            self.open.clear()
            yield self._closed(key[0], session)


def _time(micros: int):
    return _EPOCH + timedelta(microseconds=micros)


def closed_sessions(listens: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, slot_seconds: int = DEFAULT_BUCKET_SECONDS,
                    delay: str = WATERMARK) -> DataFrame:
    """One row per session of a user, once no event in time can continue it: its first and last event, events, plays and
    distinct songs. A gap of exactly ``gap_seconds`` stays inside a session, as in the batch jobs."""
    slot = min(slot_seconds, gap_seconds)  # so that a slot's events are of one session
    return session_parts(listens, slot, delay).groupBy("user_id").transformWithState(
        SessionState(gap_seconds, slot), SESSION, "append", "eventTime")


@contextmanager
def keyed_state(spark: SparkSession):
    """Queries started inside keep their state in RocksDB, which states with timers need. Others are left alone."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def join_parts(parts: DataFrame, gap: int) -> DataFrame:
    """Parts of a user that lie at most ``gap`` microseconds apart, as one."""
    in_order = Window.partitionBy("user_id").orderBy("first")
    before = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = parts.withColumn("opens", F.when(F.col("first") - before <= gap, 0).otherwise(1))
    numbered = opens.withColumn("session", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("plays").alias("plays"),
        F.array_distinct(F.flatten(F.collect_list("songs"))).alias("songs")).drop("session")


def sessions_batch(listens: DataFrame, batch_id: int, root: str, gap_seconds: int = DEFAULT_GAP_SECONDS,
                   slot_seconds: int = DEFAULT_BUCKET_SECONDS, delay: str = WATERMARK) -> None:
    """Write the sessions that a micro-batch closes or leaves open, and the ids of events that may still be
    delivered again in time. Doing it again, after a failure, replaces both."""
    spark, gap = listens.sparkSession, gap_seconds * MICROS_PER_SECOND
    slot = min(slot_seconds, gap_seconds)  # so that a slot's events are of one session
    before = [b for b in finished_batches(spark, f"{root}/recent") if b < batch_id]

    def kept(name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{root}/{name}/batch_id={before[-1]}") if before else spark.createDataFrame([], schema)

    def late_until(events: DataFrame) -> int | None:
        """The watermark: events up to this time, in whole milliseconds, come too late."""
        return events.agg(F.unix_millis(F.max("event_ts") - F.expr(f"INTERVAL {delay}"))).first()[0]

    def in_time(watermark: int | None) -> Column:
        return F.lit(True) if watermark is None else F.unix_micros("event_ts") > watermark * 1000

    new = session_events(listens)
    recent = kept("recent", _RECENT)
    if before:
        new = new.where(in_time(late_until(recent))).join(recent, ["event_id", "event_ts"], "left_anti")
    known = recent.unionByName(new.select("event_id", "event_ts"))
    watermark = late_until(known)

    still_open = kept("sessions", _KEPT).where(~F.col("closed")).drop("closed")
    sessions = join_parts(still_open.unionByName(session_parts(new, slot, delay).drop("window")), gap)
    width = slot * MICROS_PER_SECOND
    over_at = (F.floor((F.col("last") + gap) / width) + 1) * width  # every slot that could continue it has been seen
    closed = F.lit(False) if watermark is None else over_at <= watermark * 1000
    sessions.withColumn("closed", closed).write.mode("overwrite").parquet(f"{root}/sessions/batch_id={batch_id}")
    known.where(in_time(watermark)).write.mode("overwrite").parquet(f"{root}/recent/batch_id={batch_id}")


def write_sessions(listens: DataFrame, paths: StreamPaths) -> None:
    """Append sessions as they close, up to the end of what has landed."""
    spark, root = listens.sparkSession, f"{paths.checkpoint}/batches"
    run_to_end(listens.writeStream.foreachBatch(lambda events, batch_id: sessions_batch(events, batch_id, root))
               .option("checkpointLocation", f"{paths.checkpoint}/events").trigger(availableNow=True).start())
    # The sink's log takes each file once, also when a run was stopped before this point and however long ago.
    closed = (spark.readStream.schema(f"{_KEPT}, batch_id int").option("maxFileAge", "36500d").parquet(f"{root}/sessions").where("closed")
              .select("user_id", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"),
                      F.col("events").alias("event_count"), F.col("plays").alias("play_count"), F.size("songs").cast("long").alias("distinct_songs")))
    run_to_end(closed.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", f"{paths.checkpoint}/closed").trigger(availableNow=True).start(paths.sink))


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming sessions (30-minute gap) written as they close."""
    paths = StreamPaths.under(job_dir(spark, "stream_sessions", data_dir), "closed")
    write_sessions(listen_stream(spark, tables.table_path(data_dir, tables.LISTEN_EVENTS)), paths)
    return spark.read.schema(SESSION).parquet(paths.sink)

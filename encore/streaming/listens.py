"""Streaming jobs over the listening-event stream.

Event-time jobs use a one-hour watermark on ``event_ts``: state for closed
windows and sessions is dropped once the watermark passes them, so state
stays bounded however long the stream runs. Redelivered copies are exact
copies (same event id, same receive time), so deduplication keyed on
(event_id, received_ts) with a watermark on ``received_ts`` is exact for a
log kept in receive order, with bounded state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import ACTIONS, normalized_action
from encore.plans import catalogue
from encore.plans.listening import CLEAN_LISTENS_SQL
from encore.sources import tables
from encore.sources.workspace import finished_batches, job_dir
from encore.streaming.sources import StreamPaths, listen_stream, run_to_end

WATERMARK = "1 hour"
LISTEN_COLUMNS = ("event_id", "event_ts", "user_id", "song_id", "action", "device", "ms_played", "received_ts")


def dedup_stream(stream: DataFrame, horizon: str | None = None, time_col: str = "event_ts") -> DataFrame:
    """Drop redelivered copies: one row per event id, however late the first
    one arrives. The state then holds every id. Jobs that ignore late events anyway pass
    their ``horizon``: copies agree on ``time_col``, so its watermark lets state expire."""
    if horizon is None:
        return stream.dropDuplicates(["event_id"])
    return stream.withWatermark(time_col, horizon).dropDuplicates(["event_id", time_col])


def standardize_stream(stream: DataFrame, time_col: str = "event_ts", horizon: str | None = None) -> DataFrame:
    """Streaming form of the clean listens. Jobs that watermark event time
    pass ``time_col="event_ts"`` (after dropping NULL times) so that one
    watermark drives every stateful step."""
    s = stream.withColumn("action", normalized_action("action")).where(F.col("action").isin(*ACTIONS))
    return dedup_stream(s, horizon, time_col)


def _source(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return listen_stream(spark, tables.table_path(data_dir, tables.LISTEN_EVENTS), max_files)


def _run_append(df: DataFrame, paths: StreamPaths, partition_by: list[str] | None = None) -> None:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_to_end(writer.start(paths.sink))


# ---- windowed counts ------------------------------------------------------------

def windowed_action_counts(listens: DataFrame, size: str = "1 day", delay: str = WATERMARK) -> DataFrame:
    """Events per event-time window and action, emitted once the watermark
    closes the window. Each event id counts once."""
    timed = listens.where(F.col("event_ts").isNotNull()).withWatermark("event_ts", delay)
    clean = timed.withColumn("action", normalized_action("action")).where(F.col("action").isin(*ACTIONS))
    once = clean.dropDuplicates(["event_id", "event_ts"])
    counts = once.groupBy(F.window("event_ts", size), "action").agg(F.count(F.lit(1)).alias("events"))
    return counts.select(F.col("window.start").alias("window_start"), "action", "events")


def stream_windowed_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily action counts over event time, each day written once it closes."""
    paths = StreamPaths.under(job_dir(spark, "stream_windowed_action_counts", data_dir))
    _run_append(windowed_action_counts(_source(spark, data_dir)), paths)
    return spark.read.parquet(paths.sink)


# ---- play / reaction join -------------------------------------------------------

def play_reaction_pairs(plays_src: DataFrame, reactions_src: DataFrame, within_minutes: int = 30,
                        delay: str = WATERMARK) -> DataFrame:
    """Pairs of a play and the same user's like or skip at most
    ``within_minutes`` after it. The sources are streams or tables. Both sides
    carry watermarks, so a stream's join state is bounded.

    Besides the user, the join matches on a time slot of ``within_minutes``:
    a play is keyed by its slot, and each reaction is offered under its own
    slot and the one before, which holds every play it can pair with. Each
    pair is found exactly once, and a row is compared only with the user's
    rows from a short span, never with their whole history."""
    slot_us = within_minutes * 60 * 1_000_000

    def side(src: DataFrame, actions: tuple) -> DataFrame:
        timed = src.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        timed = timed.withColumn("action", normalized_action("action")).where(F.col("action").isin(*actions))
        return dedup_stream(timed, delay, "event_ts")

    plays = side(plays_src, ("play",)).select(
        F.col("user_id").alias("p_user"), F.col("event_id").alias("play_event_id"),
        F.col("event_ts").alias("play_ts"), F.col("song_id").alias("play_song_id"),
        F.floor(F.unix_micros("event_ts") / slot_us).alias("p_slot"))
    reactions = side(reactions_src, ("like", "skip")).select(
        F.col("user_id").alias("r_user"), F.col("event_id").alias("reaction_event_id"),
        F.col("action").alias("reaction"), F.col("event_ts").alias("reaction_ts"),
        F.col("song_id").alias("reaction_song_id"),
        F.explode(F.array(F.floor(F.unix_micros("event_ts") / slot_us),
                          F.floor(F.unix_micros("event_ts") / slot_us) - 1)).alias("r_slot"))
    cond = ((F.col("p_user") == F.col("r_user"))
            & (F.col("p_slot") == F.col("r_slot"))
            & (F.col("reaction_ts") > F.col("play_ts"))
            & (F.col("reaction_ts") <= F.col("play_ts") + F.expr(f"INTERVAL {within_minutes} MINUTES")))
    joined = plays.join(reactions, cond, "inner")
    return joined.select(F.col("p_user").alias("user_id"), "play_event_id", "reaction_event_id", "reaction",
                         "play_ts", "reaction_ts", "play_song_id", "reaction_song_id")


PAIRS = ("user_id long, play_event_id long, reaction_event_id long, reaction string, play_ts timestamp, reaction_ts timestamp, "
         "play_song_id long, reaction_song_id long")
_PAIRED = "event_id long, event_ts timestamp, user_id long, song_id long, action string"


def pair_batch(events: DataFrame, batch_id: int, root: str, within_minutes: int = 30, delay: str = WATERMARK) -> None:
    """Write the pairs that a micro-batch completes, and the events that later ones may still need: those
    that a play or reaction in time can be paired with or be a copy of. Doing it again, after a failure, replaces both."""
    spark = events.sparkSession
    at = F.unix_micros("event_ts")
    new = events.select("event_id", "event_ts", "user_id", "song_id", "action").where(
        F.col("user_id").isNotNull() & F.col("event_ts").isNotNull() & normalized_action("action").isin("play", "like", "skip"))
    before = [b for b in finished_batches(spark, f"{root}/recent") if b < batch_id]
    recent = spark.read.schema(_PAIRED).parquet(f"{root}/recent/batch_id={before[-1]}") if before else spark.createDataFrame([], _PAIRED)
    seen = recent.agg(F.max(at)).first()[0]

    def in_time(latest: int, *spans: str) -> Column:
        oldest = F.timestamp_micros(F.lit(latest))
        for span in spans:
            oldest = oldest - F.expr(f"INTERVAL {span}")
        return F.col("event_ts") >= oldest

    if seen is None:
        known, pairs = new, play_reaction_pairs(new, new, within_minutes, delay)
    else:
        new = new.where(in_time(seen, delay)).join(recent.select("event_id"), "event_id", "left_anti").select(*recent.columns)
        known = recent.unionByName(new)
        pairs = play_reaction_pairs(new, known, within_minutes, delay).unionByName(play_reaction_pairs(recent, new, within_minutes, delay))
    pairs.write.mode("overwrite").parquet(f"{root}/pairs/batch_id={batch_id}")
    latest = known.agg(F.max(at)).first()[0]
    needed = known if latest is None else known.where(in_time(latest, delay, f"{within_minutes} minutes"))
    needed.write.mode("overwrite").parquet(f"{root}/recent/batch_id={batch_id}")


def follow_pairs(listens: DataFrame, root: str) -> DataFrame:
    """Pair plays and reactions to the end of what has landed; returns all pairs so far.

    Both sides of the join are the new events and the recent ones, kept as Parquet. Unlike join state, which
    lies in memory, they can be of any size: Spark spills what a large batch needs."""
    query = (listens.writeStream.foreachBatch(lambda events, batch_id: pair_batch(events, batch_id, root))
             .option("checkpointLocation", f"{root}/_checkpoint_pairs").trigger(availableNow=True).start())
    run_to_end(query)
    return listens.sparkSession.read.schema(f"{PAIRS}, batch_id int").parquet(f"{root}/pairs").drop("batch_id")


def stream_play_reaction_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play paired with the same user's likes and skips in the next 30 minutes."""
    return follow_pairs(_source(spark, data_dir), job_dir(spark, "stream_play_reaction_join", data_dir))


# ---- landing with restart ------------------------------------------------------------

def start_landing(spark: SparkSession, source: str, paths: StreamPaths, max_files_per_trigger: int | None = None,
                  available_now: bool = True):
    """Append the listening stream, rows unchanged, to a Parquet folder.
    Progress lives in the checkpoint; the file sink's commit log makes a
    restarted query skip batches already written."""
    stream = listen_stream(spark, source, max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(paths.sink)


def read_landed(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(",".join([
        "event_id bigint", "event_ts timestamp", "user_id bigint", "song_id bigint", "action string",
        "device string", "ms_played bigint", "received_ts timestamp"])).parquet(paths.sink)


# ---- deduplication ---------------------------------------------------------------------

def stream_dedup_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event id once, all columns unchanged."""
    paths = StreamPaths.under(job_dir(spark, "stream_dedup_listens", data_dir))
    _run_append(dedup_stream(_source(spark, data_dir)).select(*LISTEN_COLUMNS), paths)
    return read_landed(spark, paths)


# ---- stream-static enrichment -----------------------------------------------------------

def enrich_stream(listens: DataFrame, song_dim: DataFrame) -> DataFrame:
    """Catalogue attributes on each clean listen as it arrives; the static
    catalogue side is broadcast only when Spark measures it small."""
    s = song_dim.select(F.col("song_id").cast("bigint").alias("__sid"), "song_title", "genre", "artist_name")
    clean = standardize_stream(listens)
    j = clean.join(s, clean["song_id"] == s["__sid"], "left")
    return j.select("event_id", "event_ts", "user_id", "song_id", "action", "song_title", "genre", "artist_name")


def stream_enrich_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listens joined to the song dimension as they arrive."""
    paths = StreamPaths.under(job_dir(spark, "stream_enrich_listens", data_dir))
    _run_append(enrich_stream(_source(spark, data_dir), catalogue.song_dim(spark, data_dir)), paths)
    return spark.read.parquet(paths.sink)


# ---- SQL statements of the results above (DuckDB, over the landed tables) ----
# The streamed jobs read the whole table in one micro-batch here, so their
# final output equals these batch statements.

STREAM_WINDOWED_ACTION_COUNTS_SQL = f"""
WITH l AS ({CLEAN_LISTENS_SQL}),
top AS (SELECT max(timezone('UTC', event_ts)) AS max_ts FROM listen_events)
SELECT CAST(date_trunc('day', event_ts) AS TIMESTAMP) AS window_start, action, count(*) AS events
FROM l, top
WHERE event_ts IS NOT NULL AND date_trunc('day', event_ts) + INTERVAL 1 DAY <= top.max_ts - INTERVAL 1 HOUR
GROUP BY ALL
"""

STREAM_PLAY_REACTION_JOIN_SQL = f"""
WITH l AS (SELECT * FROM ({CLEAN_LISTENS_SQL}) WHERE user_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT p.user_id, p.event_id AS play_event_id, r.event_id AS reaction_event_id, r.action AS reaction,
       p.event_ts AS play_ts, r.event_ts AS reaction_ts, p.song_id AS play_song_id, r.song_id AS reaction_song_id
FROM l p JOIN l r ON r.user_id = p.user_id AND r.event_ts > p.event_ts
                 AND r.event_ts <= p.event_ts + INTERVAL 30 MINUTE
WHERE p.action = 'play' AND r.action IN ('like', 'skip')
"""

STREAM_LISTEN_SINK_RESTART_SQL = """
SELECT event_id, timezone('UTC', event_ts) AS event_ts, user_id, song_id, action, device, ms_played,
       timezone('UTC', received_ts) AS received_ts
FROM listen_events
"""

STREAM_DEDUP_LISTENS_SQL = """
SELECT DISTINCT ON (event_id) event_id, timezone('UTC', event_ts) AS event_ts, user_id, song_id, action, device,
       ms_played, timezone('UTC', received_ts) AS received_ts
FROM listen_events
"""

STREAM_ENRICH_LISTENS_SQL = f"""
SELECT l.event_id, l.event_ts, l.user_id, l.song_id, l.action, s.song_title, s.genre, s.artist_name
FROM ({CLEAN_LISTENS_SQL}) l LEFT JOIN ({catalogue.SONG_DIM_SQL}) s ON s.song_id = l.song_id
"""

"""Hourly charts that follow the event stream.

A batch only rewrites the hours in which a play arrived. Play counts never
fall, so an hour's new leaders are among its old ones and the songs just played:
the chart needs no other counts than those, and is stored as one short row for each hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import normalized_action
from encore.functions.timeparts import hour_start
from encore.operators.ranking import top_k
from encore.plans.listening import CLEAN_LISTENS_SQL
from encore.sources import tables
from encore.sources.workspace import job_dir
from encore.streaming.listens import dedup_stream
from encore.streaming.sources import listen_stream, run_to_end
from encore.streaming.store import MergedStore

#: ``leaders`` holds plays below zero, so that its natural order is the chart's.
CHART = "hour_start timestamp, leaders array<struct<minus_plays: long, song_id: long>>, batch long"


def hourly_song_counts(listens: DataFrame) -> DataFrame:
    """Running play counts per (hour, song); no lateness limit, so every hour
    stays open."""
    clean = listens.withColumn("action", normalized_action("action")).where(
        (F.col("action") == "play") & F.col("event_ts").isNotNull() & F.col("song_id").isNotNull())
    return dedup_stream(clean).groupBy(hour_start("event_ts").alias("hour_start"), "song_id").agg(F.count(F.lit(1)).alias("plays"))


def chart_store(root: str) -> MergedStore:
    return MergedStore(f"{root}/charts", CHART, "hour_start", lambda: [-F.col("batch")])


def update_charts(store: MergedStore, counts: DataFrame, batch_id: int, k: int) -> None:
    """Bring the charts of the hours in ``counts`` up to date; ``counts`` has the new totals of the songs that were played."""
    spark = counts.sparkSession
    if store.holds(spark, batch_id):  # written before a failure
        store.merge(spark, batch_id)
        return
    played = (top_k(counts, ["hour_start"], [F.desc("plays"), F.asc("song_id")], k).groupBy("hour_start")
              .agg(F.collect_list(F.struct((-F.col("plays")).alias("minus_plays"), "song_id")).alias("played")))
    songs = F.transform("played", lambda song: song["song_id"])
    others = F.filter(F.coalesce("leaders", F.array()), lambda song: ~F.array_contains(songs, song["song_id"]))
    charts = (played.join(store.current(spark).drop("batch"), "hour_start", "left")
              .select("hour_start", F.slice(F.array_sort(F.concat("played", others)), 1, k).alias("leaders"),
                      F.lit(batch_id).cast("long").alias("batch")))
    store.add(charts, batch_id)


def follow_charts(listens: DataFrame, root: str, k: int = 10) -> DataFrame:
    """Keep the ``k`` most played songs of every hour up to date, to the end of what has landed. Ties go to the smaller id."""
    store = chart_store(root)
    query = (hourly_song_counts(listens).writeStream.outputMode("update")
             .foreachBatch(lambda counts, batch_id: update_charts(store, counts, batch_id, k))
             .option("checkpointLocation", f"{root}/_checkpoint_charts").trigger(availableNow=True).start())
    run_to_end(query)
    return (store.current(listens.sparkSession).select("hour_start", F.posexplode("leaders").alias("place", "song"))
            .select("hour_start", (F.col("place") + 1).alias("rank"), "song.song_id", (-F.col("song.minus_plays")).alias("plays")))


def stream_top_songs_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly top-10 songs; each micro-batch rewrites the hours that it changes."""
    return follow_charts(listen_stream(spark, tables.table_path(data_dir, tables.LISTEN_EVENTS)),
                         job_dir(spark, "stream_top_songs_hourly", data_dir))


# What the charts are once the whole table was streamed (DuckDB, over the landed tables).
STREAM_TOP_SONGS_HOURLY_SQL = f"""
WITH p AS (SELECT date_trunc('hour', event_ts) AS hour_start, song_id, count(*) AS plays FROM ({CLEAN_LISTENS_SQL})
           WHERE action = 'play' AND event_ts IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hour_start ORDER BY plays DESC, song_id) AS INTEGER) AS rank
      FROM p)
SELECT hour_start, rank, song_id, plays FROM r WHERE rank <= 10
"""

"""The daily load: facts by arrival day, and totals of the event days they touch.

The store is a folder with three tables. ``facts`` holds events by event date and load date, ``totals`` the
current figures of each event date, and ``loads`` what each finished load changed. A load
replaces only its own part of the facts and the totals of the dates in it, and is entered in
``loads`` last. So a load that was stopped is done again without leaving traces, and a finished one is never repeated.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from encore.functions.timeparts import MICROS_PER_DAY, utc_date
from encore.operators.activity import standardize_events
from encore.plans.listening import CLEAN_LISTENS_SQL, raw_listens
from encore.sources.workspace import finished_parts, job_dir

COLUMNS = ("load_date", "event_date", "new_events", "events_total", "plays_total", "listeners_total")
TOTALS = "event_date date, load_date date, new_events bigint, events_total bigint, plays_total bigint, listeners_total bigint"


def _arrived_on(day: date):
    """Written as a range of the arrival time itself, so that the scan skips the other days."""
    start = F.timestamp_micros(F.lit((day - date(1970, 1, 1)).days * MICROS_PER_DAY))
    return (F.col("received_ts") >= start) & (F.col("received_ts") < start + F.expr("interval 24 hours"))


class ListenStore:
    """The tables under one folder that every executor reaches."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def finished(self) -> list[date]:
        return [date.fromisoformat(day) for day in finished_parts(self.spark, f"{self.root}/loads", "load_date")]

    def facts(self) -> DataFrame:
        return self.spark.read.schema("event_id bigint, event_ts timestamp, user_id bigint, song_id bigint, action string, device string, "
                                      "ms_played bigint, event_date date, load_date date").parquet(f"{self.root}/facts")

    def loads(self) -> DataFrame:
        """What every finished load added, and the totals of its dates right after it."""
        days = [f"{self.root}/loads/load_date={day}" for day in self.finished()]
        found = self.spark.read.schema(TOTALS).option("basePath", f"{self.root}/loads").parquet(*days) if days else self.spark.createDataFrame([], TOTALS)
        return found.select(*COLUMNS)

    def load(self, events: DataFrame, day: date) -> bool:
        """Add the listens in ``events`` that arrived on ``day`` (UTC); returns whether there was anything to do.
        Days have to come in order: a day before the last finished one is refused."""
        finished = self.finished()
        if day in finished:
            return False
        if finished and day < finished[-1]:
            raise ValueError(f"{day} comes before {finished[-1]}, which is loaded")

        new = standardize_events(events.where(_arrived_on(day) & F.col("event_ts").isNotNull()))
        new = new.select("event_id", "event_ts", "user_id", "song_id", "action", "device", "ms_played", utc_date("event_ts").alias("event_date"), F.lit(day).alias("load_date"))
        dates = Observation()
        self._replace(new.hint("rebalance", "event_date").observe(dates, F.collect_set("event_date").alias("touched")), "facts", "event_date", "load_date")
        touched = dates.get["touched"]

        facts = self.facts().where(F.col("event_date").isin(touched) & (F.col("load_date") <= day))
        totals = facts.groupBy("event_date").agg(
            F.lit(day).alias("load_date"), F.count_if(F.col("load_date") == day).alias("new_events"), F.count("*").alias("events_total"),
            F.count_if(F.col("action") == "play").alias("plays_total"), F.count_distinct("user_id").alias("listeners_total"))
        # One row for each date that the load touched: a few lines, which both tables take.
        lines = self.spark.createDataFrame(totals.collect() if touched else [], TOTALS).coalesce(1)
        self._replace(lines, "totals", "event_date")
        lines.drop("load_date").write.mode("overwrite").parquet(f"{self.root}/loads/load_date={day}")
        return True

    def _replace(self, rows: DataFrame, table: str, *parts: str) -> None:
        """Write ``rows`` in place of the partitions that they belong to, and leave all others alone."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(f"{self.root}/{table}")


def load_arrived(store: ListenStore, events: DataFrame) -> None:
    """Load all arrival days of ``events`` that come after the last finished one, in order."""
    last = max(store.finished(), default=None)
    waiting = events if last is None else events.where(F.col("received_ts") >= F.timestamp_micros(F.lit((last + timedelta(1) - date(1970, 1, 1)).days * MICROS_PER_DAY)))
    days = waiting.select(utc_date("received_ts").alias("day")).where("day is not null").distinct().collect()  # calendar days
    for day in sorted(row.day for row in days):
        store.load(events, day)


def incremental_listen_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each arrival day on top of the stored facts; returns what each load changed."""
    store = ListenStore(spark, job_dir(spark, "incremental_listen_load", data_dir))
    load_arrived(store, raw_listens(spark, data_dir))
    return store.loads()


# ---- SQL statement of the loads (DuckDB, over the landed tables) ----

INCREMENTAL_LISTEN_LOAD_SQL = f"""
WITH l AS (SELECT *, CAST(received_ts AS DATE) AS load_date, CAST(event_ts AS DATE) AS event_date FROM ({CLEAN_LISTENS_SQL}) WHERE event_ts IS NOT NULL),
n AS (SELECT load_date, event_date, count(*) AS new_events FROM l GROUP BY ALL)
SELECT n.load_date, n.event_date, n.new_events, count(*) AS events_total, count(*) FILTER (WHERE l.action = 'play') AS plays_total,
       count(DISTINCT l.user_id) AS listeners_total
FROM n JOIN l ON l.event_date = n.event_date AND l.load_date <= n.load_date GROUP BY ALL
"""

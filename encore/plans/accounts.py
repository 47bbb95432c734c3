"""How accounts are used: signs of shared logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.intervals import simultaneous
from encore.plans.listening import CLEAN_LISTENS_SQL, clean_listens


def playing_times(listens: DataFrame) -> DataFrame:
    """When each device played: the ``ms_played`` milliseconds that end with the event."""
    end = F.unix_micros("event_ts")
    return (listens.where("user_id is not null and event_ts is not null and device is not null and ms_played > 0")
            .select("user_id", "device", (end - F.col("ms_played") * 1000).alias("start"), end.alias("end")))


def simultaneous_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that play on several devices at the same time, and for how long."""
    listens = clean_listens(spark, data_dir, "event_ts", "user_id", "device", "ms_played", "action")
    found = simultaneous(playing_times(listens), "user_id", "device")
    return found.withColumnRenamed("most", "max_devices").select("user_id", "overlap_sec", "first_overlap_ts", "max_devices")


# ---- SQL statement of the result (DuckDB, over the landed tables) ----

# Between two neighbouring instants of a user, the playing devices don't change.
SIMULTANEOUS_DEVICES_SQL = f"""
WITH l AS ({CLEAN_LISTENS_SQL}),
p AS (SELECT user_id, device, epoch_us(event_ts) - ms_played * 1000 AS s, epoch_us(event_ts) AS e FROM l
      WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND device IS NOT NULL AND ms_played > 0),
cuts AS (SELECT user_id, s AS t FROM p UNION SELECT user_id, e FROM p),
slots AS (SELECT user_id, t, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS until FROM cuts),
busy AS (SELECT slots.user_id, t, until, count(DISTINCT device) AS devices
         FROM slots JOIN p ON p.user_id = slots.user_id AND p.s <= t AND p.e >= until GROUP BY ALL)
SELECT user_id, sum(until - t) / 1e6 AS overlap_sec, make_timestamp(min(t)) AS first_overlap_ts, CAST(max(devices) AS INTEGER) AS max_devices
FROM busy WHERE devices >= 2 GROUP BY user_id
"""

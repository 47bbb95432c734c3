"""Listener activity over time: daily and weekly actives, new versus
returning listeners, signup cohorts, streaks and lapsed listeners.

Everything is computed from the distinct (user, day) pairs, a table far
smaller than the events. Date runs come from a one-row bounds table that is
broadcast; windows are partitioned by user over that user's active days,
whose number the calendar bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.timeparts import utc_date, week_start
from encore.plans import catalogue
from encore.plans.listening import CLEAN_LISTENS_SQL, clean_listens


def user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user_id, event_date) of clean listens with user and time."""
    listens = clean_listens(spark, data_dir).where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    return listens.select("user_id", utc_date("event_ts").alias("event_date")).distinct()


def _date_run(days: DataFrame, col: str = "event_date") -> DataFrame:
    """Every date from the first to the last in ``days``."""
    bounds = days.agg(F.min(col).alias("__lo"), F.max(col).alias("__hi"))
    return bounds.select(F.explode(F.sequence("__lo", "__hi")).alias(col))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and trailing seven-day active listeners and their ratio."""
    days = user_days(spark, data_dir)
    run = _date_run(days)
    dau = days.groupBy("event_date").agg(F.count(F.lit(1)).alias("dau"))
    # Each active day counts toward itself and the six days after it.
    spread = days.select("user_id", F.explode(F.sequence(F.col("event_date"), F.date_add("event_date", 6)))
                         .alias("event_date")).distinct()
    wau = spread.groupBy("event_date").agg(F.count(F.lit(1)).alias("wau"))
    out = run.join(dau, "event_date", "left").join(wau, "event_date", "left")
    return out.select(
        "event_date",
        F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
        F.coalesce("wau", F.lit(0)).cast("bigint").alias("wau"),
    ).withColumn("stickiness", F.when(F.col("wau") > 0, F.col("dau") / F.col("wau")))


def new_vs_returning_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active, new and returning listeners per day."""
    days = user_days(spark, data_dir)
    first = days.groupBy("user_id").agg(F.min("event_date").alias("first_date"))
    j = days.join(first, "user_id")
    g = j.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("event_date") == F.col("first_date")).cast("bigint").alias("new_listeners"))
    return g.withColumn("returning_listeners", F.col("active") - F.col("new_listeners"))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention of users grouped by signup week."""
    listens = clean_listens(spark, data_dir).where(F.col("event_ts").isNotNull())
    active_weeks = listens.where(F.col("user_id").isNotNull()).select(
        "user_id", week_start(utc_date("event_ts")).alias("week")).distinct()
    all_weeks = listens.select(week_start(utc_date("event_ts")).alias("week"))
    span = all_weeks.agg(F.min("week").alias("__first"), F.max("week").alias("__last"))

    users = catalogue.user_dim(spark, data_dir).select(
        "user_id", week_start(utc_date("signup_ts")).alias("cohort_week"))
    cohorts = users.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    cohorts = cohorts.join(F.broadcast(span), how="cross").where(
        F.col("cohort_week").between(F.col("__first"), F.col("__last")))
    grid = cohorts.select(
        "cohort_week", "cohort_size",
        F.explode(F.sequence(F.lit(0), (F.datediff("__last", "cohort_week") / 7).cast("int"))).alias("week_offset"))

    retained = (users.join(active_weeks, "user_id")
                .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
                .where(F.col("week_offset") >= 0)
                .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("retained")))
    out = grid.join(retained, ["cohort_week", "week_offset"], "left")
    return out.select(
        "cohort_week", F.col("week_offset").cast("int").alias("week_offset"), "cohort_size",
        F.coalesce("retained", F.lit(0)).cast("bigint").alias("retained"),
    ).withColumn("retention", F.col("retained") / F.col("cohort_size"))


def listener_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's longest run of consecutive active days."""
    days = user_days(spark, data_dir)
    w = Window.partitionBy("user_id").orderBy("event_date")
    # Consecutive dates share the same (date - position) anchor.
    islands = days.withColumn("__anchor", F.date_sub("event_date", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("user_id", "__anchor").agg(
        F.count(F.lit(1)).alias("__len"), F.min("event_date").alias("__start"))
    best = runs.groupBy("user_id").agg(
        F.min(F.struct((-F.col("__len")).alias("neg"), F.col("__start").alias("start"), "__len")).alias("b"),
        F.sum("__len").alias("active_days"))
    return best.select("user_id", F.col("b.__len").cast("int").alias("longest_streak"),
                       F.col("b.start").alias("streak_start"), F.col("active_days").cast("int").alias("active_days"))


EARLY_WINDOW = (dt.date(2024, 3, 4), dt.date(2024, 3, 17))
FINAL_WEEK = (dt.date(2024, 3, 25), dt.date(2024, 3, 31))


def find_lapsed(listens: DataFrame, early=EARLY_WINDOW, final=FINAL_WEEK) -> DataFrame:
    """Users with an event in ``early`` and none in ``final`` (inclusive UTC dates)."""
    d = utc_date("event_ts")
    g = listens.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()).groupBy("user_id").agg(
        F.max("event_ts").alias("last_listen_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(d.between(F.lit(early[0]), F.lit(early[1]))).alias("__early"),
        F.count_if(d.between(F.lit(final[0]), F.lit(final[1]))).alias("__final"))
    return g.where((F.col("__early") > 0) & (F.col("__final") == 0)).select("user_id", "last_listen_ts", "events")


def lapsed_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners active in the first two weeks of March 2024 but not its last week."""
    return find_lapsed(clean_listens(spark, data_dir))


# ---- SQL statements of the results above (DuckDB, over the landed tables) ----

_USER_DAYS = f"""(SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS event_date FROM ({CLEAN_LISTENS_SQL})
                  WHERE user_id IS NOT NULL AND event_ts IS NOT NULL)"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH d AS {_USER_DAYS},
run AS (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS event_date
        FROM d),
x AS (SELECT run.event_date,
             (SELECT count(*) FROM d WHERE d.event_date = run.event_date) AS dau,
             (SELECT count(DISTINCT user_id) FROM d
              WHERE d.event_date BETWEEN run.event_date - INTERVAL 6 DAY AND run.event_date) AS wau
      FROM run)
SELECT event_date, dau, wau, CASE WHEN wau > 0 THEN dau / wau END AS stickiness FROM x
"""

NEW_VS_RETURNING_LISTENERS_SQL = f"""
WITH d AS {_USER_DAYS}, f AS (SELECT user_id, min(event_date) AS first_date FROM d GROUP BY user_id)
SELECT d.event_date, count(*) AS active, count(*) FILTER (WHERE d.event_date = f.first_date) AS new_listeners,
       count(*) FILTER (WHERE d.event_date <> f.first_date) AS returning_listeners
FROM d JOIN f USING (user_id) GROUP BY d.event_date
"""

SIGNUP_COHORT_RETENTION_SQL = f"""
WITH l AS (SELECT * FROM ({CLEAN_LISTENS_SQL}) WHERE event_ts IS NOT NULL),
span AS (SELECT CAST(date_trunc('week', min(event_ts)) AS DATE) AS first_week,
                CAST(date_trunc('week', max(event_ts)) AS DATE) AS last_week FROM l),
u AS (SELECT user_id, CAST(date_trunc('week', signup_ts) AS DATE) AS cohort_week
      FROM ({catalogue.USER_DIM_SQL})),
cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM u GROUP BY cohort_week),
grid AS (SELECT c.cohort_week, c.cohort_size,
                CAST(unnest(range(0, CAST((span.last_week - c.cohort_week) / 7 AS INTEGER) + 1)) AS INTEGER)
                  AS week_offset
         FROM cohorts c, span WHERE c.cohort_week BETWEEN span.first_week AND span.last_week),
active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM l
           WHERE user_id IS NOT NULL)
SELECT g.cohort_week, g.week_offset, g.cohort_size,
       (SELECT count(*) FROM u JOIN active a USING (user_id)
        WHERE u.cohort_week = g.cohort_week AND a.week = g.cohort_week + 7 * g.week_offset) AS retained,
       (SELECT count(*) FROM u JOIN active a USING (user_id)
        WHERE u.cohort_week = g.cohort_week AND a.week = g.cohort_week + 7 * g.week_offset) / g.cohort_size
          AS retention
FROM grid g
"""

LISTENER_STREAKS_SQL = f"""
WITH d AS {_USER_DAYS},
i AS (SELECT user_id, event_date,
             event_date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_date) AS INTEGER) AS anchor
      FROM d),
runs AS (SELECT user_id, anchor, count(*) AS len, min(event_date) AS start FROM i GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY len DESC, start) AS rn,
             sum(len) OVER (PARTITION BY user_id) AS active_days FROM runs)
SELECT user_id, CAST(len AS INTEGER) AS longest_streak, start AS streak_start,
       CAST(active_days AS INTEGER) AS active_days
FROM r WHERE rn = 1
"""

LAPSED_LISTENERS_SQL = f"""
WITH l AS (SELECT * FROM ({CLEAN_LISTENS_SQL}) WHERE user_id IS NOT NULL AND event_ts IS NOT NULL)
SELECT user_id, max(event_ts) AS last_listen_ts, count(*) AS events FROM l GROUP BY user_id
HAVING count(*) FILTER (WHERE CAST(event_ts AS DATE) BETWEEN DATE '2024-03-04' AND DATE '2024-03-17') > 0
   AND count(*) FILTER (WHERE CAST(event_ts AS DATE) BETWEEN DATE '2024-03-25' AND DATE '2024-03-31') = 0
"""

"""Watch the inputs for changes that producers make without notice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.timeparts import seconds_between, utc_date
from encore.plans.listening import raw_listens
from encore.sources import tables
from encore.sources.broker import payload_fields
from encore.sources.workspace import job_dir

#: Size of a quantile sketch; ranks are off by about 0.2 %.
SKETCH = 2000
#: Points at which two distributions are compared.
POINTS = 200
#: Days before an arrival day that it is compared with.
PRIOR_DAYS = 7


def payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types that each broker topic's messages carry, and since when."""
    fields = payload_fields(tables.load(spark, data_dir, tables.ACTIVITY_LOG))
    return fields.groupBy("topic", "field", "json_type").agg(
        F.count("*").alias("records"), F.min("broker_ts").alias("first_broker_ts"), F.max("broker_ts").alias("last_broker_ts"))


def daily_summaries(events: DataFrame) -> DataFrame:
    """Per arrival day and measure, the number of values and a KLL sketch of them. ``events`` has each event once."""
    lag = seconds_between("received_ts", "event_ts")
    values = events.select(utc_date("received_ts").alias("arrival_date"), F.explode(F.create_map(
        F.lit("ms_played"), F.col("ms_played").cast("double"), F.lit("lag_sec"), lag)).alias("measure", "value"))
    return (values.where("arrival_date is not null and value is not null").groupBy("arrival_date", "measure")
            .agg(F.count("*").alias("value_count"), F.kll_sketch_agg_double("value", SKETCH).alias("sketch")))


def largest_shift(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """The largest difference between the shares of two distributions, the sketches ``sketch`` and ``prior``, that lie up to any value.
    Each is told by ``POINTS`` values with equal shares; passing one of them moves the difference by one step."""
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    points = lambda sketch, step: pairs.select(*keys, F.explode(F.kll_sketch_get_quantile_double(sketch, ranks)).alias("value"), F.lit(step).alias("step"))
    steps = points("sketch", 1).union(points("prior", -1)).groupBy(*keys, "value").agg(F.sum("step").alias("step"))
    apart = F.abs(F.sum("step").over(Window.partitionBy(*keys).orderBy("value")))
    return steps.select(*keys, apart.alias("apart")).groupBy(*keys).agg((F.max("apart") / POINTS).alias("shift"))


def compare_with_days_before(summaries: DataFrame, days: int = PRIOR_DAYS) -> DataFrame:
    """Every day's median and 99th percentile, and how far its values have moved from those of the ``days`` before."""
    keys = ["arrival_date", "measure"]
    later = F.explode(F.sequence(F.lit(1), F.lit(days)))  # a day counts for each of those after it
    before = (summaries.withColumn("after", later).groupBy(F.expr("date_add(arrival_date, after)").alias("arrival_date"), "measure")
              .agg(F.sum("value_count").alias("prior_count"), F.kll_merge_agg_double("sketch").alias("prior")))
    pairs = summaries.join(before, keys, "left")
    quantile = lambda rank: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
    limit = 0.05 + 1.63 * F.sqrt(1 / F.col("value_count") + 1 / F.col("prior_count"))
    return (pairs.join(largest_shift(pairs.where("prior is not null"), keys), keys, "left")
            .select(*keys, "value_count", F.coalesce("prior_count", F.lit(0)).alias("prior_count"), quantile(0.5).alias("p50"), quantile(0.99).alias("p99"),
                    "shift", (F.col("shift") > limit).alias("moved")))


def arrival_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival days on which playing times or delivery delays are distributed unlike the week before."""
    stored = f"{job_dir(spark, 'arrival_value_drift', data_dir)}/summaries"
    events = raw_listens(spark, data_dir).select("event_id", "event_ts", "received_ts", "ms_played").dropDuplicates(["event_id"])
    daily_summaries(events).write.mode("overwrite").parquet(stored)
    return compare_with_days_before(spark.read.parquet(stored))


# ---- SQL statement of the inventory (DuckDB, over the landed tables) ----

PAYLOAD_FIELD_INVENTORY_SQL = """
WITH objects AS (SELECT topic, broker_ts, CASE WHEN json_valid(payload) THEN payload END AS doc FROM activity_log),
fields AS (SELECT o.topic, o.broker_ts, e.key AS field,
                  CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type
           FROM (SELECT * FROM objects WHERE json_type(doc) = 'OBJECT') o, json_each(o.doc) e)
SELECT topic, field, json_type, count(*) AS records, timezone('UTC', min(broker_ts)) AS first_broker_ts, timezone('UTC', max(broker_ts)) AS last_broker_ts
FROM fields GROUP BY topic, field, json_type
"""

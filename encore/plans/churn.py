"""Predict which listeners will stop, from boosted trees trained on earlier weeks.

A cut-off date moves back from the predicted week by a week at a time. At each one,
listeners are described by what they did before it, and the week after it tells
who stopped. So the model never sees a day that it predicts.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timeparts import utc_date
from encore.operators.activity import played_ms
from encore.plans import catalogue
from encore.plans.listening import clean_listens
from encore.sources.workspace import ensure_checkpoint_dir

#: The first day of the predicted week, and the earlier weeks that the model learns from.
PREDICTED, WEEKS = date(2024, 3, 25), 2
FEATURES = ("days_since_last", "events", "plays", "active_days", "minutes", "late_events")


def describe_listeners(listens: DataFrame, cutoffs: list[date]) -> DataFrame:
    """One row per cut-off and user heard before it: their last seven days before the cut-off, and ``churned``: no event in the seven days from it."""
    days_before = F.col("days_before")
    recent = (days_before > 0) & (days_before <= 7)
    rows = (listens.select("user_id", utc_date("event_ts").alias("day"), "action", played_ms().alias("ms"))
            .withColumn("cutoff", F.explode(F.array(*map(F.lit, cutoffs))))
            .withColumn("days_before", F.datediff("cutoff", "day")).where(days_before > -7))
    # Days are one bit each, so that distinct days need no second shuffle.
    days = F.bit_count(F.bit_or(F.when(recent, F.expr("shiftleft(1, days_before)")).otherwise(0)))
    described = rows.groupBy("cutoff", "user_id").agg(
        F.min(F.when(days_before > 0, days_before)).alias("days_since_last"), F.count_if(recent).alias("events"),
        F.count_if(recent & (F.col("action") == "play")).alias("plays"), days.alias("active_days"),
        (F.sum(F.when(recent, F.col("ms")).otherwise(0)) / 60_000).alias("minutes"), F.count_if(recent & (days_before <= 3)).alias("late_events"),
        (F.count_if(days_before <= 0) == 0).alias("churned"))
    return described.where("days_since_last is not null")


def predict_churn(listens: DataFrame, predicted: date = PREDICTED, weeks: int = WEEKS) -> DataFrame:
    """``user_id``, ``churn_probability`` and ``churned`` for every user of ``listens`` heard before ``predicted``.

    If nobody, or everybody, stopped in the weeks learned from, their share is everyone's
    probability; without any such week it is 0.5."""
    ensure_checkpoint_dir(listens.sparkSession)
    cutoffs = [predicted - timedelta(7 * week) for week in range(weeks + 1)]
    frame = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(describe_listeners(listens, cutoffs)).checkpoint()
    known = frame.where(F.col("cutoff") < predicted).withColumn("label", F.col("churned").cast("double"))
    asked = frame.where(F.col("cutoff") == predicted)
    share = known.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        scored = asked.withColumn("churn_probability", F.lit(0.5 if share is None else share))
    else:
        model = GBTClassifier(maxDepth=3, maxIter=15, stepSize=0.2, seed=1).fit(known)
        scored = model.transform(asked).withColumn("churn_probability", vector_to_array("probability")[1])
    return scored.select("user_id", "churn_probability", "churned")


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each known listener is to stop in the final week, and whether they did."""
    users = catalogue.user_dim(spark, data_dir).select("user_id")
    listens = clean_listens(spark, data_dir, "event_ts", "user_id", "action", "ms_played").where("event_ts is not null")
    return predict_churn(listens.join(users, "user_id", "left_semi"))

"""Hourly charts kept over several runs of a stream. All events are made up for the test."""

import random
import tempfile
from collections import Counter
from datetime import datetime, timedelta

from encore.streaming.hourly_charts import chart_store, follow_charts, update_charts
from encore.streaming.sources import LISTEN_SCHEMA, listen_stream

START = datetime(2024, 3, 1)


def _chart(plays, k):
    """Plain count of (hour, song) pairs."""
    hours = {}
    for (hour, song), n in Counter(plays).items():
        hours.setdefault(hour, []).append((-n, song))
    return sorted((START + timedelta(hours=h), rank, song, -n) for h, songs in hours.items() for rank, (n, song) in enumerate(sorted(songs)[:k], 1))


def test_charts_follow_the_stream_and_untouched_hours_are_not_written(spark):
    source, root = tempfile.mkdtemp(prefix="listens-"), tempfile.mkdtemp(prefix="charts-")
    chance, plays = random.Random(3), []
    for run, hours in enumerate([range(6), range(4, 8), [5]]):
        new = [(chance.choice(hours), min(chance.randrange(1, 12), chance.randrange(1, 12))) for _ in range(150)]
        rows = [(len(plays) + i, START + timedelta(hours=hour, minutes=i % 60), 1, song, "play", "ios", 1, START) for i, (hour, song) in enumerate(new)]
        rows += [rows[0], (-1, None, 1, 1, "play", "ios", 1, START), (-2, START, 1, None, "play", "ios", 1, START), (-3, START, 1, 1, "skip", "ios", 1, START)]
        spark.createDataFrame(rows, LISTEN_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        plays += new
        found = follow_charts(listen_stream(spark, source), root, k=3)
        assert sorted(map(tuple, found.collect())) == _chart(plays, 3)
        written = spark.read.parquet(f"{root}/charts/deltas/batch_id={run}")
        assert {row.hour_start for row in written.collect()} == {START + timedelta(hours=hour) for hour, _ in new}


def test_a_repeated_batch_changes_nothing(spark):
    store = chart_store(tempfile.mkdtemp(prefix="charts-"))
    counts = spark.createDataFrame([(START, 1, 5), (START, 2, 7)], "hour_start timestamp, song_id long, plays long")
    update_charts(store, counts, 0, 10)
    once = store.current(spark).collect()
    update_charts(store, counts, 0, 10)
    assert store.current(spark).collect() == once

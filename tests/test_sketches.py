"""Figures from stored sketches, held against exact ones. Values in the small tables are made up."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np

from conftest import assert_same, duck
from encore.plans import audience, drift


def test_small_audiences_are_exact(spark, sf001, odd):
    for data_dir in (sf001, odd):
        assert_same(audience.artist_audience_overlap(spark, data_dir), data_dir, audience.AUDIENCE_OVERLAP_EXACT_SQL)


def test_large_audiences_are_close(spark):
    week = "timestamp'2024-03-04' + make_interval(0, 0, 0, int(id % 14))"
    listens = spark.range(60_000).selectExpr(f"{week} event_ts", "id % 20000 user_id", "if(id % 20000 < 12000, 1L, 2L) song_id").union(
        spark.range(60_000).selectExpr(f"{week} event_ts", "id % 20000 user_id", "if(id % 20000 < 8000, 2L, 1L) song_id"))
    songs = spark.createDataFrame([(1, 5), (2, 7)], "song_id int, artist_id int")
    found = audience.audience_overlaps(audience.weekly_audiences(listens, songs, 14), bits=14).orderBy("week_start").collect()
    rows = listens.toPandas()
    rows["week"] = rows.event_ts.dt.day >= 11
    for k, row in enumerate(found):
        for value, part in ((row.week_shared_est, rows[rows.week == bool(k)]), (row.total_shared_est, rows[rows.week <= bool(k)])):
            one, two = (set(part.user_id[part.song_id == s]) for s in (1, 2))
            assert abs(value - len(one & two)) <= 0.03 * len(one | two)
    assert [(r.artist_a, r.artist_b) for r in found] == [(5, 7)] * 2


def shares(values, at, side):
    return np.searchsorted(np.sort(values), at, side) / len(values)


def check_drift(found, values):
    """``values``: by measure and day. Each figure lies within its stated error of the exact one."""
    assert {(r.measure, r.arrival_date) for r in found} == set(values)
    for r in found:
        now = np.array(values[r.measure, r.arrival_date])
        prior = np.concatenate([np.empty(0), *[values.get((r.measure, r.arrival_date - timedelta(d)), []) for d in range(1, 8)]])
        assert (r.value_count, r.prior_count) == (len(now), len(prior))
        for value, rank in ((r.p50, 0.5), (r.p99, 0.99)):
            low, high = np.quantile(now, [rank - 0.01, rank + 0.01], method="inverted_cdf")
            assert low <= value <= high
        if len(prior):
            exact = max(abs(shares(now, at, side) - shares(prior, at, side)).max() for at in [np.concatenate((now, prior))] for side in ("left", "right"))
            assert abs(r.shift - exact) <= 0.02
            assert r.moved == (r.shift > 0.05 + 1.63 * (1 / len(now) + 1 / len(prior)) ** 0.5)
        else:
            assert r.shift is None and r.moved is None


def test_drift_of_landed_values(spark, sf001):
    sql = """SELECT CAST(timezone('UTC', received_ts) AS DATE), ms_played, (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6
             FROM (SELECT DISTINCT ON (event_id) * FROM listen_events)"""
    values = {}
    for day, played, lag in duck(sf001).execute(sql).fetchall():
        for measure, value in (("ms_played", played), ("lag_sec", lag)):
            if value is not None:
                values.setdefault((measure, day), []).append(float(value))
    check_drift(drift.arrival_value_drift(spark, sf001).collect(), values)


def test_a_day_with_other_values_has_moved(spark):
    draw, start, rows, values = np.random.default_rng(3), datetime(2024, 3, 4), [], {}
    for day in range(5):
        played = draw.exponential(1000 if day < 4 else 1600, 3000).astype(int) - 1
        rows += [(start + timedelta(days=day), None, int(p)) for p in played]
        values["ms_played", date(2024, 3, 4) + timedelta(day)] = played.astype(float)
    events = spark.createDataFrame(rows, "received_ts timestamp, event_ts timestamp, ms_played long")
    found = drift.compare_with_days_before(drift.daily_summaries(events)).orderBy("arrival_date").collect()
    check_drift(found, values)
    assert [r.moved for r in found] == [None, False, False, False, True]

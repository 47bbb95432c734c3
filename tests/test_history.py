"""Figures about the past, overlaps, payload fields and daily loads: agreement with plain
loops and with SQL, and loads that were stopped. All rows are made up."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_same
from encore.operators.intervals import simultaneous
from encore.plans import accounts, daily_load, drift, features
from encore.sources.broker import payload_fields

START = datetime(2024, 3, 4)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (features.point_in_time_features, features.POINT_IN_TIME_FEATURES_SQL), (accounts.simultaneous_devices, accounts.SIMULTANEOUS_DEVICES_SQL),
    (drift.payload_field_inventory, drift.PAYLOAD_FIELD_INVENTORY_SQL), (daily_load.incremental_listen_load, daily_load.INCREMENTAL_LISTEN_LOAD_SQL)])
def test_jobs_agree_with_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_features_equal_a_double_loop(spark):
    draw = random.Random(5)
    rows = [(i, START + timedelta(minutes=draw.randrange(3000)), draw.choice([1, 1, 2, None]), draw.choice([7, 7, 8]), draw.choice(["play", "skip", "like"])) for i in range(300)]
    profiles = [(u, START + timedelta(minutes=m), f"tier{m}", f"segment{u}") for u in (1, 3) for m in (500, 1000, 2900)]
    listens = spark.createDataFrame(rows, "event_id long, event_ts timestamp, user_id long, song_id long, action string")
    found = features.build_point_in_time_features(listens, spark.createDataFrame(profiles, "user_id long, valid_from timestamp, subscription string, user_segment string"))
    events = [r for r in rows if r[2] and r[4] != "like"]
    want = []
    for i, ts, user, song, action in events:
        mine, same = ([e for e in events if e[k] == key and e[1] < ts] for k, key in ((2, user), (3, song)))
        valid = max((p for p in profiles if p[0] == user and p[1] <= ts), default=(None,) * 4, key=lambda p: p[1])
        skips = lambda es: sum(e[4] == "skip" for e in es)
        want.append((i, ts, user, song, action == "skip", len(mine), skips(mine), len(same), skips(same),
                     (ts - max(e[1] for e in mine)).total_seconds() if mine else None, *valid[2:]))
    assert sorted(tuple(r) for r in found.collect()) == want


def test_overlaps_equal_a_count_of_every_second(spark):
    draw = random.Random(8)
    rows = [(user, draw.choice("abc"), s, s + draw.choice([1, 5, 60, 4000])) for user in (1, 2, 3) for s in (draw.randrange(9000) for _ in range(4 * user))]
    rows += [(9, "a", 0, 10), (9, "b", 10, 20), (9, "a", 20, 25), (9, "a", 5, 7)]  # these only touch
    table = spark.createDataFrame([(u, d, s * 10**6, e * 10**6) for u, d, s, e in rows], "user long, device string, start long, end long")
    want = []
    for user in (1, 2, 3, 9):
        active = [len({d for u, d, s, e in rows if u == user and s <= t < e}) for t in range(14_000)]
        if max(active) > 1:
            want.append((user, float(sum(a > 1 for a in active)), next(t for t, a in enumerate(active) if a > 1), max(active)))
    found = simultaneous(table, "user", "device").withColumn("first_overlap_ts", F.unix_seconds("first_overlap_ts"))
    assert sorted(map(tuple, found.collect())) == want


def test_fields_of_odd_payloads(spark):
    payloads = ['{"a": 1, "A b": "1", "c": null, "d": [1], "e": {"x": 1}, "f": 1.5e3, "g": false}', '{"a": 1, "a": 2, "b": "x"}', '{"n": {"c": 1, "c": 2}}',
                '{"a": 1} x', '{"a": 1}, {"b": 2}', '[{"a": 1}]', '{"a": 1', "", None, "{}", "null", "{'a': 1}"]
    log = spark.createDataFrame([("t", START, p, i) for i, p in enumerate(payloads)], "topic string, broker_ts timestamp, payload string, field int")
    found = sorted((r.field, r.json_type) for r in payload_fields(log).collect())
    assert found == sorted([("a", "number"), ("A b", "string"), ("c", "null"), ("d", "array"), ("e", "object"), ("f", "number"), ("g", "boolean"),
                            ("a", "number"), ("b", "string"), ("n", "object")])


def test_stopped_and_repeated_loads(spark, tmp_path, monkeypatch):
    rows = [(i, START + timedelta(hours=i % 60), i % 5, 1, "play", "web", 5, START + timedelta(hours=i % 60 + (50 if i % 9 == 0 else 1))) for i in range(200)]
    events = spark.createDataFrame(rows + rows[:40], "event_id long, event_ts timestamp, user_id long, song_id long, action string, device string, ms_played long, received_ts timestamp")
    whole = daily_load.ListenStore(spark, str(tmp_path / "whole"))
    daily_load.load_arrived(whole, events)
    want = sorted(map(tuple, whole.loads().collect()))
    assert sum(r[2] for r in want) == 200

    stopped = daily_load.ListenStore(spark, str(tmp_path / "stopped"))
    assert stopped.load(events, date(2024, 3, 4))
    replace = daily_load.ListenStore._replace
    def fail(self, rows, table, *parts):
        if table == "totals":
            raise RuntimeError("stopped")
        replace(self, rows, table, *parts)
    monkeypatch.setattr(daily_load.ListenStore, "_replace", fail)
    with pytest.raises(RuntimeError, match="stopped"):
        daily_load.load_arrived(stopped, events)
    monkeypatch.undo()
    assert stopped.finished() == [date(2024, 3, 4)]
    for _ in range(2):
        daily_load.load_arrived(stopped, events)
        assert sorted(map(tuple, stopped.loads().collect())) == want
    assert not stopped.load(events, date(2024, 3, 5)) and stopped.facts().count() == 200
    with pytest.raises(ValueError, match="comes before"):
        stopped.load(events, date(2024, 3, 1))


def test_features_compute_the_listens_three_times_at_most(spark):
    listens = spark.createDataFrame([(1, START, 1, 2, "play")], "event_id long, event_ts timestamp, user_id long, song_id long, action string").distinct()
    profiles = spark.createDataFrame([(1, START, "free", "Adult")], "user_id long, valid_from timestamp, subscription string, user_segment string")
    found = features.build_point_in_time_features(listens, profiles)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [event_id") <= 3
    assert [(r.user_events, r.subscription) for r in found.collect()] == [(0, "free")]

"""Rejected rows, the published warehouse and churn predictions. All rows are made up."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from conftest import assert_same
from encore.operators import cleaning
from encore.plans import churn, quarantine
from encore.sources.jdbc import Warehouse
from encore.sources.tables import load


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(("job", "sql"), [(quarantine.ingest_rejects, quarantine.INGEST_REJECTS_SQL)])
def test_jobs_agree_with_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    for _ in range(2 if folder == "odd" else 1):  # a rerun replaces what is there
        assert_same(job(spark, data_dir), data_dir, sql)


def test_rejected_and_accepted_rows_add_up(spark, odd, tmp_path):
    passing = {"users": cleaning.clean_users, "artists": cleaning.clean_artist_rows, "songs": cleaning.clean_song_rows}
    for dataset, table, _, judge in quarantine.DATASETS:
        raw = load(spark, odd, table)
        kept = quarantine.quarantine(raw, judge, str(tmp_path / dataset))
        assert kept.rejects.columns == [*raw.columns, "reason"]
        assert (kept.rows, kept.accepted, kept.rejected) == (raw.count(), passing[dataset](raw).count(), kept.rejects.count())
        assert kept.rejects.drop("reason").exceptAll(raw).count() == 0


def test_a_table_is_read_in_ranges_and_replaced(spark):
    warehouse = Warehouse("jdbc:derby:memory:ranges;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    for rows in (100, 40, 1, 0):
        warehouse.replace(spark.range(rows), "numbers", 3)
        found = warehouse.read_split(spark, "numbers", "id", 3)
        assert sorted(r.id for r in found.collect()) == list(range(rows))
        assert found.rdd.getNumPartitions() == (3 if rows > 1 else 1)


def listens(spark, until=None):
    """Users who listen less and less before they stop."""
    draw, rows = random.Random(4), []
    for user in range(240):
        stops = draw.choice([9, 12, 16, 19, 23, 99, 99, 99])
        for day in range(28):
            if day < stops and draw.random() < (0.25 if stops - day < 7 else 0.8):
                rows.append((datetime(2024, 3, 4) + timedelta(days=day, hours=draw.randrange(24)), user, "play", 60_000))
    return spark.createDataFrame([r for r in rows if until is None or r[0].date() < until], "event_ts timestamp, user_id long, action string, ms_played long")


def test_churn_is_told_from_earlier_weeks_only(spark):
    found = churn.predict_churn(listens(spark)).collect()
    gone, stayed = ([r.churn_probability for r in found if r.churned == c] for c in (True, False))
    assert len(gone) > 50 and len(stayed) > 50 and all(0 <= p <= 1 for p in gone + stayed)
    assert sum((a > b) + (a == b) / 2 for a in gone for b in stayed) > 0.65 * len(gone) * len(stayed)
    before = {r.user_id: r.churn_probability for r in churn.predict_churn(listens(spark, date(2024, 3, 25))).collect()}
    assert before == pytest.approx({r.user_id: r.churn_probability for r in found})
    assert churn.predict_churn(listens(spark).limit(0)).collect() == []

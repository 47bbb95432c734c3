"""Physical-plan properties that keep jobs parallel at scale: no event-level
data funnels through a single partition, keyed deduplication combines
map-side, scans read only the columns a report uses, and top-k lists limit
each group before the shuffle."""

import pytest

from conftest import scale_dir
from encore.plans import catalogue, charts, listening, session_reports, usage


def _executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    listening.standardize_listens, listening.sessionize_listens, listening.enrich_listens,
    listening.daily_activity, charts.top_songs_daily, session_reports.skip_streaks,
    session_reports.next_song_transitions, catalogue.clean_songs,
], ids=lambda f: f.__name__)
def test_no_single_partition_exchange(spark, job):
    plan = _executed_plan(job(spark, scale_dir("sf0.01")))
    assert "SinglePartition" not in plan


def test_keyed_dedup_combines_map_side(spark):
    plan = _executed_plan(catalogue.clean_songs(spark, scale_dir("sf0.01")))
    assert "partial_min" in plan


def test_top_k_limits_groups_before_shuffle(spark):
    plan = _executed_plan(charts.top_songs_daily(spark, scale_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_activity_reads_only_needed_columns_and_sorts_nothing(spark):
    import re

    final = _executed_plan(listening.daily_activity(spark, scale_dir("sf0.01"))).split("== Initial Plan ==")[0]
    assert "SortAggregate" not in final
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", final)
    assert schemas == ["struct<event_id:bigint,event_ts:timestamp,user_id:bigint,action:string>"]


def test_cube_counts_listeners_without_spreading_subtotals(spark):
    plan = _executed_plan(usage.listening_cube(spark, scale_dir("sf0.01"))).split("== Initial Plan ==")[0]
    assert "Expand" not in plan and plan.count("Generate explode") == 2

"""Listening reports agree with independent DuckDB statements of their
results, on the regular tables and on the odd copy."""

import pytest

from conftest import assert_same, scale_dir
from encore.plans import listening

CASES = [
    (listening.standardize_listens, listening.STANDARDIZE_LISTENS_SQL),
    (listening.sessionize_listens, listening.SESSIONIZE_LISTENS_SQL),
    (listening.engagement_by_user, listening.ENGAGEMENT_BY_USER_SQL),
    (listening.engagement_by_song, listening.ENGAGEMENT_BY_SONG_SQL),
    (listening.daily_activity, listening.DAILY_ACTIVITY_SQL),
    (listening.weekly_activity, listening.WEEKLY_ACTIVITY_SQL),
    (listening.redelivery_report, listening.REDELIVERY_REPORT_SQL),
    (listening.late_arrival_report, listening.LATE_ARRIVAL_REPORT_SQL),
    (listening.orphan_listens, listening.ORPHAN_LISTENS_SQL),
    (listening.hourly_listening_profile, listening.HOURLY_LISTENING_PROFILE_SQL),
    (listening.device_mix_daily, listening.DEVICE_MIX_DAILY_SQL),
    (listening.listen_time_per_user_day, listening.LISTEN_TIME_PER_USER_DAY_SQL),
    (listening.user_song_affinity, listening.USER_SONG_AFFINITY_SQL),
    (listening.log_offset_summary, listening.LOG_OFFSET_SUMMARY_SQL),
    (listening.enrich_listens, listening.ENRICH_LISTENS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    data_dir = scale_dir(scale)
    assert_same(job(spark, data_dir), data_dir, sql)

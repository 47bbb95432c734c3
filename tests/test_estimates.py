"""Approximate and sampled jobs stay within their stated error against
exact brute-force answers computed here."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import scale_dir
from encore.plans import estimates, listening


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark):
    d = scale_dir(request.param)
    clean = listening.clean_listens(spark, d).collect()
    raw = listening.raw_listens(spark, d).collect()
    return d, clean, raw


def _day(ts):
    return ts.date()


def test_listeners_per_song_within_ten_percent(spark, data):
    d, clean, _ = data
    exact = defaultdict(set)
    for r in clean:
        if r["song_id"] is not None:
            exact[r["song_id"]]
            if r["user_id"] is not None:
                exact[r["song_id"]].add(r["user_id"])
    est = {r["song_id"]: r["listeners_est"] for r in estimates.approx_listeners_per_song(spark, d).collect()}
    assert set(est) == set(exact)
    for song, users in exact.items():
        n = len(users)
        assert (est[song] == 0) if n == 0 else abs(est[song] - n) <= 0.1 * n


def test_daily_listeners_within_five_percent(spark, data):
    d, clean, _ = data
    per_day = defaultdict(set)
    for r in clean:
        if r["user_id"] is not None and r["event_ts"] is not None:
            per_day[_day(r["event_ts"])].add(r["user_id"])
    for r in estimates.approx_daily_listeners(spark, d).collect():
        day = r["event_date"]
        week_start = day.toordinal() - day.weekday()
        week = set().union(*[u for dd, u in per_day.items() if week_start <= dd.toordinal() <= day.toordinal()])
        assert abs(r["listeners_est"] - len(per_day[day])) <= 0.05 * len(per_day[day])
        assert abs(r["week_listeners_est"] - len(week)) <= 0.05 * len(week)


def _exact_quantile(sorted_lags, q):
    n = len(sorted_lags)
    k = max(1, math.ceil(q * n - 1e-9))
    return sorted_lags[k - 1]


def test_lag_quantiles_within_rank_bounds(spark, data):
    d, _, raw = data
    seen, lags = set(), defaultdict(list)
    for r in raw:
        if r["event_id"] in seen or r["event_ts"] is None:
            continue
        seen.add(r["event_id"])
        lags[_day(r["event_ts"])].append((r["received_ts"] - r["event_ts"]).total_seconds())
    out = {r["event_date"]: r for r in estimates.arrival_lag_quantiles(spark, d).collect()}
    assert set(out) == set(lags)
    for day, values in lags.items():
        values.sort()
        for q, col in ((0.5, "p50_lag_sec"), (0.9, "p90_lag_sec"), (0.99, "p99_lag_sec")):
            lo = _exact_quantile(values, max(q - 0.01, 0)) if q - 0.01 > 0 else values[0]
            hi = _exact_quantile(values, min(q + 0.01, 1.0))
            assert lo - 1e-6 <= out[day][col] <= hi + 1e-6


def test_stratified_sample_sizes_and_stability(spark, data):
    d, clean, _ = data
    sizes = Counter((_day(r["event_ts"]), r["action"]) for r in clean if r["event_ts"] is not None)
    sample = estimates.stratified_listen_sample(spark, d)
    rows = sample.collect()
    ids = [r["event_id"] for r in rows]
    assert len(ids) == len(set(ids))
    got = Counter((_day(r["event_ts"]), r["action"]) for r in rows)
    for stratum, n in sizes.items():
        assert abs(got[stratum] - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 2
    clean_ids = {r["event_id"]: tuple(r) for r in clean}
    assert all(clean_ids[r["event_id"]] == tuple(r) for r in rows)
    again = sorted(r["event_id"] for r in estimates.stratified_listen_sample(spark, d).repartition(3).collect())
    assert again == sorted(ids)


def test_heavy_hitters_bounds(spark, data):
    d, clean, _ = data
    per_day = defaultdict(Counter)
    for r in clean:
        if r["action"] == "play" and r["event_ts"] is not None and r["song_id"] is not None:
            per_day[_day(r["event_ts"])][r["song_id"]] += 1
    got = {(r["event_date"], r["song_id"]): r["plays_est"] for r in estimates_heavy(spark, d)}
    for day, counts in per_day.items():
        total = sum(counts.values())
        for song, n in counts.items():
            if n >= 0.01 * total:
                assert abs(got[(day, song)] - n) <= 0.005 * total
            if n < 0.005 * total:
                assert (day, song) not in got


def estimates_heavy(spark, d):
    from encore.plans import charts

    return charts.heavy_hitter_songs(spark, d).collect()


def test_similar_listener_pairs_recall(spark):
    from encore.plans.recommend import similar_listener_pairs

    rng = np.random.default_rng(5)
    rows = []
    base = list(range(40))
    for u in range(60):
        songs = set(base[: 10]) if u < 20 else set(rng.choice(200, size=rng.integers(5, 30), replace=False).tolist())
        if u < 20:
            songs |= set(rng.choice(range(100, 110), size=rng.integers(0, 4), replace=False).tolist())
        rows.extend((u, int(s)) for s in songs)
    df = spark.createDataFrame(rows, "user_id bigint, song_id bigint")
    sets = defaultdict(set)
    for u, s in rows:
        sets[u].add(s)
    exact = {}
    users = sorted(u for u in sets if len(sets[u]) >= 5)
    for i, a in enumerate(users):
        for b in users[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.6:
                exact[(a, b)] = j
    got = {(r["user_a"], r["user_b"]): r["jaccard"] for r in similar_listener_pairs(df).collect()}
    assert all(v >= 0.6 for v in got.values())
    assert all(abs(got[k] - exact[k]) < 1e-12 for k in got)
    assert set(got) == set(exact)
    assert len(exact) > 50

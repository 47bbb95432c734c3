"""Distributed numbering and transition centrality against direct
computations."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.operators.ranking import global_row_number
from encore.plans.recommend import least_shared, transition_rank


def test_global_row_number_matches_window(spark):
    rng = np.random.default_rng(3)
    rows = [(int(i), int(rng.integers(0, 20))) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, score bigint").repartition(7)
    got = {r["id"]: r["pos"] for r in global_row_number(df, [F.desc("score"), F.asc("id")], "pos").collect()}
    w = Window.orderBy(F.desc("score"), F.asc("id"))
    want = {r["id"]: r["pos"] for r in df.withColumn("pos", F.row_number().over(w)).collect()}
    assert got == want


def test_transition_rank_matches_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 3, 1.0), (3, 1, 2.0), (3, 2, 1.0), (1, 4, 1.0), (4, 4, 2.0), (2, 5, 1.0)]
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[index[b], index[a]] += w
    out = m.sum(axis=0)
    score = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = score[out == 0].sum()
        spread = np.divide(m, out, out=np.zeros_like(m), where=out > 0) @ score
        score = 0.15 / n + 0.85 * (spread + dangling / n)
    df = spark.createDataFrame(edges, "src bigint, dst bigint, w double")
    got = {r["node"]: r["score"] for r in transition_rank(df).collect()}
    for node, i in index.items():
        assert abs(got[node] - score[i]) <= 1e-4 * score[i]
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_exact_median_matches_numpy(spark):
    from encore.operators.ranking import exact_median

    rng = np.random.default_rng(11)
    rows = [("hot", float(v)) for v in rng.normal(size=999)]  # one dominant group
    rows += [("even", float(v)) for v in (4.0, 1.0, 3.0, 2.0)]
    rows += [("one", 7.5), ("ties", 1.0), ("ties", 1.0), ("ties", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r["g"]: r["median"] for r in exact_median(df, "g", "v").collect()}
    for g in ("hot", "even", "one", "ties"):
        assert abs(got[g] - float(np.median([v for k, v in rows if k == g]))) < 1e-12


def test_exact_median_counts_ties_before_sorting(spark):
    from encore.operators.ranking import exact_median

    df = spark.range(20_000).selectExpr("id % 2 as g", "if(id % 20 < 18, 0.0, id) as v")
    medians = {r["g"]: r["median"] for r in exact_median(df, "g", "v").collect()}
    assert medians == {0: 0.0, 1: 0.0}
    odd = spark.createDataFrame([(1, 4.0), (1, None), (1, 8.0), (2, None), (3, 7.0)], "g int, v double")
    assert {r["g"]: r["median"] for r in exact_median(odd, "g", "v").collect()} == {1: 6.0, 3: 7.0}


def test_song_pairs_are_bounded_where_audiences_have_their_own_favourites(spark):
    # Fifty audiences of four listeners; each shares four songs of its own.
    rows = [(10 * audience + listener, 10 * audience + song) for audience in range(50) for listener in range(4) for song in range(4)]
    played = spark.createDataFrame(rows, "user_id long, song_id long")
    listeners = played.groupBy("song_id").agg(F.count("*").alias("n"))
    assert least_shared(played, listeners, top=100) == 4

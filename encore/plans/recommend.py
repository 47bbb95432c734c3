"""Song-to-song and listener-to-listener structure: baseline
recommendations, co-listened pairs, similar listeners and transition
centrality.

None of these forms all pairs of a group. Unheard popular songs come from
each listener's own short prefix of the global popularity order; co-listened
pairs are counted only among songs that can still reach the top list;
similar listeners are found by their rarest songs; centrality is an iterative
join over the transition edges.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.text import normalized_action
from encore.operators.ranking import global_row_number, top_k
from encore.plans import catalogue
from encore.plans.listening import CLEAN_LISTENS_SQL, clean_listens, raw_listens
from encore.plans.session_reports import next_song_transitions
from encore.sources.workspace import ensure_checkpoint_dir

log = logging.getLogger("encore.recommend")


def song_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per song_dim song, zero for songs never played."""
    plays = (clean_listens(spark, data_dir).where((F.col("action") == "play") & F.col("song_id").isNotNull())
             .groupBy(F.col("song_id").alias("__sid")).agg(F.count(F.lit(1)).alias("popularity")))
    songs = catalogue.song_dim(spark, data_dir).select("song_id")
    j = songs.join(plays, songs["song_id"].cast("bigint") == plays["__sid"], "left")
    return j.select("song_id", F.coalesce("popularity", F.lit(0)).cast("bigint").alias("popularity"))


# Ranking positions joined through a broadcast slice in popular_unheard_songs.
HOT_POSITIONS = 1000


def popular_unheard_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each listener, the ``k`` most played catalogue songs they have never
    listened to.

    A listener who heard h catalogue songs finds their answer among the first
    k + h songs of the global popularity order, so each listener expands to
    k + h positions: work linear in the listening matrix, never listeners x
    songs."""
    ensure_checkpoint_dir(spark)
    ranked = global_row_number(song_popularity(spark, data_dir),
                               [F.desc("popularity"), F.asc("song_id")], "pos")
    n_songs = ranked.agg(F.count(F.lit(1)).alias("n_songs"))

    listens = clean_listens(spark, data_dir).where(F.col("user_id").isNotNull())
    listeners = listens.select("user_id").distinct()
    heard = (listens.where(F.col("song_id").isNotNull()).select("user_id", "song_id").distinct()
             .join(ranked.select(F.col("song_id").cast("bigint").alias("song_id")), "song_id", "left_semi"))
    heard_count = heard.groupBy("user_id").agg(F.count(F.lit(1)).alias("h"))

    need = (listeners.join(heard_count, "user_id", "left")
            .join(F.broadcast(n_songs), how="cross")
            .select("user_id", F.least(F.lit(k) + F.coalesce("h", F.lit(0)), F.col("n_songs")).alias("m")))
    positions = need.where(F.col("m") > 0).select("user_id", F.explode(F.sequence(F.lit(1), F.col("m"))).alias("pos"))
    # Every listener asks for the first positions, so those are hot join
    # keys. Positions up to HOT_POSITIONS join a broadcast of that slice of
    # the ranking (at most HOT_POSITIONS rows, whatever the data size); the
    # rest, spread thin, join the ranking normally.
    head = positions.where(F.col("pos") <= HOT_POSITIONS).join(
        F.broadcast(ranked.where(F.col("pos") <= HOT_POSITIONS)), "pos")
    tail = positions.where(F.col("pos") > HOT_POSITIONS).join(ranked.where(F.col("pos") > HOT_POSITIONS), "pos")
    candidates = head.unionByName(tail).withColumn("__sid", F.col("song_id").cast("bigint"))
    unheard = candidates.join(heard.select("user_id", F.col("song_id").alias("__sid")), ["user_id", "__sid"],
                              "left_anti")
    top = top_k(unheard, ["user_id"], [F.asc("pos")], k)
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "song_id", "popularity")


def _played_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's played songs. Redelivered copies change no set, so events need no deduplication first."""
    plays = raw_listens(spark, data_dir).where(
        (normalized_action("action") == "play") & F.col("user_id").isNotNull() & F.col("song_id").isNotNull())
    return plays.select("user_id", "song_id").distinct()


def _pair_counts(user_songs: DataFrame) -> DataFrame:
    a = user_songs.select("user_id", F.col("song_id").alias("song_a"))
    b = user_songs.select("user_id", F.col("song_id").alias("song_b"))
    pairs = a.join(b, "user_id").where(F.col("song_a") < F.col("song_b"))
    return pairs.groupBy("song_a", "song_b").agg(F.count(F.lit(1)).alias("common_listeners"))


def least_shared(user_songs: DataFrame, listeners: DataFrame, top: int, probe_songs: int = 10) -> int:
    """A number of common listeners that at least ``top`` song pairs reach, or 1.

    Only pairs among each listener's own ``probe_songs`` most widely heard songs
    are counted. So every audience adds its favourites, even if it shares none with others."""
    favourites = top_k(user_songs.join(listeners, "song_id"), ["user_id"], [F.desc("n"), F.asc("song_id")], probe_songs)
    kth = _pair_counts(favourites).orderBy(F.desc("common_listeners")).limit(top).agg(
        F.min("common_listeners").alias("t"), F.count(F.lit(1)).alias("found")).first()
    return int(kth["t"]) if kth["found"] >= top else 1


def co_listened_song_pairs(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` song pairs shared by the most listeners (exact).

    Two songs share at most min(listeners(a), listeners(b)) listeners. So only
    songs with as many listeners as ``top`` pairs are known to share can
    appear in the answer; pairs are counted among those songs only."""
    ensure_checkpoint_dir(spark)
    user_songs = _played_sets(spark, data_dir).checkpoint()
    listeners = user_songs.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
    threshold = least_shared(user_songs, listeners, top)
    hot = listeners.where(F.col("n") >= threshold).select("song_id")
    counts = _pair_counts(user_songs.join(hot, "song_id", "left_semi")).where(
        F.col("common_listeners") >= threshold)
    return counts.orderBy(F.desc("common_listeners"), F.asc("song_a"), F.asc("song_b")).limit(top)


def similar_listener_pairs(user_songs: DataFrame, threshold: float = 0.6, min_songs: int = 5) -> DataFrame:
    """All pairs of users whose song sets have Jaccard similarity >= ``threshold``,
    with their exact similarity.

    With every set ordered from the rarest song to the most played one, two
    such sets share a song within their first n - ceil(threshold * n) + 1
    songs. Popular songs are therefore rarely join keys. At the first shared
    song, what remains of both sets must still suffice for the threshold."""
    sizes = user_songs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    eligible = sizes.where(F.col("n") >= min_songs)
    sets = user_songs.join(eligible.select("user_id"), "user_id", "left_semi")
    listeners = sets.groupBy("song_id").agg(F.count(F.lit(1)).alias("listeners"))
    ordered = sets.join(listeners, "song_id").groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("listeners", "song_id"))).alias("songs"))
    n = F.size("songs")
    # The small allowance keeps a product such as 0.6 * 5 from rounding up past a whole number.
    prefix = n - F.ceil(n * threshold - 1e-9).cast("int") + 1
    keys = (ordered.select("user_id", n.alias("n"), F.posexplode(F.slice("songs", F.lit(1), prefix)).alias("pos", "song"))
            .select("user_id", "n", (F.col("n") - F.col("pos")).alias("rest"), F.col("song.song_id").alias("song_id")))
    left, right = (keys.select("song_id", *[F.col(c).alias(f"{c}_{x}") for c in ("user_id", "n", "rest")]) for x in "ab")
    shared_needed = (F.col("n_a") + F.col("n_b")) * (threshold / (1 + threshold)) - 1e-9
    cand = (left.join(right, "song_id")
            .where((F.col("user_id_a") < F.col("user_id_b")) & (F.least("rest_a", "rest_b") >= shared_needed))
            .select(F.col("user_id_a").alias("user_a"), F.col("user_id_b").alias("user_b")).distinct())

    sa = sets.select(F.col("user_id").alias("user_a"), "song_id")
    sb = sets.select(F.col("user_id").alias("user_b"), "song_id")
    inter = (cand.join(sa, "user_a").join(sb, ["user_b", "song_id"])
             .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("inter")))
    na = eligible.select(F.col("user_id").alias("user_a"), F.col("n").alias("na"))
    nb = eligible.select(F.col("user_id").alias("user_b"), F.col("n").alias("nb"))
    scored = inter.join(na, "user_a").join(nb, "user_b").withColumn(
        "jaccard", F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter")))
    return scored.where(F.col("jaccard") >= threshold).select("user_a", "user_b", "jaccard")


def similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of listeners whose played-song sets are highly similar."""
    return similar_listener_pairs(_played_sets(spark, data_dir))


DAMPING = 0.85


def transition_rank(edges: DataFrame, tolerance: float = 1e-5, max_iter: int = 200,
                    checkpoint_every: int = 5) -> DataFrame:
    """PageRank over weighted edges (src, dst, w) with dangling nodes'
    score spread evenly.

    Iterates until the largest relative change of one step is below
    ``tolerance``; the remaining error is then at most about
    damping / (1 - damping) times that change. Each step is one join of the
    edges with the current scores; lineage is cut with ``checkpoint``."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    out_w = edges.groupBy(F.col("src").alias("node")).agg(F.sum("w").alias("out_weight"))
    norm = (edges.join(out_w.withColumnRenamed("node", "src"), "src")
            .select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))).checkpoint()
    base = nodes.join(out_w, "node", "left").select(
        "node", F.col("out_weight").isNull().alias("dangling")).checkpoint()
    n = base.count()

    scores = base.withColumn("score", F.lit(1.0 / n)).cache()
    for i in range(max_iter):
        dangling_mass = scores.where("dangling").agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("d"))
        contrib = (norm.join(scores.select(F.col("node").alias("src"), "score"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("score")).alias("c")))
        new = (base.join(contrib, "node", "left").crossJoin(F.broadcast(dangling_mass))
               .select("node", "dangling",
                       ((1 - DAMPING) / n + DAMPING * (F.coalesce("c", F.lit(0.0)) + F.col("d") / n)).alias("score")))
        new = new.checkpoint() if (i + 1) % checkpoint_every == 0 else new.cache()
        change = (new.join(scores.select("node", F.col("score").alias("old")), "node")
                  .agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")).alias("m")).first()["m"])
        scores.unpersist()
        scores = new
        log.info("transition rank iteration %d: max relative change %.3g", i + 1, change or 0.0)
        if change is not None and change < tolerance:
            break
    return scores.select("node", "score")


def song_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs ranked by centrality in the next-song transition graph."""
    edges = next_song_transitions(spark, data_dir).select(
        F.col("from_song").alias("src"), F.col("to_song").alias("dst"), F.col("transitions").cast("double").alias("w"))
    return transition_rank(edges).select(F.col("node").alias("song_id"), "score")


# ---- SQL statements of the results above (DuckDB, over the landed tables) ----
# These state the answers by brute force (all pairs, all user-song
# candidates), which is fine for checking on small tables.

_PLAYED_SETS = f"""(SELECT DISTINCT user_id, song_id FROM ({CLEAN_LISTENS_SQL})
                    WHERE action = 'play' AND user_id IS NOT NULL AND song_id IS NOT NULL)"""

CO_LISTENED_SONG_PAIRS_SQL = f"""
WITH us AS {_PLAYED_SETS}
SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS common_listeners
FROM us a JOIN us b ON a.user_id = b.user_id AND a.song_id < b.song_id
GROUP BY ALL ORDER BY common_listeners DESC, song_a, song_b LIMIT 100
"""

SIMILAR_LISTENERS_EXACT_SQL = f"""
WITH us AS {_PLAYED_SETS},
n AS (SELECT user_id, count(*) AS n FROM us GROUP BY user_id HAVING count(*) >= 5),
e AS (SELECT us.* FROM us JOIN n USING (user_id)),
i AS (SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS inter FROM e a JOIN e b
      ON a.song_id = b.song_id AND a.user_id < b.user_id GROUP BY ALL)
SELECT user_a, user_b, inter / (na.n + nb.n - inter) AS jaccard
FROM i JOIN n na ON na.user_id = user_a JOIN n nb ON nb.user_id = user_b
WHERE inter / (na.n + nb.n - inter) >= 0.6
"""

POPULAR_UNHEARD_SONGS_SQL = f"""
WITH l AS ({CLEAN_LISTENS_SQL}),
songs AS (SELECT d.song_id, (SELECT count(*) FROM l WHERE l.action = 'play' AND l.song_id = d.song_id) AS popularity
          FROM ({catalogue.SONG_DIM_SQL}) d),
users AS (SELECT DISTINCT user_id FROM l WHERE user_id IS NOT NULL),
heard AS (SELECT DISTINCT user_id, song_id FROM l WHERE user_id IS NOT NULL AND song_id IS NOT NULL),
c AS (SELECT u.user_id, s.song_id, s.popularity FROM users u CROSS JOIN songs s
      WHERE NOT EXISTS (SELECT 1 FROM heard h WHERE h.user_id = u.user_id AND h.song_id = s.song_id)),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY popularity DESC, song_id) AS INTEGER) AS rank
      FROM c)
SELECT user_id, rank, song_id, popularity FROM r WHERE rank <= 10
"""

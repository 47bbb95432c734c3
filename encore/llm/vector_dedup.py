"""Near-duplicate vectors through a pivot-permutation index.

Each vector is described by its nearest reference points, the pivots. Close
vectors have mostly the same ones. Inverted lists by pivot bring vectors
together, the number of pivots they share selects candidates, and their cosine
decides. Lists are cut into blocks that are compared block by block.

Vectors within half the linking angle of one pivot form its core. By the triangle
inequality they are all linked to each other, so they are counted and not compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.scratch import Scratch
from encore.sources.tables import load

#: Nearest pivots that describe a vector, and how many of them candidates share.
NEAREST, SHARED = 8, 2
#: Pivots at least, however close they lie, and vectors looked at for each pivot.
FEWEST, TRIED = 32, 4
#: Vectors in a block of an inverted list.
BLOCK = 1000
#: Stands for the core of vectors that are in none.
NO_CORE = -1


def spread_out(points: np.ndarray, wanted: int, closest: float) -> np.ndarray:
    """Up to ``wanted`` of the unit vectors ``points``, each the one farthest from those before it.
    Ends when all others have a cosine above ``closest`` with one of them, so that a dense group supplies only a few."""
    chosen, near = [0], np.full(len(points), -np.inf)
    while len(chosen) < min(wanted, len(points)):
        np.maximum(near, points @ points[chosen[-1]], out=near)
        near[chosen[-1]] = np.inf
        farthest = int(near.argmin())
        if near[farthest] > closest and len(chosen) >= FEWEST:
            break
        chosen.append(farthest)
    return points[chosen]


def _pivots(vectors: DataFrame, total: int, cosine: float) -> np.ndarray:
    """Reference points that lie apart from each other, at least twice as far as linked vectors.
    Their number grows with the square root of the vectors', so that lists grow no faster than that where vectors lie apart."""
    wanted = max(FEWEST, 2 * math.isqrt(total))
    picked = vectors.orderBy(F.xxhash64("vector")).limit(TRIED * wanted).select("vector").toArrow()["vector"].to_pylist()
    if not picked:
        return np.empty((0, 1))
    width = max(map(len, picked))
    points = np.array([p + [0.0] * (width - len(p)) for p in picked], float).reshape(-1, width)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    pivots = spread_out(points, wanted, 1 - 4 * (1 - cosine))
    # Each moves to the middle of the points around it, so that a dense group falls into its core.
    closeness = points @ pivots.T
    around = closeness.max(axis=1) >= cosine
    middles = np.zeros_like(pivots)
    np.add.at(middles, closeness.argmax(axis=1)[around], points[around])
    lengths = np.linalg.norm(middles, axis=1, keepdims=True)
    return np.where(lengths > 0, middles / np.maximum(lengths, 1e-300), pivots)


def _compare(table: pa.Table, left: np.ndarray, right: np.ndarray, pivot: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links between two blocks of one inverted list, or within one block, as rows of ``table``."""
    vectors = np.array(table["vector"].to_pylist(), float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    known, place = np.unique(np.array(table["nearest"].to_pylist()), return_inverse=True)
    marks = np.zeros((len(vectors), len(known)), np.float32)
    np.put_along_axis(marks, place.reshape(len(marks), -1), 1, axis=1)
    earlier = marks[:, known < pivot]
    core = table["core"].to_numpy()
    # A pair is taken up in the list of the first pivot that it shares, and in no other.
    found = ((marks[left] @ marks[right].T >= SHARED) & (earlier[left] @ earlier[right].T == 0)
             & ((core[left][:, None] != core[right]) | (core[right] == NO_CORE))
             & (vectors[left] @ vectors[right].T >= cosine))
    i, j = np.nonzero(np.triu(found, 1) if np.array_equal(left, right) else found)
    return left[i], right[j]


def _smallest_reached(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over the links from ``i`` to ``j``, given in both directions."""
    reached = ids.copy()
    while True:
        before = reached.copy()
        np.minimum.at(reached, i, before[j])
        if (reached == before).all():
            return reached


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", *,
                 cosine: float = 0.98) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is at least ``cosine``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links, its own included)
    and ``kept`` (whether it is its component's smallest), one row per row of
    ``vectors``. The search can miss a link between vectors that share fewer than
    ``SHARED`` of their nearest pivots; it reports none below the threshold.
    Vectors link with nothing if they or their label are null, or if they are
    zero or have null or non-finite components. Vectors of different lengths
    don't link. Rows that repeat an id are linked as vectors of their own and share a component.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "link_vectors")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.col(label_col).cast("string").alias("label"))
    usable = F.expr("label is not null and vec_id is not null and coalesce(exists(vector, x -> x <> 0), false) and "
                    "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    same = ["label", "vector"]
    classes = scratch.save(rows.where(F.coalesce(usable, F.lit(False))).groupBy(same).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
                           .withColumn("node", F.xxhash64("label", "vector", "id")), "classes")
    total = classes.count()
    held = spark.sparkContext.broadcast(_pivots(classes, total, cosine))
    inside = math.sqrt((1 + cosine) / 2) + 1e-9  # the cosine of half the angle, and room for rounding

    def describe(batches):
        for batch in batches:
            near, cores = [], []
            for vector in batch["vector"].to_pylist():
                width = min(len(vector), held.value.shape[1])
                closeness = held.value[:, :width] @ (np.array(vector) / np.linalg.norm(vector))[:width]
                near.append(np.argsort(-closeness, kind="stable")[:NEAREST].tolist())
                cores.append(near[-1][0] if closeness[near[-1][0]] >= inside else NO_CORE)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.list_(pa.int32())), pa.array(cores, pa.int32())],
                                             [*batch.schema.names, "nearest", "core"])

    described = scratch.save(classes.mapInArrow(describe, "label string, vector array<double>, id long, copies long, node long, nearest array<int>, core int")
                             .withColumn("size", F.size("vector")), "described")
    lists = described.withColumn("pivot", F.explode("nearest"))
    key = ["label", "size", "pivot"]
    # A core that fills blocks of a list has them to itself, and they don't meet each other. All other vectors share theirs.
    parts = (lists.groupBy(*key, "core").agg(F.count("*").alias("n"))
             .withColumn("home", F.when(F.col("n") >= BLOCK, F.col("core")).otherwise(NO_CORE)))
    in_list = Window.partitionBy(key)
    blocks = (parts.groupBy(*key, "home").agg(F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
              .withColumn("first", (F.sum("blocks").over(in_list.orderBy("home")) - F.col("blocks")).cast("int"))
              .withColumn("all", F.sum("blocks").over(in_list).cast("int")))
    placed = parts.drop("n").join(blocks, [*key, "home"])
    run = lambda start, end: F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<int>"))
    after = F.col("first") + F.col("blocks")
    others = F.when(F.col("home") == NO_CORE, run(F.lit(0), F.col("all"))).otherwise(
        F.concat(run(F.lit(0), F.col("first")), run(after, F.col("all"))))
    spread = (lists.join(placed, [*key, "core"]).withColumn("own", F.col("first") + F.pmod("node", "blocks").cast("int"))
              .withColumn("other", F.explode(others))
              .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))

    def link(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        pivot, low, high = (group[i].as_py() for i in (2, 3, 4))
        own = table["own"].to_numpy()
        left, right = (np.flatnonzero(own == block) for block in (low, high))
        i, j = _compare(table, left, right, pivot, cosine)
        i, j = np.concatenate((i, j)), np.concatenate((j, i))
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        links = np.bincount(i, copies[j], len(ids)).astype(np.int64)
        some = pa.array(np.flatnonzero(links))
        return pa.table({"id": table["id"], "node": table["node"], "links": links, "near": _smallest_reached(ids, i, j)}).take(some)

    found = scratch.save(spread.groupBy(*key, "low", "high").applyInArrow(link, "id long, node long, links long, near long"), "links")
    core = ["label", "size", "core"]
    cores = described.where(F.col("core") != NO_CORE).groupBy(core).agg(F.min("id").alias("low"), F.sum("copies").alias("members"))
    in_core = scratch.save(described.join(cores, core).select("id", "node", "low", (F.col("members") - F.col("copies")).alias("links")), "cores")
    links = found.select("id", "node", "links").union(in_core.select("id", "node", "links")).groupBy("id", "node").agg(F.sum("links").alias("links"))
    edges = found.select("id", "near").union(in_core.where("id <> low").select("id", "low"))
    groups = connected_components(edges.toDF("a", "b"), scratch, "groups")
    per_class = (classes.join(links, ["id", "node"], "left")
                 .join(groups.withColumnRenamed("node", "id"), "id", "left")
                 .select(*same, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (rows.join(per_class, same, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate document embeddings within each label."""
    return link_vectors(load(spark, data_dir, "embeddings"))

"""Mine hard negatives through an inverted multi-index.

Vectors are cut in two halves, each with a codebook of its own; a pair of codes
is a cell. For an anchor, the best score that a half can reach in a code follows from
the code's centre and radius, and the sum over both halves bounds a cell. A heap
visits the cells from the highest bound down, until no cell left can change what
was found. So the result is exact.

The rows are dealt into shards, each searched by a block of anchors at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.scratch import Scratch
from encore.operators.ranking import top_k
from encore.sources.tables import load

#: Vectors that the codebooks are fitted to, and codes of a half at most. All vectors are indexed.
SAMPLE, MOST_CODES = 20_000, 256
#: Rows in a shard and anchors in a block: what one task holds.
SHARD, BLOCK = 20_000, 2_000
#: Rows compared before the next look at the bounds.
STEP = 1_000


def codebook(halves: np.ndarray, codes: int, rounds: int = 8) -> np.ndarray:
    """Centres of the half vectors by k-means."""
    draw = np.random.default_rng(0)
    centres = halves[np.sort(draw.choice(len(halves), min(codes, len(halves)), replace=False))]
    for _ in range(rounds):
        nearest = nearest_codes(halves, centres)
        number = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, halves)
        centres = np.where(number[:, None] > 0, sums / np.maximum(number, 1)[:, None], centres)
    return centres


def nearest_codes(halves: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * halves @ centres.T).argmin(1)


def cells_by_bound(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """Pairs of codes by falling sum of their bounds: the multi-sequence algorithm.
    A pair enters the heap when both pairs before it in the two sorted lists have left it."""
    a, b = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    heap, left_at = [(-(left[a[0]] + right[b[0]]), 0, 0)], np.zeros(len(a), int)
    while heap:
        bound, i, j = heapq.heappop(heap)
        left_at[i] = j + 1
        yield -bound, int(a[i]), int(b[j])
        if i + 1 < len(a) and left_at[i + 1] == j:
            heapq.heappush(heap, (-(left[a[i + 1]] + right[b[j]]), i + 1, j))
        if j + 1 < len(b) and (i == 0 or left_at[i - 1] > j + 1):
            heapq.heappush(heap, (-(left[a[i]] + right[b[j + 1]]), i, j + 1))


class Shard:
    """Rows sorted by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, cells: np.ndarray, codes: int) -> None:
        order = np.argsort(cells, kind="stable")
        self.ids, self.labels, self.vectors, self.codes = ids[order], labels[order], vectors[order], codes
        self.edges = np.searchsorted(cells[order], np.arange(codes * codes + 1))

    def search(self, anchor: int, label: int, vector: np.ndarray, bounds: tuple[np.ndarray, np.ndarray], windows: np.ndarray, wanted: int,
               same: bool) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each window of scores (lowest, highest) the first ``wanted`` rows by score, then id; of the anchor's label or of others."""
        ids, scores = np.empty(0, np.int64), np.empty(0)
        parts: list[np.ndarray] = []
        waiting = 0
        last = np.full(len(windows), -np.inf)  # a window is certified once no row left reaches this score
        for bound, i, j in cells_by_bound(*bounds):
            if waiting >= STEP:
                ids, scores, last = self._compared(anchor, label, vector, parts, ids, scores, windows, wanted, same)
                parts, waiting = [], 0
            if bound == -np.inf or (bound < np.maximum(windows[:, 0], last)).all():
                break
            start, end = self.edges[i * self.codes + j], self.edges[i * self.codes + j + 1]
            if end > start:
                parts.append(np.arange(start, end))
                waiting += end - start
        ids, scores, _ = self._compared(anchor, label, vector, parts, ids, scores, windows, wanted, same)
        found = []
        for k, (low, high) in enumerate(windows):
            within = np.flatnonzero((scores >= low) & (scores <= high))[:wanted]
            found.append((k, ids[within], scores[within]))
        return found

    def _compared(self, anchor, label, vector, parts, ids, scores, windows, wanted, same):
        """What was found, with the rows of more cells, by score, then id; and each window's last wanted score."""
        if parts:
            rows = np.concatenate(parts)
            rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != anchor)]
            ids, scores = np.concatenate((ids, self.ids[rows])), np.concatenate((scores, self.vectors[rows] @ vector))
            order = np.lexsort((ids, -scores))
            ids, scores = ids[order], scores[order]
        kept, last = np.zeros(len(ids), bool), np.full(len(windows), -np.inf)
        for k, (low, high) in enumerate(windows):
            within = np.flatnonzero((scores >= low) & (scores <= high))[:wanted]
            kept[within] = True
            if len(within) == wanted:
                last[k] = scores[within[-1]]
        return ids[kept], scores[kept], last


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def mine_hard_negatives(vectors: DataFrame, anchors: str, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", *,
                        positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For every anchor and each of its closest rows of the same label, the positives, the
    closest rows of other labels whose score is from ``low`` to ``high`` hundredths of the positive's.

    A score is the inner product with the anchor; rows with higher scores come first, and of equal ones those with
    the smaller id. Components should be whole numbers: scores are whole, and exact below 2 ** 53. ``anchors`` is a
    condition on the columns of ``vectors``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (of the negative, from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows take no part if their id or label is null, or if their vector is null or empty or has null or
    non-finite components, or another length than most have. Of rows that repeat an id, the smallest by label, then vector, counts. An
    anchor without positives, or a positive without negatives, has no row. Other columns are ignored.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "mine_hard_negatives")
    usable = F.expr("id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"),
                           F.coalesce(F.expr(anchors), F.lit(False)).alias("asks")).where(F.coalesce(usable, F.lit(False)))
            .groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*"))
    rows = scratch.save(rows, "rows")
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).orderBy(F.desc("n"), "width").first()
    width, total, asking = widths or (1, 0, 0)
    half, shards, blocks = width // 2, max(1, -(-total // SHARD)), max(1, -(-asking // BLOCK))
    rows = rows.where(F.size("vector") == width)

    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"]
    codes = int(np.clip(round(total ** 0.25), 1, MOST_CODES))
    points = _matrix(sample, width)
    books = [codebook(part, codes) if len(part) else np.zeros((1, part.shape[1])) for part in (points[:, :half], points[:, half:])]
    codes = max(map(len, books))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["vector"], width)
            found = []
            for part, book in zip((points[:, :half], points[:, half:]), books):
                code = nearest_codes(part, book)
                found += [code.astype(np.int32), np.sqrt(((part - book[code]) ** 2).sum(1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], [*batch.schema.names, "left", "left_radius", "right", "right_radius"])

    indexed = scratch.save(rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).mapInArrow(
        index, "id long, label long, vector array<double>, asks boolean, shard int, left int, left_radius double, right int, right_radius double"), "indexed")
    radii = []
    for side, book in zip(("left", "right"), books):
        widest = indexed.groupBy(side).agg(F.max(f"{side}_radius").alias("radius")).toArrow()  # a row for each code
        radii.append(np.full(len(book), -np.inf))
        radii[-1][widest[side].to_numpy()] = widest["radius"].to_numpy()

    def bounds(vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest score that each code's rows can add, with a little room for rounding."""
        parts = (vector[:half], vector[half:])
        return tuple(book @ part + np.where(radius < 0, -np.inf, np.linalg.norm(part) * np.maximum(radius, 0)) * (1 + 1e-9) + 0.5
                     for part, book, radius in zip(parts, books, radii))

    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    listed = indexed.select("shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "label", "vector", (F.col("left") * codes + F.col("right")).alias("cell"),
                            F.lit(None).cast("array<array<double>>").alias("windows"))

    def searched(asking: DataFrame, wanted: int, same: bool) -> DataFrame:
        """The best rows of every shard for every window of the anchors in ``asking`` (id, label, vector, windows)."""
        def search(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            is_row = table["windows"].is_null()
            held, asked = table.filter(is_row), table.filter(pa.compute.invert(is_row))
            out = []
            if len(held):
                shard = Shard(held["id"].to_numpy(), held["label"].to_numpy(), _matrix(held["vector"], width), held["cell"].to_numpy(), codes)
                for anchor, label, vector, windows in zip(asked["id"].to_pylist(), asked["label"].to_pylist(), _matrix(asked["vector"], width), asked["windows"].to_pylist()):
                    for k, ids, scores in shard.search(anchor, label, vector, bounds(vector), np.array(windows), wanted, same):
                        out.append((np.full(len(ids), anchor), np.full(len(ids), k), ids, scores.astype(np.int64)))
            columns = [np.concatenate(c).astype(np.int64) if out else np.empty(0, np.int64) for c in (zip(*out) if out else [()] * 4)]
            return pa.table(dict(zip(("anchor_id", "window", "id", "score"), columns)))

        spread = asking.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), block.alias("block"), "id", "label", "vector", F.lit(0).alias("cell"), "windows")
        found = listed.union(spread).groupBy("shard", "block").applyInArrow(search, "anchor_id long, window long, id long, score long")
        return top_k(found, ["anchor_id", "window"], [F.desc("score"), F.asc("id")], wanted)

    anchor_rows = indexed.where("asks").select("id", "label", "vector")
    everything = F.expr("array(array(double('-infinity'), double('infinity')))")
    close = scratch.save(searched(anchor_rows.withColumn("windows", everything), positives, True)
                         .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).cast("long").alias("window")), "positives")
    window = F.array(F.ceil(F.col("positive_score") * low / 100).cast("double"), F.floor(F.col("positive_score") * high / 100).cast("double"))
    windows = close.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("window", window.alias("scores")))).alias("w")).select("id", F.col("w.scores").alias("windows"))
    far = searched(anchor_rows.join(windows, "id"), negatives, False)
    return (far.join(close, ["anchor_id", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, on components in 256ths. Every seventh
    row gets the next of the ten labels, so that close rows with different labels exist."""
    rows = load(spark, data_dir, "embeddings").select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(F.floor(256 * x)).cast("double")).alias("embedding"))
    return mine_hard_negatives(rows, "vec_id % 100 = 0")

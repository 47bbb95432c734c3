"""Similarity self-join of documents on their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold. Sorted by any global token order, two such sets share a token
within a short prefix. The join looks under an order that puts the rarest
shingles first, and keeps the candidates that also share a prefix token under
further orders. Only those are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.scratch import Scratch, without
from encore.llm.shingles import WordHasher, shingle_set
from encore.sources.tables import load

#: Counters of the frequency sketch that every task holds: 1 byte each.
SKETCH_BITS = 18
#: Cells in which each document's shingles are counted.
CELLS = 256
#: Documents whose shingles a task holds at once. Spark may hand it all of its texts in one batch.
HELD = 500
#: One multiplier per global token order; each breaks frequency ties in its own way.
ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The texts' shingle sets, for up to ``HELD`` rows at a time."""
    hasher = WordHasher()
    for batch in batches:
        for start in range(0, len(batch), HELD):
            part = batch.slice(start, HELD)
            yield part, [shingle_set(hasher.words(t.as_py()), words) for t in part["text"]]


def _lists(values: list[np.ndarray], kind: type = np.int64) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    flat = np.concatenate(values).view(kind) if values else np.empty(0, kind)
    return pa.ListArray.from_arrays(offsets, flat)


def _slots(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _frequency_classes(docs: DataFrame, words: int) -> np.ndarray:
    """Per hash slot, the power of two of how many documents hold a shingle in
    it, over all documents. Its size doesn't depend on the data."""
    def count(batches):
        seen = np.zeros(1 << SKETCH_BITS, np.int64)
        for _, sets in _sets(batches, words):
            for codes in sets:
                np.add.at(seen, _slots(codes), 1)
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots])], ["slot", "n"])

    counts = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    classes = np.zeros(1 << SKETCH_BITS, np.uint8)
    classes[counts["slot"].to_numpy()] = np.log2(counts["n"].to_numpy()).astype(np.uint8)
    return classes


def _ordered(codes: np.ndarray, classes: np.ndarray, order: int) -> np.ndarray:
    rank = classes[_slots(codes)].astype(np.uint64) << np.uint64(56)
    return codes[np.argsort(rank | (codes * np.uint64(ORDERS[order]) >> np.uint64(8)))]


def _prefix(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                      words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by shingle sets with a Jaccard similarity of
    ``percent`` hundredths or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` per row of
    ``docs``: the smallest id reachable by links, the row's own included.
    Words are runs between ASCII white space, compared without ASCII case. A
    text of fewer than ``words`` words is one shingle; a null text, or one without words,
    has none and links with nothing. Rows that repeat an id count as one
    document. A row without an id belongs to no component (null). Other
    columns of ``docs`` are ignored, whatever their names.

    Equal sets are one node. Within the documents that share a prefix token,
    all are first compared with the smallest id. Only documents which that leaves in different
    components are compared with each other, so a large group of
    near copies costs one comparison per member, and no link between components is lost.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "similar_documents")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    held = spark.sparkContext.broadcast(_frequency_classes(docs, words))

    def describe(batches):
        for batch, sets in _sets(batches, words):
            sums = np.array([[s.sum(), (s * (s >> np.uint64(29))).sum()] for s in sets], np.uint64).reshape(-1, 2)
            prefixes = [_ordered(s, held.value, 0)[:_prefix(len(s), percent)] for s in sets]
            cells = [np.bincount((s % np.uint64(CELLS)).astype(np.int64), minlength=CELLS).astype(np.int32) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0].copy().view(np.int64)),
                 pa.array(sums[:, 1].copy().view(np.int64)), _lists(prefixes), _lists(cells, np.int32)],
                ["id", "n", "sum1", "sum2", "prefix", "cells"])

    described = scratch.save(docs.mapInArrow(describe, 
                             "id long, n long, sum1 long, sum2 long, prefix array<long>, cells array<int>"), "described")
    equal = ["n", "sum1", "sum2"]
    classes = scratch.save(described.where("n > 0 and id is not null").groupBy(equal).agg(F.min("id").alias("class")), "classes")

    tokens = (described.join(classes.select(F.col("class").alias("id")).distinct(), "id", "left_semi")
              .select("id", "n", F.posexplode("prefix").alias("pos", "token"))
              .select("token", "id", (F.col("n") * 2**31 + F.col("n") - F.col("pos")).alias("sizes")))
    leaders = tokens.groupBy("token").agg(F.min("id").alias("lead"), F.max("id").alias("last"))
    shared = scratch.save(tokens.join(leaders.where("lead < last").drop("last"), "token"), "shared")

    def can_match(a: str, b: str):
        """Size and position bounds, both of which every link meets at the first token that its prefixes share."""
        size = [F.shiftright(F.col(c), 31) for c in (a, b)]
        rest = [F.col(c).bitwiseAND(2**31 - 1) for c in (a, b)]
        return ((F.least(*size) * 100 >= F.greatest(*size) * percent)
                & (F.least(*rest) * (100 + percent) >= (size[0] + size[1]) * percent))

    def texts_in_order(batches):
        for batch, sets in _sets(batches, words):
            second, third = ([_ordered(s, held.value, k) for s in sets] for k in (1, 2))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([_prefix(len(s), percent) for s in sets], pa.int32()), _lists(second),
                 _lists([t[:_prefix(len(t), percent)] for t in third])], ["id", "p", "second", "third"])

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """Components of the links among the pairs (a, b, from, to). A link's pair also shares a prefix token
        under the other orders and passes the comparison of whole sets; it joins ``from`` and ``to``.

        Two sets differ in at least as many shingles as the counts in their cells do, so most
        pairs that share no more than a passage go before any whole set is moved."""
        counted = lambda x: described.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("cells").alias(f"cells_{x}"))
        apart = F.aggregate(F.zip_with("cells_a", "cells_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda total, x: total + x)
        pairs = scratch.save(pairs.join(counted("b"), "b").join(counted("a"), "a")
                             .where(apart * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent))
                             .select("a", "b", "from", "to").distinct(), f"{name}-pairs")
        either = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        sets = scratch.save(docs.join(either, "id", "left_semi")
                            .mapInArrow(texts_in_order, "id long, p int, second array<long>, third array<long>"), f"{name}-sets")
        side = lambda x: sets.select(*[F.col(c).alias(f"{c}_{x}") for c in sets.columns])
        both = F.size(F.array_intersect("second_a", "second_b"))
        links = (pairs.join(side("b"), F.col("b") == F.col("id_b")).join(side("a"), F.col("a") == F.col("id_a"))
                 .where(F.arrays_overlap(F.slice("second_a", 1, F.col("p_a")), F.slice("second_b", 1, F.col("p_b"))))
                 .where(F.arrays_overlap("third_a", "third_b"))
                 .where(both * (100 + percent) >= (F.size("second_a") + F.size("second_b")) * percent))
        groups = connected_components(links.select(F.col("from").alias("a"), F.col("to").alias("b")), scratch, name)
        scratch.drop(f"{name}-sets")
        return groups

    first = shared.where("id = lead").groupBy("token").agg(F.max("sizes").alias("lead_sizes"))
    near_lead = shared.where("id <> lead").join(first, "token").where(can_match("sizes", "lead_sizes"))
    groups = linked(near_lead.select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct()
                    .select("a", "b", F.col("a").alias("from"), F.col("b").alias("to")), "near-lead")

    named = (shared.select("token", "id", "sizes").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    split = named.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("token")
    named = scratch.save(named.join(split, "token", "left_semi"), "split")
    other = named.select("token", F.col("id").alias("b"), F.col("sizes").alias("sizes_b"), F.col("component").alias("to"))
    across = (named.join(other, "token").where("component < to").where(can_match("sizes", "sizes_b"))
              .select(F.col("id").alias("a"), "b", F.col("component").alias("from"), "to").distinct())
    merged = linked(across, "across")

    members = (classes.join(groups.withColumnRenamed("node", "class"), "class", "left")
               .withColumn("node", F.coalesce("component", "class")).drop("component")
               .join(merged, "node", "left").select(*equal, F.coalesce("component", "node").alias("component_id")))
    return (described.drop("prefix", "cells").join(members, equal, "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by three-word shingle sets that are 90 % alike."""
    return similar_documents(load(spark, data_dir, "documents"), words=3, percent=90)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies,
    once if it repeats. Documents without an id have no group and all stay."""
    kept = without(docs, similar_documents(docs).where("doc_id <> component_id"), "one_of_each_group")
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1")
    repeated = Scratch(spark, "one_of_each_group").save(ids.select("doc_id"), "repeated")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").union(once)

"""Find passages of benchmark items in documents, small changes included.

An item is cut into overlapping segments. By the q-gram lemma, a segment of m
letters that occurs with at most e edits shares m - q + 1 - q*e of its q-grams
with the text, on diagonals that lie at most e apart. Counting shared q-grams
in overlapping bands of diagonals leaves few regions, which are then aligned.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from encore.llm.scratch import without
from encore.sources.tables import load

Q = 8
#: Letters in a segment, and between the starts of two segments of an item. The long ones
#: bear more edits, the short ones find each unchanged passage of 59 letters or more.
SEGMENTS = ((96, 48), (48, 12))
LONGEST = max(size for size, _ in SEGMENTS)
#: Items with fewer letters are only found unchanged, and those with fewer than ``SHORTEST`` not at all: both occur by chance.
SHORT, SHORTEST = 32, 12
#: Edits allowed per letter of a segment.
EDITS = 0.1
#: Letters of benchmark text that a task holds at once; a larger benchmark is searched for in several passes.
HELD_LETTERS = 300_000

_TABLE_BITS = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Letters and digits of any script.
_KEPT = re.compile(r"[^\W_]+")


def letters(text: str | None) -> bytes:
    """Letters and digits of a text, without case, spaces and punctuation."""
    return "".join(_KEPT.findall(text or "")).lower().encode("utf-8", "replace")


def _qgrams(data: bytes) -> np.ndarray:
    """The q-grams at every place, each as one number of q bytes."""
    return np.ndarray((max(0, len(data) - Q + 1),), "<u8", data, strides=(1,)) if len(data) >= Q else np.empty(0, np.uint64)


def _cells(grams: np.ndarray) -> np.ndarray:
    return (grams * _SPREAD) >> np.uint64(64 - _TABLE_BITS)


class Index(NamedTuple):
    """Segments and the places of their q-grams, sorted by q-gram."""

    item: list
    text: list[bytes]
    edits: np.ndarray
    least: np.ndarray
    table: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    segment: np.ndarray
    offset: np.ndarray


def _spans(letters: int) -> list[tuple[int, int]]:
    """Start and end of the segments of an item."""
    return sorted({(i, min(letters, i + size)) for size, step in SEGMENTS for i in (*range(0, letters - size, step), max(0, letters - size))})


def build_index(items: list[tuple[object, str | None]]) -> Index | None:
    found = [(item, data[i:j]) for item, data in ((i, letters(t)) for i, t in items) if len(data) >= SHORTEST for i, j in _spans(len(data))]
    if not found:
        return None
    size = np.array([len(s) for _, s in found])
    edits = np.where(size < SHORT, 0, np.minimum((size * EDITS).astype(int), (size - Q) // Q))
    grams = np.concatenate([_qgrams(s) for _, s in found])
    segment = np.repeat(np.arange(len(found)), size - Q + 1)
    offset = np.concatenate([np.arange(n - Q + 1) for n in size])
    order = np.argsort(grams, kind="stable")
    keys, first = np.unique(grams[order], return_index=True)
    table = np.zeros(1 << _TABLE_BITS, bool)
    table[_cells(keys)] = True
    return Index([i for i, _ in found], [s for _, s in found], edits, size - Q + 1 - Q * edits, table, keys,
                 np.append(first, len(grams)), segment[order], offset[order])


def aligned(segment: bytes, region: bytes) -> tuple[int, int]:
    """Fewest edits that turn the segment into a part of the region, and where that part ends."""
    exact = region.find(segment)
    if exact >= 0:
        return 0, exact + len(segment)
    text, steps = np.frombuffer(region, np.uint8), np.arange(len(region) + 1)
    cost = np.zeros(len(region) + 1, int)
    for i, letter in enumerate(segment, 1):
        best = np.minimum(cost[1:] + 1, cost[:-1] + (text != letter))
        cost = np.minimum.accumulate(np.concatenate(([i], best)) - steps) + steps
    end = int(cost.argmin())
    return int(cost[end]), end


def leaks(data: bytes, index: Index) -> list[tuple[object, int, int, int]]:
    """(item, start, end, edits) in letters of ``data`` for every segment that occurs in it."""
    grams = _qgrams(data)
    maybe = np.flatnonzero(index.table[_cells(grams)])
    at = np.minimum(np.searchsorted(index.grams, grams[maybe]), len(index.grams) - 1)
    same = index.grams[at] == grams[maybe]
    place, at = maybe[same], at[same]
    if not len(place):
        return []
    n = index.first[at + 1] - index.first[at]
    post = np.repeat(index.first[at] - np.cumsum(n) + n, n) + np.arange(n.sum())
    segment, place = index.segment[post], np.repeat(place, n)
    enough = np.bincount(segment, minlength=len(index.text)) >= index.least
    kept = enough[segment]
    if not kept.any():
        return []
    segment, offset, place = segment[kept], index.offset[post[kept]], place[kept]
    band = (place - offset + LONGEST) // (index.edits[segment] + 1)
    # Each place counts in two bands, so that some band holds all diagonals of an alignment. A segment's q-gram counts once.
    region = (segment << np.int64(40)) + band
    shared = np.unique(np.concatenate((region, region - 1)) * LONGEST + np.tile(offset, 2)) // LONGEST
    regions, counts = np.unique(shared, return_counts=True)
    segment, band = regions + 1 >> 40, regions - (regions + 1 >> 40 << 40)
    likely = counts >= index.least[segment]
    found = []
    for s, b in zip(segment[likely], band[likely]):
        edits, pattern = index.edits[s], index.text[s]
        start = max(0, b * (edits + 1) - LONGEST - edits)
        cost, end = aligned(pattern, data[start:start + len(pattern) + 4 * edits + 2])
        if cost <= edits:
            found.append((index.item[s], max(0, int(start + end - len(pattern))), int(start + end), cost))
    return found


def _in_text(text: str, *places: int) -> list[int]:
    """Where bytes of ``letters(text)`` stand in the text itself, in characters."""
    ends = np.cumsum([len(c.lower().encode("utf-8", "replace")) if _KEPT.match(c) else 0 for c in text])
    return [int(np.searchsorted(ends, p, side="right")) for p in places]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items of which documents hold a passage.

    Returns ``doc_id``, ``item_id``, ``start`` and ``end`` (characters of the
    text from the first to the last passage of the item) and ``edits`` (of the
    closest segment), one row per row of ``docs`` and item found in it.
    Documents without a passage have no row. Case, spaces and punctuation of
    any script don't count. Items of fewer than ``SHORT`` letters are found only as
    a whole and unchanged, those of fewer than ``SHORTEST`` never. Null and empty texts, on either side, match nothing. Rows that
    repeat an id are searched one by one. Other columns are ignored, whatever their names.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where("text is not null")
    kinds = [f"{c} {t}" for c, t in (rows.dtypes[0], items.dtypes[0])]
    schema = f"{', '.join(kinds)}, start int, end int, edits int"
    passes = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / HELD_LETTERS)
    found = []
    for k in range(passes):
        index = build_index([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()])
        if index:
            found.append(_search(rows, spark.sparkContext.broadcast(index), schema))
    # Rows made on the driver, even none, would go through Python workers of their own on every executor.
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)


def _search(rows: DataFrame, held, schema: str) -> DataFrame:
    def search(batches):
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                text = text.as_py()
                by_item: dict = {}
                for item, start, end, edits in leaks(letters(text), held.value):
                    by_item.setdefault(item, []).append((start, end, edits))
                for item, spans in by_item.items():
                    start, last = _in_text(text, min(s[0] for s in spans), max(s[1] for s in spans) - 1)
                    out.append((doc.as_py(), item, start, last + 1, min(s[2] for s in spans)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    names, kinds = arrow.names, arrow.types
    return rows.mapInArrow(search, schema)


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the evaluation benchmark."""
    return find_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the evaluation benchmark; null and empty texts hold none. See ``without`` for repeated and missing ids."""
    return without(docs, find_leaks(docs, load(spark, data_dir, "benchmark")), "without_leaks")

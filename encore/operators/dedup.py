"""Keyed deduplication with a stated survivor.

``keep_first`` keeps, per key, the smallest row by an ordering (ascending,
NULLs last, text by code point). It is a grouped ``min`` over a struct whose
leading fields encode the ordering, so Spark combines rows map-side before
the shuffle: a hot key that holds a third of the table still reaches the
reducer as one partial row per map task, and the survivor never depends on
partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sort_fields(order_by: Sequence[str | Column], prefix: str) -> list[Column]:
    fields = []
    for i, c in enumerate(order_by):
        col = F.col(c) if isinstance(c, str) else c
        # The NULL flag comes first so that NULLs sort last.
        fields.append(col.isNull().alias(f"{prefix}n{i}"))
        fields.append(col.alias(f"{prefix}k{i}"))
    return fields


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column] = ()) -> DataFrame:
    """One row per ``keys``: the smallest by ``order_by`` (ascending, NULLs
    last), then by every other column in schema order. The output has the
    input's columns in the input's order. NULL keys form one group."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    named = {c for c in order_by if isinstance(c, str)}
    tail = [c for c in payload if c not in named]
    packed = F.struct(
        *_sort_fields(list(order_by), "__o"),
        *_sort_fields(tail, "__t"),
        *[F.col(c).alias(c) for c in payload],
    )
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*[F.col(k) for k in keys], *[F.col("__best")[c].alias(c) for c in payload]).select(
        *df.columns
    )


def keep_latest(df: DataFrame, keys: Sequence[str], ts_col: str) -> DataFrame:
    """One row per ``keys``: the one with the latest ``ts_col``; among equal
    times, the smallest by the other columns."""
    return keep_first(df, keys, order_by=[-F.unix_micros(ts_col)])


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One arbitrary row per key, for inputs whose rows sharing a key are
    identical copies. Plans as a hash aggregate with map-side combine."""
    return df.dropDuplicates(list(keys))

"""What was known before each row, without a task per key.

A running figure over all earlier rows of a key, written as one window, sends
the key's whole history to one task. Here windows cover a key's rows of one
stretch of time, and one summary row per stretch carries on what came before it.
So a user or song with a third of all rows is spread over as many tasks
as it has busy stretches. As-of joins and unions of intervals are such figures too.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.timeparts import MICROS_PER_SECOND
from encore.operators.sessions import DEFAULT_BUCKET_SECONDS


def with_earlier(df: DataFrame, keys: Sequence[str], time: str, sums: Mapping[str, Column] = {}, highest: Mapping[str, Column] = {},
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS, summarized: DataFrame | None = None) -> DataFrame:
    """Add figures over the rows of the same ``keys`` with a smaller ``time`` (a bigint of microseconds).

    ``sums`` are added up (0 where nothing came before); of ``highest``, the largest value is
    kept (NULL where nothing came before). Rows at the same instant never count for each other.
    Rows need non-null keys and a time. The summaries are built from ``df``, which Spark computes a second time for them, or from
    ``summarized``: the same rows from a cheaper source, with the columns that the keys, the time and the figures need."""
    figures = {**{name: (F.sum, value) for name, value in sums.items()}, **{name: (F.max, value) for name, value in highest.items()}}
    marks = {"__b": F.floor(F.col(time) / (bucket_seconds * MICROS_PER_SECOND)), **{f"__v_{name}": value for name, (_, value) in figures.items()}}
    rows = df.withColumns(marks)
    bucket = [*keys, "__b"]
    within = Window.partitionBy(*bucket).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)

    summary = (rows if summarized is None else summarized.withColumns(marks)).groupBy(*bucket).agg(*[how(f"__v_{name}").alias(f"__s_{name}") for name, (how, _) in figures.items()])
    carried = summary.select(*bucket, *[how(f"__s_{name}").over(before).alias(f"__c_{name}") for name, (how, _) in figures.items()])
    rows = rows.withColumns({f"__w_{name}": how(f"__v_{name}").over(within) for name, (how, _) in figures.items()}).join(carried, bucket)
    zero = F.lit(0)
    total = {name: F.coalesce(f"__w_{name}", zero) + F.coalesce(f"__c_{name}", zero) for name in sums}
    latest = {name: F.greatest(f"__w_{name}", f"__c_{name}") for name in highest}
    return rows.withColumns(total | latest).drop("__b", *[f"__{part}_{name}" for part in "vwc" for name in figures])


def join_as_of(events: DataFrame, versions: DataFrame, key: str, ts_col: str, since: str, columns: Sequence[str],
               sums: Mapping[str, Column] = {}, highest: Mapping[str, Column] = {}, summarized: DataFrame | None = None) -> DataFrame:
    """Add ``columns`` of the version of ``key`` that was valid at ``ts_col``: the one with the latest ``since`` at or
    before it, or NULLs. Of versions with equal keys and ``since``, the largest by ``columns`` is taken. Events
    need a key and a time; versions without either are never valid.

    ``sums`` and ``highest`` are figures over the earlier events of the same key, found in the same pass. They and
    ``summarized``, the events from a cheaper source, are those of ``with_earlier``."""
    version = F.struct(F.col(since).alias("__since"), *[F.col(c).alias(f"__{i}") for i, c in enumerate(columns)])
    # A version takes its place just before the instant from which it is valid.
    known = (versions.where(F.col(key).isNotNull() & F.col(since).isNotNull())
             .select(key, (F.unix_micros(since) - 1).alias("__at"), version.alias("__version")))
    kept = [c for c in events.columns if c not in columns]

    def placed(rows: DataFrame, *more: Column) -> DataFrame:
        figures = [value.alias(f"__of_{name}") for name, value in {**sums, **highest}.items()]
        return rows.select(key, F.unix_micros(ts_col).alias("__at"), *figures, *more).unionByName(known, allowMissingColumns=True)

    found = with_earlier(placed(events, F.struct(*kept).alias("__event")), [key], "__at", sums={name: F.col(f"__of_{name}") for name in sums},
                         highest={"__valid": F.col("__version"), **{name: F.col(f"__of_{name}") for name in highest}},
                         summarized=None if summarized is None else placed(summarized))
    return found.where(F.col("__event").isNotNull()).select(
        "__event.*", *sums, *highest, *[F.col("__valid")[f"__{i}"].alias(c) for i, c in enumerate(columns)])

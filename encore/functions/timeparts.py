"""UTC calendar parts of a timestamp, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(col: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / MICROS_PER_DAY).cast("int"))


def utc_hour(col: str | Column) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    micros = F.unix_micros(_c(col))
    return F.pmod(F.floor(micros / MICROS_PER_HOUR), F.lit(24)).cast("int")


def hour_start(col: str | Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.unix_micros(_c(col))
    return F.timestamp_micros(F.floor(micros / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def week_start(date_col: str | Column) -> Column:
    """Monday of the week containing a date."""
    d = _c(date_col)
    # 1970-01-05 was a Monday; days since it modulo 7 is the offset into the week.
    return F.date_sub(d, F.pmod(F.unix_date(d) - 4, F.lit(7)).cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / MICROS_PER_SECOND


# DuckDB spellings over TIMESTAMPTZ input; ``{x}`` is the input expression.
UTC_TIMESTAMP_SQL = "timezone('UTC', {x})"
UTC_DATE_SQL = "CAST(timezone('UTC', {x}) AS DATE)"
WEEK_START_SQL = "CAST(date_trunc('week', CAST(timezone('UTC', {x}) AS DATE)) AS DATE)"

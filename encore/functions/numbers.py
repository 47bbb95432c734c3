"""Lenient integer parsing that behaves the same with ANSI mode on or off.

Raw exports carry ids and durations as text such as "149.9", " 240 ", "07",
"3:20" or "n/a". A value is accepted when, without surrounding spaces, it is
an optional sign and digits with at most one decimal point; it is then
truncated toward zero and must fit a 32-bit integer. Everything else is NULL.
The integer part is taken from the text itself, so no floating-point rounding
can push "2147483647.99" out of range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# Optional sign, digits, at most one '.', at least one digit somewhere.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _int_from_text(text: Column) -> Column:
    t = F.trim(text)
    sign = F.when(t.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_extract(t, r"^[+-]?0*([0-9]*)", 1)
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    value = F.when(
        t.rlike(DECIMAL_TEXT) & (F.length(digits) <= 10),
        F.concat(sign, digits).try_cast("bigint"),
    )
    return F.when(value.between(INT_MIN, INT_MAX), value.cast("int"))


def lenient_int(col: str | Column, dtype: T.DataType | None = None) -> Column:
    """Parse ``col`` as a 32-bit integer, NULL when it is not one.

    ``dtype`` is the column's type; text is parsed as described in the module
    docstring, integers are range-checked and fractional numbers are
    truncated toward zero (NaN and infinities give NULL).
    """
    c = F.col(col) if isinstance(col, str) else col
    if dtype is None or isinstance(dtype, T.StringType):
        return _int_from_text(c)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return c.cast("int")
    if isinstance(dtype, T.LongType):
        return F.when(c.between(INT_MIN, INT_MAX), c.cast("int"))
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        d = c.cast("double")
        in_range = ~F.isnan(d) & (d > INT_MIN - 1) & (d < INT_MAX + 1)
        truncated = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
        return F.when(in_range, truncated.cast("int"))
    return _int_from_text(c.cast("string"))


def int_text(col: str | Column) -> Column:
    """An integer written as a plain decimal: no sign for positives, no padding."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("bigint").cast("string")


# DuckDB spelling of ``lenient_int`` for text input; ``{x}`` is the input.
LENIENT_INT_SQL = (
    "(CASE WHEN regexp_full_match(trim({x}, ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN "
    "CASE WHEN TRY_CAST((CASE WHEN starts_with(trim({x}, ' '), '-') THEN '-' ELSE '' END) || "
    "coalesce(nullif(regexp_extract(trim({x}, ' '), '^[+-]?0*([0-9]*)', 1), ''), '0') AS HUGEINT) "
    "BETWEEN -2147483648 AND 2147483647 THEN CAST(TRY_CAST((CASE WHEN starts_with(trim({x}, ' '), '-') "
    "THEN '-' ELSE '' END) || coalesce(nullif(regexp_extract(trim({x}, ' '), '^[+-]?0*([0-9]*)', 1), ''), '0') "
    "AS HUGEINT) AS INTEGER) END END)"
)

"""Ordered threshold buckets: the first matching range wins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def bucket(col: str | Column, bounds, above: str) -> Column:
    """Label of the first ``(upper_inclusive, label)`` bound that ``col`` does
    not exceed, else ``above``. NULL input falls through to ``above`` as in an
    ``otherwise`` chain."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for upper, label in bounds:
        out = F.when(c <= upper, F.lit(label)) if out is None else out.when(c <= upper, F.lit(label))
    return out.otherwise(F.lit(above))


def age_segment(col: str | Column) -> Column:
    """Under 18 "Teen", to 40 "Adult", to 60 "Middle adulthood", else "Senior"."""
    age = F.col(col) if isinstance(col, str) else col
    return F.when(age < 18, "Teen").when(age <= 40, "Adult").when(age <= 60, "Middle adulthood").otherwise("Senior")


def length_category(col: str | Column) -> Column:
    """Under 150 seconds "Short", to 240 "Standard", else "Long"."""
    seconds = F.col(col) if isinstance(col, str) else col
    return F.when(seconds < 150, "Short").when(seconds <= 240, "Standard").otherwise("Long")


# DuckDB spellings; ``{x}`` is the input expression.
AGE_SEGMENT_SQL = ("(CASE WHEN {x} < 18 THEN 'Teen' WHEN {x} <= 40 THEN 'Adult' "
                   "WHEN {x} <= 60 THEN 'Middle adulthood' ELSE 'Senior' END)")
LENGTH_CATEGORY_SQL = "(CASE WHEN {x} < 150 THEN 'Short' WHEN {x} <= 240 THEN 'Standard' ELSE 'Long' END)"

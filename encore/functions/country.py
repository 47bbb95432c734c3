"""Country normalization.

Artist countries map to a few canonical names through a trimmed,
case-insensitive alias list; every other value, NULL and blank included,
becomes "Other". User countries are only trimmed and upper-cased.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical country names and the lower-cased spellings that map to each.
COUNTRY_ALIASES = {
    "India": ("india",),
    "United States": ("united states", "usa", "us"),
    "United Kingdom": ("united kingdom", "uk"),
}
OTHER_COUNTRY = "Other"
UNKNOWN_USER_COUNTRY = "UNKNOWN"


def canonical_country(col: str | Column, aliases: dict | None = None,
                      default: str = OTHER_COUNTRY) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    key = F.lower(F.trim(c))
    out = None
    for canonical, spellings in (aliases or COUNTRY_ALIASES).items():
        cond = key.isin(*spellings)
        out = F.when(cond, F.lit(canonical)) if out is None else out.when(cond, F.lit(canonical))
    return out.otherwise(F.lit(default))


def user_country(col: str | Column) -> Column:
    """Trimmed and upper-cased; NULL becomes "UNKNOWN", blank stays ""."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.upper(F.trim(c)), F.lit(UNKNOWN_USER_COUNTRY))


# DuckDB spellings; ``{x}`` is the input expression.
CANONICAL_COUNTRY_SQL = (
    "(CASE WHEN lower(trim({x}, ' ')) IN ('india') THEN 'India' "
    "WHEN lower(trim({x}, ' ')) IN ('united states', 'usa', 'us') THEN 'United States' "
    "WHEN lower(trim({x}, ' ')) IN ('united kingdom', 'uk') THEN 'United Kingdom' ELSE 'Other' END)"
)
USER_COUNTRY_SQL = "coalesce(upper(trim({x}, ' ')), 'UNKNOWN')"

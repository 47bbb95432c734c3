"""Text cleaning expressions for names, titles, genres and actions.

Title-casing follows Spark's ``initcap``: the first character and every
character after a space are upper-cased and all others lower-cased, so
"jean-luc" becomes "Jean-luc" and "j.p. marsh" becomes "J.p. Marsh".
Characters outside an allowed set are deleted after casing, which can leave
leading spaces or a lower-case start ("(live) mix" -> "live Mix").
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters an artist name keeps: ASCII letters, whitespace and '.'.
ARTIST_NAME_KEEP = r"[^a-zA-Z\s.]"
# Characters a song title keeps: ASCII letters, digits and space.
SONG_TITLE_KEEP = r"[^a-zA-Z0-9 ]"

# Listening actions a client may send, after trimming and lower-casing.
ACTIONS = ("play", "pause", "skip", "like")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def title_case(col: str | Column) -> Column:
    return F.initcap(_c(col))


def clean_artist_name(col: str | Column, drop: str = ARTIST_NAME_KEEP) -> Column:
    """Trim, title-case, then delete every character matched by ``drop``."""
    return F.regexp_replace(F.initcap(F.trim(_c(col))), drop, "")


def clean_song_title(col: str | Column, drop: str = SONG_TITLE_KEEP) -> Column:
    """Trim, title-case, then delete every character matched by ``drop``."""
    return F.regexp_replace(F.initcap(F.trim(_c(col))), drop, "")


def clean_genre(col: str | Column) -> Column:
    """Trim and title-case; punctuation and NULL stay."""
    return F.initcap(F.trim(_c(col)))


def name_piece(col: str | Column, index: int) -> Column:
    """The ``index``-th (1-based) piece of a name split at every single space,
    title-cased. Empty pieces count; a missing piece is ""; NULL stays NULL."""
    return F.initcap(F.split_part(_c(col), F.lit(" "), F.lit(index)))


def normalized_action(col: str | Column) -> Column:
    """Lower-cased action without surrounding spaces."""
    return F.lower(F.trim(_c(col)))


def is_known_action(col: str | Column) -> Column:
    return normalized_action(col).isin(*ACTIONS)


# DuckDB spellings of the expressions above, for SQL that states results
# independently of Spark. ``{x}`` is the input expression.
TITLE_CASE_SQL = "array_to_string(list_transform(string_split(lower({x}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"
CLEAN_ARTIST_NAME_SQL = ("regexp_replace(" + TITLE_CASE_SQL.replace("{x}", "trim({x}, ' ')")
                         + ", '[^a-zA-Z\\s.]', '', 'g')")
CLEAN_SONG_TITLE_SQL = ("regexp_replace(" + TITLE_CASE_SQL.replace("{x}", "trim({x}, ' ')")
                        + ", '[^a-zA-Z0-9 ]', '', 'g')")
CLEAN_GENRE_SQL = TITLE_CASE_SQL.replace("{x}", "trim({x}, ' ')")
NORMALIZED_ACTION_SQL = "lower(trim({x}, ' '))"

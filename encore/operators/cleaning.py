"""Cleaning steps and the three entity pipelines (users, artists, songs).

Each step adds or replaces columns, or filters rows, and passes every other
column through. The pipelines apply them in a fixed order: titles are
cleaned before their length is tested, and rows are filtered before
deduplication so an invalid row never displaces a valid one with its key.
Only the artist and song pipelines shuffle (once, to deduplicate).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import buckets, country, numbers, text
from encore.operators.dedup import keep_first


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def numeric_view(df: DataFrame, name: str):
    """``name`` as a number for comparisons: text goes through the lenient
    integer parse, numbers are used as they are."""
    dt = _dtype(df, name)
    if isinstance(dt, T.StringType):
        return numbers.lenient_int(name, dt)
    return F.col(name)


# ---- projections ---------------------------------------------------------

def split_name(df: DataFrame, name_col: str = "name") -> DataFrame:
    """first_name and last_name from the first two space-separated pieces."""
    return df.withColumns({
        "first_name": text.name_piece(name_col, 1),
        "last_name": text.name_piece(name_col, 2),
    })


def default_last_name(df: DataFrame, col: str = "last_name") -> DataFrame:
    """A missing last name becomes ""."""
    return fill_nulls(df, {col: ""})


def title_case(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Title-case columns the way ``initcap`` does."""
    return df.withColumns({c: text.title_case(c) for c in cols})


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a per-column default."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def normalize_user_country(df: DataFrame, col: str = "country") -> DataFrame:
    return df.withColumn(col, country.user_country(col))


def segment_age(df: DataFrame, age_col: str = "age", out: str = "user_segment") -> DataFrame:
    return df.withColumn(out, buckets.age_segment(numeric_view(df, age_col)))


def clean_artist_names(df: DataFrame, col: str = "artist_name") -> DataFrame:
    return df.withColumn(col, text.clean_artist_name(col))


def canonicalize_country(df: DataFrame, col: str = "country") -> DataFrame:
    return df.withColumn(col, country.canonical_country(col))


def clean_song_titles(df: DataFrame, col: str = "song_title") -> DataFrame:
    return df.withColumn(col, text.clean_song_title(col))


def clean_genres(df: DataFrame, col: str = "genre") -> DataFrame:
    return df.withColumn(col, text.clean_genre(col))


def cast_ints(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast columns to int leniently: junk, fractions' excess and overflow
    handled as in ``encore.functions.numbers``."""
    return df.withColumns({c: numbers.lenient_int(c, _dtype(df, c)) for c in cols})


def categorize_length(df: DataFrame, col: str = "duration_sec", out: str = "length_category") -> DataFrame:
    return df.withColumn(out, buckets.length_category(col))


# ---- filters -------------------------------------------------------------

def filter_age_range(df: DataFrame, col: str = "age", lo: int = 13, hi: int = 85) -> DataFrame:
    """Ages within [lo, hi]; NULL and unparseable ages are dropped."""
    return df.where(numeric_view(df, col).between(lo, hi))


def filter_valid_id(df: DataFrame, col: str = "artist_id") -> DataFrame:
    """Rows whose id parses as a positive 32-bit integer; the column keeps
    its original value (so "7" and "07" stay different keys)."""
    v = numbers.lenient_int(col, _dtype(df, col))
    return df.where(v > 0)


def filter_above(df: DataFrame, col: str, above: int) -> DataFrame:
    return df.where(F.col(col) > above)


def filter_min_duration(df: DataFrame, col: str = "duration_sec", above: int = 60) -> DataFrame:
    """Songs strictly longer than ``above`` seconds (after the cast)."""
    return filter_above(df, col, above)


def filter_title_length(df: DataFrame, col: str = "song_title", above: int = 1) -> DataFrame:
    """Songs whose cleaned title is longer than ``above`` characters."""
    return df.where(F.length(col) > above)


def filter_artist_ref(df: DataFrame, col: str = "artist_id") -> DataFrame:
    """Songs with a positive artist id; the artist is not looked up."""
    return filter_above(df, col, 0)


# ---- pipelines -----------------------------------------------------------

def clean_users(df: DataFrame) -> DataFrame:
    """Users: names split and title-cased, country normalized, ages 13-85,
    an age segment added. Users are not deduplicated."""
    out = default_last_name(split_name(df))
    out = normalize_user_country(out)
    out = filter_age_range(out)
    return segment_age(out)


ARTIST_ORDER = ("artist_name", "country")


def clean_artist_rows(df: DataFrame) -> DataFrame:
    """Row-level artist cleaning: names cleaned, countries canonical, rows
    without a valid id dropped. No deduplication."""
    out = clean_artist_names(df)
    out = canonicalize_country(out)
    return filter_valid_id(out)


def clean_artists(df: DataFrame, order_by=None) -> DataFrame:
    """Artists: names cleaned, countries canonical, valid ids, one row per id.

    The survivor per id is the smallest by cleaned name, then country, then
    the remaining columns, NULLs last."""
    return keep_first(clean_artist_rows(df), ["artist_id"], order_by=list(order_by or ARTIST_ORDER))


SONG_INT_COLUMNS = ("song_id", "artist_id", "duration_sec")
SONG_ORDER = ("song_title", "artist_id", "genre", "duration_sec")


def clean_song_rows(df: DataFrame) -> DataFrame:
    """Row-level song cleaning: titles and genres cleaned, ids and duration
    cast to int, songs of 60 seconds or less, with a title shorter than 2
    characters or without a positive artist id dropped, length category
    added. No deduplication."""
    out = clean_song_titles(df)
    out = clean_genres(out)
    out = cast_ints(out, SONG_INT_COLUMNS)
    out = filter_artist_ref(filter_title_length(filter_min_duration(out)))
    return categorize_length(out)


def clean_songs(df: DataFrame, order_by=None) -> DataFrame:
    """Songs: ``clean_song_rows`` then one row per song_id (all NULL ids are
    one key), the smallest by title, artist, genre, duration and then the
    remaining columns, NULLs last."""
    return keep_first(clean_song_rows(df), ["song_id"], order_by=list(order_by or SONG_ORDER))

"""Cleaned catalogue tables, dimensions and catalogue reports.

These read the raw exports and apply the same cleaning as the ingest jobs,
without their writes, so that downstream reports and joins stay lazy and
Catalyst can prune and push down through them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import canonical_country, clean_artist_name, numbers
from encore.functions.buckets import AGE_SEGMENT_SQL, LENGTH_CATEGORY_SQL
from encore.functions.country import CANONICAL_COUNTRY_SQL, USER_COUNTRY_SQL
from encore.functions.numbers import LENIENT_INT_SQL
from encore.functions.text import CLEAN_ARTIST_NAME_SQL, CLEAN_GENRE_SQL, CLEAN_SONG_TITLE_SQL, TITLE_CASE_SQL
from encore.operators import cleaning, quality
from encore.operators.dedup import keep_latest
from encore.sources import tables


# ---- cleaned entities -----------------------------------------------------

def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_users(tables.load(spark, data_dir, tables.USER_PROFILES))


def clean_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_artists(tables.load(spark, data_dir, tables.ARTIST_FEED))


def clean_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_songs(tables.load(spark, data_dir, tables.SONG_FEED))


# ---- dimensions ------------------------------------------------------------

USER_DIM_COLUMNS = ("user_id", "first_name", "last_name", "age", "country", "user_segment",
                    "subscription", "signup_ts", "updated_ts")


def build_user_dim(users: DataFrame) -> DataFrame:
    """Current profile per user from cleaned users: the latest version."""
    latest = keep_latest(users, ["user_id"], "updated_ts")
    return latest.withColumn("subscription", F.lower(F.trim("subscription"))).select(*USER_DIM_COLUMNS)


def song_artist_key(col: str = "artist_id"):
    """A song's artist id written as a plain decimal, to match artist id text."""
    return numbers.int_text(col)


def build_song_dim(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Cleaned songs with a song_id, plus their artist's name and country."""
    a = artists.select(
        F.col("artist_id").alias("a_key"),
        F.col("artist_name"),
        F.col("country").alias("artist_country"),
    )
    s = songs.where(F.col("song_id").isNotNull())
    joined = s.join(a, song_artist_key("artist_id") == F.col("a_key"), "left")
    return joined.select("song_id", "song_title", "genre", "duration_sec", "length_category",
                         "artist_id", "artist_name", "artist_country")


def build_user_dim_history(users: DataFrame) -> DataFrame:
    """Every distinct profile version with its validity interval. A
    version's end is the next version's start: versions are numbered per user
    and joined to their successor, so no task holds all of a user's history."""
    from encore.operators.sequences import number_events

    versions = users.dropDuplicates(["user_id", "updated_ts"]).select(
        "user_id", "updated_ts", "country", "user_segment", F.lower(F.trim("subscription")).alias("subscription"))
    numbered = number_events(versions, ts_col="updated_ts", tiebreak="updated_ts", out="__v")
    successor = numbered.select(F.col("user_id").alias("__uid"), (F.col("__v") - 1).alias("__prev_v"),
                                F.col("updated_ts").alias("valid_to"))
    joined = numbered.join(successor, (numbered["user_id"] == successor["__uid"])
                           & (numbered["__v"] == successor["__prev_v"]), "left")
    return joined.select(
        "user_id", F.col("updated_ts").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"), "country", "user_segment", "subscription")


def user_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dimension: the current cleaned profile of every user."""
    return build_user_dim(clean_users(spark, data_dir))


def song_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song dimension: cleaned songs with their artist's name and country."""
    return build_song_dim(clean_songs(spark, data_dir), clean_artists(spark, data_dir))


def user_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly changing user dimension with validity intervals."""
    return build_user_dim_history(clean_users(spark, data_dir))


# ---- catalogue reports ----------------------------------------------------

def songs_by_genre_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid songs per cleaned genre and length category."""
    return clean_songs(spark, data_dir).groupBy("genre", "length_category").agg(F.count(F.lit(1)).alias("songs"))


def artists_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid artists per canonical home country."""
    return clean_artists(spark, data_dir).groupBy("country").agg(F.count(F.lit(1)).alias("artists"))


def users_by_segment_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current users per age segment and country."""
    return user_dim(spark, data_dir).groupBy("user_segment", "country").agg(F.count(F.lit(1)).alias("users"))


def orphan_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned songs whose artist is not among the cleaned artists."""
    songs = clean_songs(spark, data_dir)
    artists = clean_artists(spark, data_dir).select(F.col("artist_id").alias("a_key"))
    missing = songs.join(artists, song_artist_key("artist_id") == F.col("a_key"), "left_anti")
    return missing.select("song_id", "artist_id", "song_title")


def songs_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue size per cleaned artist, zero for artists without songs."""
    counts = (clean_songs(spark, data_dir)
              .groupBy(song_artist_key("artist_id").alias("a_key"))
              .agg(F.count(F.lit(1)).alias("songs")))
    artists = clean_artists(spark, data_dir)
    joined = artists.join(counts, artists["artist_id"] == counts["a_key"], "left")
    return joined.select("artist_id", "artist_name", F.coalesce("songs", F.lit(0)).cast("bigint").alias("songs"))


def country_alias_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw country spelling in user and artist data, its canonical
    country and how many rows of each table use it."""
    users = (tables.load(spark, data_dir, tables.USER_PROFILES)
             .groupBy(F.col("country").alias("raw_country"))
             .agg(F.count(F.lit(1)).alias("user_rows"), F.lit(0).cast("bigint").alias("artist_rows")))
    artists = (tables.load(spark, data_dir, tables.ARTIST_FEED)
               .groupBy(F.col("country").alias("raw_country"))
               .agg(F.lit(0).cast("bigint").alias("user_rows"), F.count(F.lit(1)).alias("artist_rows")))
    both = users.unionByName(artists).groupBy("raw_country").agg(
        F.sum("user_rows").cast("bigint").alias("user_rows"),
        F.sum("artist_rows").cast("bigint").alias("artist_rows"),
    )
    return both.select("raw_country", canonical_country("raw_country").alias("canonical"), "user_rows", "artist_rows")


def artist_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid artist ids whose raw rows clean to more than one distinct name."""
    raw = cleaning.filter_valid_id(tables.load(spark, data_dir, tables.ARTIST_FEED))
    names = (raw.select("artist_id", clean_artist_name("artist_name").alias("name"))
             .where(F.col("name").isNotNull())
             .distinct())
    grouped = names.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.array_sort(F.collect_list("name")).alias("names"),
    )
    return grouped.where(F.col("name_count") >= 2)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the three cleaned outputs: missing values per column, row
    count, duplicate rows and emptiness."""
    parts = [
        quality.quality_report(clean_users(spark, data_dir), "users", nan_text=False),
        quality.quality_report(clean_artists(spark, data_dir), "artists", nan_text=True),
        quality.quality_report(clean_songs(spark, data_dir), "songs", nan_text=True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


RAW_TABLES = (tables.USER_PROFILES, tables.ARTIST_FEED, tables.SONG_FEED, tables.LISTEN_EVENTS, tables.ACTIVITY_LOG)


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column, row count and exact duplicate rows of each raw table."""
    out = None
    for name in RAW_TABLES:
        p = quality.profile(tables.load(spark, data_dir, name), nan_float=False).select(
            F.lit(name).alias("table_name"), "column_name", F.col("missing").alias("nulls"),
            "row_count", "duplicate_rows",
        )
        out = p if out is None else out.unionByName(p)
    return out


# ---- SQL statements of the results above (DuckDB, over the landed tables) ----

def _x(template: str, expr: str) -> str:
    return template.replace("{x}", expr)


CLEAN_USERS_SQL = f"""
SELECT user_id, name, age, {_x(USER_COUNTRY_SQL, 'country')} AS country, subscription, signup_ts, updated_ts,
       {_x(TITLE_CASE_SQL, "split_part(name, ' ', 1)")} AS first_name,
       coalesce({_x(TITLE_CASE_SQL, "split_part(name, ' ', 2)")}, '') AS last_name,
       {_x(AGE_SEGMENT_SQL, 'age')} AS user_segment
FROM user_profiles
WHERE age BETWEEN 13 AND 85
"""

def artist_rows_sql(source: str, extra: tuple = ()) -> str:
    """Row-level artist cleaning of ``source`` (raw artist columns); the
    ``extra`` columns pass through."""
    passthrough = "".join(f", {c}" for c in extra)
    return f"""
  SELECT artist_id, {_x(CLEAN_ARTIST_NAME_SQL, 'artist_name')} AS artist_name,
         {_x(CANONICAL_COUNTRY_SQL, 'country')} AS country, updated_ts{passthrough}
  FROM {source}
  WHERE {_x(LENIENT_INT_SQL, 'artist_id')} > 0"""


CLEAN_ARTISTS_SQL = f"""
WITH cleaned AS ({artist_rows_sql('artist_feed')}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY artist_name ASC NULLS LAST,
                               country ASC NULLS LAST, updated_ts ASC NULLS LAST) AS rn
  FROM cleaned
)
SELECT artist_id, artist_name, country, updated_ts FROM ranked WHERE rn = 1
"""

def song_rows_sql(source: str, extra: tuple = ()) -> str:
    """Row-level song cleaning of ``source`` (raw song columns as text):
    cast, cleaned, filtered and categorized, not deduplicated. The ``extra``
    columns pass through."""
    passthrough = "".join(f", {c}" for c in extra)
    return f"""
  SELECT * , {_x(LENGTH_CATEGORY_SQL, 'duration_sec')} AS length_category FROM (
    SELECT {_x(LENIENT_INT_SQL, 'song_id')} AS song_id, {_x(CLEAN_SONG_TITLE_SQL, 'song_title')} AS song_title,
           {_x(LENIENT_INT_SQL, 'artist_id')} AS artist_id, {_x(CLEAN_GENRE_SQL, 'genre')} AS genre,
           {_x(LENIENT_INT_SQL, 'duration_sec')} AS duration_sec, updated_ts{passthrough}
    FROM {source})
  WHERE duration_sec > 60 AND length(song_title) > 1 AND artist_id > 0"""


CLEAN_SONGS_SQL = f"""
WITH kept AS ({song_rows_sql('song_feed')}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY song_title ASC NULLS LAST, artist_id ASC NULLS LAST,
                               genre ASC NULLS LAST, duration_sec ASC NULLS LAST, updated_ts ASC NULLS LAST) AS rn
  FROM kept
)
SELECT song_id, song_title, artist_id, genre, duration_sec, updated_ts, length_category
FROM ranked WHERE rn = 1
"""

USER_DIM_SQL = f"""
WITH users AS ({CLEAN_USERS_SQL}), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_ts DESC) AS rn FROM users
)
SELECT user_id, first_name, last_name, age, country, user_segment, lower(trim(subscription, ' ')) AS subscription,
       signup_ts, updated_ts
FROM ranked WHERE rn = 1
"""

SONG_DIM_SQL = f"""
WITH songs AS ({CLEAN_SONGS_SQL}), artists AS ({CLEAN_ARTISTS_SQL})
SELECT s.song_id, s.song_title, s.genre, s.duration_sec, s.length_category, s.artist_id, a.artist_name,
       a.country AS artist_country
FROM songs s LEFT JOIN artists a ON a.artist_id = CAST(s.artist_id AS VARCHAR)
WHERE s.song_id IS NOT NULL
"""

USER_DIM_HISTORY_SQL = f"""
WITH users AS ({CLEAN_USERS_SQL}), versions AS (
  SELECT DISTINCT ON (user_id, updated_ts) * FROM users
)
SELECT user_id, updated_ts AS valid_from,
       lead(updated_ts) OVER (PARTITION BY user_id ORDER BY updated_ts) AS valid_to,
       lead(updated_ts) OVER (PARTITION BY user_id ORDER BY updated_ts) IS NULL AS is_current,
       country, user_segment, lower(trim(subscription, ' ')) AS subscription
FROM versions
"""

SONGS_BY_GENRE_LENGTH_SQL = f"""
WITH songs AS ({CLEAN_SONGS_SQL})
SELECT genre, length_category, count(*) AS songs FROM songs GROUP BY ALL
"""

ARTISTS_BY_COUNTRY_SQL = f"""
WITH artists AS ({CLEAN_ARTISTS_SQL})
SELECT country, count(*) AS artists FROM artists GROUP BY ALL
"""

USERS_BY_SEGMENT_COUNTRY_SQL = f"""
WITH users AS ({USER_DIM_SQL})
SELECT user_segment, country, count(*) AS users FROM users GROUP BY ALL
"""

ORPHAN_SONGS_SQL = f"""
WITH songs AS ({CLEAN_SONGS_SQL}), artists AS ({CLEAN_ARTISTS_SQL})
SELECT song_id, artist_id, song_title FROM songs s
WHERE NOT EXISTS (SELECT 1 FROM artists a WHERE a.artist_id = CAST(s.artist_id AS VARCHAR))
"""

SONGS_PER_ARTIST_SQL = f"""
WITH songs AS ({CLEAN_SONGS_SQL}), artists AS ({CLEAN_ARTISTS_SQL})
SELECT a.artist_id, a.artist_name,
       (SELECT count(*) FROM songs s WHERE CAST(s.artist_id AS VARCHAR) = a.artist_id) AS songs
FROM artists a
"""

COUNTRY_ALIAS_AUDIT_SQL = f"""
WITH spellings AS (
  SELECT country AS raw_country, 1 AS u, 0 AS a FROM user_profiles
  UNION ALL
  SELECT country, 0, 1 FROM artist_feed
)
SELECT raw_country, {_x(CANONICAL_COUNTRY_SQL, 'raw_country')} AS canonical,
       CAST(sum(u) AS BIGINT) AS user_rows, CAST(sum(a) AS BIGINT) AS artist_rows
FROM spellings GROUP BY raw_country
"""

ARTIST_NAME_CONFLICTS_SQL = f"""
WITH names AS (
  SELECT DISTINCT artist_id, {_x(CLEAN_ARTIST_NAME_SQL, 'artist_name')} AS name
  FROM artist_feed WHERE {_x(LENIENT_INT_SQL, 'artist_id')} > 0
)
SELECT artist_id, count(*) AS name_count, list_sort(list(name)) AS names
FROM names WHERE name IS NOT NULL GROUP BY artist_id HAVING count(*) >= 2
"""

INGEST_USERS_SQL = CLEAN_USERS_SQL
INGEST_ARTISTS_SQL = CLEAN_ARTISTS_SQL
INGEST_SONGS_SQL = CLEAN_SONGS_SQL


def _profile_sql(dataset_label: str, label_col: str, source: str, columns: list, missing: dict,
                 missing_name: str, extras: bool) -> str:
    parts = []
    for c in columns:
        cond = missing.get(c, f'"{c}" IS NULL')
        select = (f"SELECT '{dataset_label}' AS {label_col}, '{c}' AS column_name, "
                  f"(SELECT count(*) FROM src WHERE {cond}) AS {missing_name}")
        parts.append(select)
    body = " UNION ALL ".join(parts)
    tail = ", (SELECT count(*) = 0 FROM src) AS is_empty" if extras else ""
    return (f"(WITH src AS ({source}), per_column AS ({body}) "
            f"SELECT per_column.*, (SELECT count(*) FROM src) AS row_count, "
            f"(SELECT count(*) FROM src) - (SELECT count(*) FROM (SELECT DISTINCT * FROM src)) AS duplicate_rows"
            f"{tail} FROM per_column)")


_NAN_TEXT = "regexp_full_match({c}, '(?i)\\s*nan\\s*')"

USER_OUTPUT_COLUMNS = ["user_id", "name", "age", "country", "subscription", "signup_ts", "updated_ts",
                       "first_name", "last_name", "user_segment"]
ARTIST_OUTPUT_COLUMNS = ["artist_id", "artist_name", "country", "updated_ts"]
SONG_OUTPUT_COLUMNS = ["song_id", "song_title", "artist_id", "genre", "duration_sec", "updated_ts", "length_category"]
_TEXT_COLUMNS = {"name", "country", "subscription", "first_name", "last_name", "user_segment", "artist_id",
                 "artist_name", "song_title", "genre", "length_category"}


def _text_nan(columns: list, text: set) -> dict:
    return {c: f'"{c}" IS NULL OR ' + _NAN_TEXT.replace("{c}", f'"{c}"') for c in columns if c in text}


QUALITY_REPORT_SQL = " UNION ALL ".join([
    _profile_sql("users", "dataset", CLEAN_USERS_SQL, USER_OUTPUT_COLUMNS, {}, "missing", True),
    _profile_sql("artists", "dataset", CLEAN_ARTISTS_SQL, ARTIST_OUTPUT_COLUMNS,
                 _text_nan(ARTIST_OUTPUT_COLUMNS, _TEXT_COLUMNS), "missing", True),
    _profile_sql("songs", "dataset", CLEAN_SONGS_SQL, SONG_OUTPUT_COLUMNS,
                 _text_nan(SONG_OUTPUT_COLUMNS, _TEXT_COLUMNS - {"artist_id"}), "missing", True),
])

RAW_TABLE_COLUMNS = {
    "user_profiles": ["user_id", "name", "age", "country", "subscription", "signup_ts", "updated_ts"],
    "artist_feed": ["artist_id", "artist_name", "country", "updated_ts"],
    "song_feed": ["song_id", "song_title", "artist_id", "genre", "duration_sec", "updated_ts"],
    "listen_events": ["event_id", "event_ts", "user_id", "song_id", "action", "device", "ms_played", "received_ts"],
    "activity_log": ["topic", "kafka_partition", "kafka_offset", "broker_ts", "msg_key", "payload"],
}

RAW_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(t, "table_name", f"SELECT * FROM {t}", cols, {}, "nulls", False)
    for t, cols in RAW_TABLE_COLUMNS.items())

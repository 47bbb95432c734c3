"""Edge rows for the entity pipelines and quality checks, with ANSI mode on
and off. Rows are small inventions of this test covering each threshold and
each casing, stripping, casting and deduplication rule."""

import math

import pytest

from encore.operators import cleaning

USERS = [
    (("mira OKAFOR", 13, " india "), ("Mira", "Okafor", "INDIA", "Teen")),
    (("solo", 17, "usa"), ("Solo", "", "USA", "Teen")),
    (("ana de souza", 18, None), ("Ana", "De", "UNKNOWN", "Adult")),
    ((" lee park", 40, "  "), ("", "Lee", "", "Adult")),
    (("kim  tan", 41, "uk"), ("Kim", "", "UK", "Middle adulthood")),
    (("jean-luc o'neil", 60, "France"), ("Jean-luc", "O'neil", "FRANCE", "Middle adulthood")),
    ((None, 61, "us"), (None, "", "US", "Senior")),
    (("too young", 12, "us"), None),
    (("too old", 86, "us"), None),
    (("no age", None, "us"), None),
    (("sam roe", 85, "us"), ("Sam", "Roe", "US", "Senior")),
    (("sam roe", 85, "us"), ("Sam", "Roe", "US", "Senior")),
]

ARTISTS = [
    (("1", "  the NIGHT owls ", " INDIA "), ("1", "The Night Owls", "India")),
    (("2", "j.p. marsh", "usa"), ("2", "J.p. Marsh", "United States")),
    (("3", "40 winks", "US"), ("3", " Winks", "United States")),
    (("4", "Zoé", "uk"), ("4", "Zo", "United Kingdom")),
    (("5", "UP/DOWN", "U.K."), ("5", "Updown", "Other")),
    (("6", "808", None), ("6", "", "Other")),
    (("7", None, "united kingdom"), ("7", None, "United Kingdom")),
    (("07", "padded id", "united states"), ("07", "Padded Id", "United States")),
    (("8", "beta", "india"), None),
    (("8", "alpha", "France"), ("8", "Alpha", "Other")),
    (("0", "zero", "india"), None),
    (("-3", "negative", "india"), None),
    (("n/a", "junk", "india"), None),
    ((None, "missing", "india"), None),
]

SONGS = [
    (("1", "  slow RIVER ", "1", " hip hop ", "61"), (1, "Slow River", 1, "Hip Hop", 61, "Short")),
    (("2", "(live) mix", "1", "r&b", "149.9"), (2, "live Mix", 1, "R&b", 149, "Short")),
    (("3", "up - down", "2", None, "150"), (3, "Up  Down", 2, None, 150, "Standard")),
    (("4", "don't 2", "999", "POP", "240"), (4, "Dont 2", 999, "Pop", 240, "Standard")),
    (("5", "! ! !", "2", "pop", "241"), (5, "  ", 2, "Pop", 241, "Long")),
    (("6", "too short", "2", "pop", "60"), None),
    (("6", "valid twin", "2", "pop", "200"), (6, "Valid Twin", 2, "Pop", 200, "Standard")),
    (("7", "truncated", "2", "pop", "60.9"), None),
    (("8", "bad length", "2", "pop", "3:20"), None),
    (("9", "x!", "2", "pop", "200"), None),
    (("10", None, "2", "pop", "200"), None),
    (("11", "夜の歌", "2", "pop", "200"), None),
    (("12", "no artist", "0", "pop", "200"), None),
    (("13", "bad artist", "n/a", "pop", "200"), None),
    (("-1", "nan", "2", "pop", "200"), (-1, "Nan", 2, "Pop", 200, "Standard")),
    (("x", "first orphan", "2", "pop", "200"), (None, "First Orphan", 2, "Pop", 200, "Standard")),
    ((None, "second orphan", "2", "pop", "200"), None),
]


@pytest.fixture(params=["true", "false"], ids=["ansi", "no-ansi"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _expected(cases):
    return sorted((c[1] for c in cases if c[1] is not None), key=repr)


def test_clean_users(spark, ansi):
    df = spark.createDataFrame([c[0] for c in USERS], "name string, age int, country string")
    out = cleaning.clean_users(df).select("first_name", "last_name", "country", "user_segment")
    assert sorted((tuple(r) for r in out.collect()), key=repr) == _expected(USERS)


def test_clean_users_keeps_name_and_age(spark, ansi):
    df = spark.createDataFrame([c[0] for c in USERS], "name string, age int, country string")
    out = cleaning.clean_users(df)
    assert sorted((r["name"], r["age"]) for r in out.collect() if r["name"]) == sorted(
        (c[0][0], c[0][1]) for c in USERS if c[1] is not None and c[0][0])


def test_clean_users_text_age(spark, ansi):
    df = spark.createDataFrame([("a b", "40", "x"), ("c d", "12.9", "x"), ("e f", "n/a", "x")],
                               "name string, age string, country string")
    out = cleaning.clean_users(df).select("age", "user_segment").collect()
    assert [tuple(r) for r in out] == [("40", "Adult")]


def test_clean_artists(spark, ansi):
    df = spark.createDataFrame([c[0] for c in ARTISTS], "artist_id string, artist_name string, country string")
    out = cleaning.clean_artists(df)
    assert sorted((tuple(r) for r in out.collect()), key=repr) == _expected(ARTISTS)


def test_clean_artists_numeric_ids(spark, ansi):
    df = spark.createDataFrame([(7, "a", "uk"), (0, "b", "uk"), (None, "c", "uk"), (-2, "d", "uk")],
                               "artist_id int, artist_name string, country string")
    assert [r["artist_id"] for r in cleaning.clean_artists(df).collect()] == [7]


def test_clean_songs(spark, ansi):
    df = spark.createDataFrame([c[0] for c in SONGS],
                               "song_id string, song_title string, artist_id string, genre string, duration_sec string")
    out = cleaning.clean_songs(df)
    assert sorted((tuple(r) for r in out.collect()), key=repr) == _expected(SONGS)


def test_clean_songs_extra_columns_pass_through(spark, ansi):
    df = spark.createDataFrame([("1", "a song", "2", "pop", "100", "keep me")],
                               "song_id string, song_title string, artist_id string, genre string, "
                               "duration_sec string, note string")
    assert cleaning.clean_songs(df).collect()[0]["note"] == "keep me"


@pytest.mark.parametrize("text,value", [
    ("12", 12), (" 240 ", 240), ("149.9", 149), ("-0.5", 0), (".5", 0), ("+7", 7), ("007", 7),
    ("2147483647.99", 2147483647), ("2147483648", None), ("-2147483648", -2147483648), ("1e2", None),
    ("3:20", None), ("", None), (".", None), ("n/a", None), (None, None), ("99999999999999999999", None),
])
def test_lenient_int(spark, ansi, text, value):
    from encore.functions import lenient_int

    df = spark.createDataFrame([(text,)], "x string")
    assert df.select(lenient_int("x").alias("v")).first()["v"] == value


def test_keys_unique_after_dedup(spark):
    rows = [(str(i % 5), f"name {i}", "india") for i in range(40)]
    df = spark.createDataFrame(rows, "artist_id string, artist_name string, country string").repartition(7)
    out = cleaning.clean_artists(df)
    ids = [r["artist_id"] for r in out.collect()]
    assert len(ids) == len(set(ids))
    again = cleaning.clean_artists(df.repartition(3)).collect()
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again))


QUALITY_ROWS = [(1, "a", 1.0), (1, "a", 1.0), (2, None, math.nan), (2, None, math.nan), (3, "Nan", None),
                (None, "", 0.0)]


def _quality_df(spark):
    return spark.createDataFrame(QUALITY_ROWS, "id int, label string, score double")

"""Catalogue jobs agree with independent DuckDB statements of their
results, on the regular tables and on the odd copy (nulls, repeats)."""

import pytest

from conftest import assert_same, scale_dir
from encore.plans import catalogue

CASES = [
    (catalogue.clean_users, catalogue.CLEAN_USERS_SQL),
    (catalogue.clean_artists, catalogue.CLEAN_ARTISTS_SQL),
    (catalogue.clean_songs, catalogue.CLEAN_SONGS_SQL),
    (catalogue.user_dim, catalogue.USER_DIM_SQL),
    (catalogue.song_dim, catalogue.SONG_DIM_SQL),
    (catalogue.user_dim_history, catalogue.USER_DIM_HISTORY_SQL),
    (catalogue.songs_by_genre_length, catalogue.SONGS_BY_GENRE_LENGTH_SQL),
    (catalogue.artists_by_country, catalogue.ARTISTS_BY_COUNTRY_SQL),
    (catalogue.users_by_segment_country, catalogue.USERS_BY_SEGMENT_COUNTRY_SQL),
    (catalogue.orphan_songs, catalogue.ORPHAN_SONGS_SQL),
    (catalogue.songs_per_artist, catalogue.SONGS_PER_ARTIST_SQL),
    (catalogue.country_alias_audit, catalogue.COUNTRY_ALIAS_AUDIT_SQL),
    (catalogue.artist_name_conflicts, catalogue.ARTIST_NAME_CONFLICTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    data_dir = scale_dir(scale)
    assert_same(job(spark, data_dir), data_dir, sql)

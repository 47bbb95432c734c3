"""Column expressions shared by the operators."""

from encore.functions.buckets import age_segment, length_category
from encore.functions.country import canonical_country, user_country
from encore.functions.numbers import lenient_int
from encore.functions.text import (
    clean_artist_name,
    clean_genre,
    clean_song_title,
    name_piece,
    normalized_action,
)
from encore.functions.timeparts import utc_date, utc_hour, week_start

__all__ = [
    "age_segment",
    "canonical_country",
    "clean_artist_name",
    "clean_genre",
    "clean_song_title",
    "lenient_int",
    "length_category",
    "name_piece",
    "normalized_action",
    "user_country",
    "utc_date",
    "utc_hour",
    "week_start",
]

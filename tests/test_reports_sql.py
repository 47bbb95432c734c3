"""Charts, retention, session and pair reports agree with independent
DuckDB statements of their results."""

import pytest

from conftest import assert_same, scale_dir
from encore.plans import recommend, retention


def test_popular_unheard_with_small_broadcast_slice(spark, monkeypatch):
    # A tiny slice sends most positions through the ordinary join.
    monkeypatch.setattr(recommend, "HOT_POSITIONS", 3)
    data_dir = scale_dir("sf0.01")
    assert_same(recommend.popular_unheard_songs(spark, data_dir), data_dir, recommend.POPULAR_UNHEARD_SONGS_SQL)

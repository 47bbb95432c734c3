"""The store that is merged on reading, held against a dictionary. All rows are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from encore.sources.workspace import folder_names
from encore.streaming.store import MergedStore

SCHEMA = "id bigint, version bigint, name string"


def newest():
    return [-F.col("version")]


def test_the_newest_row_counts_through_merges_and_repeats(spark, tmp_path):
    store, draw, known = MergedStore(str(tmp_path), SCHEMA, "id", newest, parts=4), random.Random(1), {}
    def rows(number, ids, versions):
        found = [(draw.choice(ids), draw.choice(versions), f"name {draw.randrange(99)}") for _ in range(number)]
        for r in found:
            known[r[0]] = min(known.get(r[0], r), r, key=lambda x: (-x[1], x[2]))
        return spark.createDataFrame(found, SCHEMA)
    assert store.current(spark).collect() == []
    store.begin(rows(300, [None, *range(200)], [1]))
    store.begin(spark.createDataFrame([(1, 99, "not taken: there is a start")], SCHEMA))
    for batch, number in enumerate((3, 0, 20, 90, 2)):
        added = rows(number, range(260), [1, 2, 3, batch])
        for _ in range(2):  # as after a failure
            store.add(added, batch)
        assert sorted(map(tuple, store.current(spark).collect()), key=str) == sorted(known.values(), key=str)
    merges = folder_names(spark, f"{tmp_path}/merged/upto=*")
    assert "upto=0" not in merges and len(merges) > 1  # a few updates rewrite nothing


def test_a_batch_writes_only_its_own_rows(spark, tmp_path):
    store = MergedStore(str(tmp_path), SCHEMA, "id", newest)
    store.begin(spark.range(5000).selectExpr("id", "1L version", "'a' name"))
    store.add(spark.createDataFrame([(7, 2, "b")], SCHEMA), 0)
    assert len(folder_names(spark, f"{tmp_path}/deltas/batch_id=0/part=*")) == 1 and folder_names(spark, f"{tmp_path}/merged/upto=0") == []
    assert store.current(spark).where("name = 'b'").count() == 1 and store.current(spark).count() == 5000

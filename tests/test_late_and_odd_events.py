"""Late first copies, payloads that only look like objects, ids that are
already facts on another date, and fractional thresholds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from encore.functions.buckets import age_segment, length_category
from encore.sources.broker import parse_payload
from encore.streaming.listens import dedup_stream


def test_late_first_copy_is_kept(spark, tmp_path):
    schema = "event_id long, received_ts timestamp"
    source, sink = str(tmp_path / "in"), str(tmp_path / "out")
    for ids, hour in (((1, 2), 20), ((2,), 20), ((3, 1), 2)):
        rows = [(i, datetime(2024, 3, 4, hour)) for i in ids]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        query = (dedup_stream(stream).writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state"))
                 .trigger(availableNow=True).start(sink))
        query.awaitTermination()
    assert sorted(r.event_id for r in spark.read.parquet(sink).collect()) == [1, 2, 3]


def test_payload_is_exactly_one_object(spark):
    payloads = ['{"a": 1}', ' {"a": "x"} ', '{"a": 1} junk', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}', '"text"', "[1]", "", '{"a": ', None]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, payload string")
    good = rows.where(parse_payload().isNotNull()).orderBy("i").collect()
    assert [r.i for r in good] == [0, 1]


def test_thresholds_hold_for_fractions(spark):
    row = spark.range(1).select(age_segment(F.lit(17.5)), age_segment(F.lit(18)), length_category(F.lit(149.5)), length_category(F.lit(150))).first()
    assert tuple(row) == ("Teen", "Adult", "Short", "Standard")

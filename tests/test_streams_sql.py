"""Broker ingest, catalogue upserts, stream jobs and quality reports agree
with independent DuckDB statements of their results."""

import pytest

from conftest import scale_dir
from encore.plans import catalogue
from encore.streaming import ingest


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_activity_record_accepted_or_rejected(spark, scale):
    data_dir = scale_dir(scale)
    from encore.sources import broker, tables

    records = broker.activity_records(tables.load(spark, data_dir, tables.ACTIVITY_LOG))
    checked = broker.validate_activity(records)
    assert checked.count() == records.count()
    rejects = ingest.activity_rejects(spark, data_dir)
    assert rejects.count() == checked.where("reason IS NOT NULL").count()

"""Streaming jobs on small landed files: watermark and late data, restarts
from a checkpoint, exactly-once sinks, deduplication, the broker-log ingest
with its quarantine, and catalogue upserts. All events are made up for the
test."""

import json
import os
import tempfile
import time
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from encore.streaming import catalogue as stream_catalogue
from encore.streaming import ingest, listens
from encore.streaming.sources import StreamPaths, listen_stream, run_to_end

UTC = timezone.utc
LISTEN_ARROW = pa.schema([("event_id", pa.int64()), ("event_ts", pa.timestamp("us", tz="UTC")),
                          ("user_id", pa.int64()), ("song_id", pa.int64()), ("action", pa.string()),
                          ("device", pa.string()), ("ms_played", pa.int64()),
                          ("received_ts", pa.timestamp("us", tz="UTC"))])
LOG_ARROW = pa.schema([("topic", pa.string()), ("kafka_partition", pa.int32()), ("kafka_offset", pa.int64()),
                       ("broker_ts", pa.timestamp("us", tz="UTC")), ("msg_key", pa.string()),
                       ("payload", pa.string())])


def _scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def _write_listens(folder, name, rows):
    cols = list(zip(*rows)) if rows else [[] for _ in LISTEN_ARROW]
    table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(LISTEN_ARROW, cols)}, schema=LISTEN_ARROW)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _listen(event_id, ts, action="play", user=1, song=10, received=None):
    return (event_id, ts, user, song, action, "ios", 1000, received or ts)


def _t(month_day_hm):
    d, hm = month_day_hm.split(" ")
    month, day = map(int, d.split("-"))
    hour, minute = map(int, hm.split(":"))
    return datetime(2024, month, day, hour, minute, tzinfo=UTC)


def test_daily_counts_with_watermark_and_late_rows(spark):
    src, out = _scratch(), _scratch()
    paths = StreamPaths.under(out)
    files = [
        (["01-01 10:00", "01-01 23:50"], {}),
        (["01-02 00:20", "01-01 23:55"], {}),
        (["01-02 02:00"], {"2024-01-01": 3}),
        (["01-01 12:00"], {"2024-01-01": 3}),
        (["01-05 00:00"], {"2024-01-01": 3, "2024-01-02": 2}),
    ]
    next_id = 0
    for k, (times, expected) in enumerate(files):
        rows = []
        for t in times:
            next_id += 1
            rows.append(_listen(next_id, _t(t)))
        _write_listens(src, f"batch-{k}", rows)
        counts = listens.windowed_action_counts(listen_stream(spark, src))
        query = (counts.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start(paths.sink))
        run_to_end(query)
        got = {}
        if os.path.exists(paths.sink):
            for r in spark.read.parquet(paths.sink).collect():
                got[r["window_start"].strftime("%Y-%m-%d")] = got.get(r["window_start"].strftime("%Y-%m-%d"), 0) + r["events"]
        assert got == expected, f"after file {k + 1}"


def test_landing_survives_stop_and_restart(spark):
    src, out = _scratch(), _scratch()
    paths = StreamPaths.under(out)
    rows = []
    for k in range(4):
        batch = [_listen(100 * k + i, _t("01-01 10:00") + timedelta(minutes=i)) for i in range(5)]
        batch.append(batch[0])  # a redelivered copy stays: landing does not deduplicate
        rows.extend(batch)
        _write_listens(src, f"part-{k}", batch)
    first = listens.start_landing(spark, src, paths, max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 60
    while time.time() < deadline and not any(p["numInputRows"] > 0 for p in first.recentProgress):
        time.sleep(0.2)
    first.stop()
    run_to_end(listens.start_landing(spark, src, paths, max_files_per_trigger=1))
    run_to_end(listens.start_landing(spark, src, paths, max_files_per_trigger=1))
    landed = sorted(tuple(r) for r in listens.read_landed(spark, paths).select("event_id", "event_ts").collect())
    want = sorted((r[0], r[1].replace(tzinfo=None)) for r in rows)
    assert landed == want


def test_dedup_across_restarts(spark):
    src, out = _scratch(), _scratch()
    paths = StreamPaths.under(out)
    t0 = _t("01-01 10:00")
    a, b, c = _listen(1, t0), _listen(2, t0 + timedelta(minutes=1)), _listen(3, t0 + timedelta(minutes=2))
    _write_listens(src, "one", [a, b, b])
    for _ in range(2):
        q = (listens.dedup_stream(listen_stream(spark, src)).writeStream.format("parquet")
             .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start(paths.sink))
        run_to_end(q)
        _write_listens(src, "two", [b, c])
    ids = sorted(r["event_id"] for r in spark.read.parquet(paths.sink).collect())
    assert ids == [1, 2, 3]


def test_play_reaction_pairs(spark):
    src, out = _scratch(), _scratch()
    paths = StreamPaths.under(out)
    t0 = _t("01-01 10:00")
    _write_listens(src, "one", [
        _listen(1, t0, "play"), _listen(2, t0 + timedelta(minutes=10), "skip"),
        _listen(3, t0 + timedelta(minutes=30), " LIKE "), _listen(4, t0 + timedelta(minutes=31), "like"),
        _listen(5, t0 + timedelta(minutes=5), "like", user=2), _listen(6, t0, "pause"),
    ])
    pairs = listens.play_reaction_pairs(listen_stream(spark, src), listen_stream(spark, src))
    q = (pairs.writeStream.format("parquet").option("checkpointLocation", paths.checkpoint)
         .trigger(availableNow=True).start(paths.sink))
    run_to_end(q)
    got = sorted((r["play_event_id"], r["reaction_event_id"], r["reaction"]) for r in spark.read.parquet(paths.sink).collect())
    assert got == [(1, 2, "skip"), (1, 3, "like")]


def test_pairs_across_batches_need_no_state_in_memory(spark):
    src, out = _scratch(), _scratch()
    t0 = _t("01-01 10:00")
    play, skip = _listen(1, t0), _listen(2, t0 + timedelta(minutes=10), "skip")
    for name, rows in {
        "one": [play, play, _listen(3, t0 + timedelta(hours=1), "play")],
        "two": [skip, play, _listen(4, t0 + timedelta(minutes=70), "like")],  # the play is delivered again
        "three": [skip, _listen(5, t0 + timedelta(minutes=55), "play"), _listen(6, t0 + timedelta(hours=5), "pause")],
        "four": [_listen(7, t0 + timedelta(hours=9), "play")],
        "five": [play, skip, _listen(8, t0 + timedelta(hours=9, minutes=30), "like")],  # copies that come too late pair with nothing
    }.items():
        _write_listens(src, name, rows)
        pairs = listens.follow_pairs(listen_stream(spark, src), out)
    assert sorted((r.play_event_id, r.reaction_event_id) for r in pairs.collect()) == [(1, 2), (3, 4), (5, 4), (7, 8)]
    assert not os.path.exists(f"{out}/_checkpoint_pairs/state")


def _write_log(folder, name, records):
    cols = list(zip(*records))
    table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(LOG_ARROW, cols)}, schema=LOG_ARROW)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _activity(part, offset, payload):
    return ("user_activity", part, offset, datetime(2024, 4, 1, tzinfo=UTC), "k", payload)


def test_activity_ingest_quarantine_and_restart(spark):
    src, out = _scratch(), _scratch()
    outputs = ingest.IngestOutputs(out)
    good = {"event_id": 1, "user_id": 5, "song_id": 9, "action": " PLAY ", "event_ts": "2024-04-01T00:00:01.500Z",
            "device": "ios"}
    _write_log(src, "one", [
        _activity(0, 0, json.dumps(good)),
        _activity(0, 1, json.dumps({**good, "event_id": "2", "event_ts": 1711929600000, "extra": 1})),
        _activity(1, 0, '{"event_id": 3, "user_id": 5'),
        _activity(1, 1, "ping"),
        _activity(1, 2, None),
        _activity(1, 3, json.dumps({k: v for k, v in good.items() if k != "user_id"})),
        _activity(1, 4, json.dumps({**good, "event_ts": "yesterday"})),
        _activity(1, 5, json.dumps({**good, "action": "seek"})),
        _activity(1, 6, json.dumps({**good, "song_id": 1.5})),
        _activity(1, 7, json.dumps({**good, "user_id": None})),
        ("song_metadata", 0, 0, datetime(2024, 4, 1, tzinfo=UTC), "s", "{}"),
    ])
    run_to_end(ingest.start_activity_ingest(spark, src, outputs))
    _write_log(src, "two", [_activity(2, 0, json.dumps({**good, "device": "web"})),
                            _activity(2, 1, json.dumps({**good, "event_id": 4}))])
    run_to_end(ingest.start_activity_ingest(spark, src, outputs))
    run_to_end(ingest.start_activity_ingest(spark, src, outputs))
    result = ingest.read_outputs(spark, outputs)
    events = {r["event_id"]: r for r in result.events.collect()}
    assert sorted(events) == [1, 2, 4]
    assert events[1]["device"] == "ios" and events[1]["action"] == "play"
    assert events[2]["event_ts"] == datetime(2024, 4, 1, 0, 0)
    reasons = sorted((r["kafka_partition"], r["kafka_offset"], r["reason"]) for r in result.rejects.collect())
    assert reasons == [(1, 0, "malformed"), (1, 1, "malformed"), (1, 2, "malformed"), (1, 3, "missing_field"),
                       (1, 4, "bad_value"), (1, 5, "bad_value"), (1, 6, "bad_value"), (1, 7, "missing_field")]


def test_ingest_keeps_smallest_broker_position_of_any_batch(spark):
    src, outputs = _scratch(), ingest.IngestOutputs(_scratch())
    event = {"event_id": 1, "user_id": 5, "song_id": 9, "action": "play", "event_ts": "2024-04-01T00:00:01Z"}
    for name, part, device in (("one", 4, "ios"), ("two", 2, "web"), ("three", 3, "car")):
        _write_log(src, name, [_activity(part, 7, json.dumps({**event, "device": device}))])
        run_to_end(ingest.start_activity_ingest(spark, src, outputs))
    assert [(r.event_id, r.device) for r in ingest.read_outputs(spark, outputs).events.collect()] == [(1, "web")]


def test_nested_fields_do_not_count(spark):
    src, outputs = _scratch(), ingest.IngestOutputs(_scratch())
    event = {"client": {"event_ts": "local"}, "event_id": 1, "user_id": 5, "song_id": 9, "action": "play", "event_ts": 1711929600000}
    _write_log(src, "one", [_activity(0, 0, json.dumps(event))])
    run_to_end(ingest.start_activity_ingest(spark, src, outputs))
    result = ingest.read_outputs(spark, outputs)
    assert result.rejects.count() == 0
    assert [r.event_ts for r in result.events.collect()] == [datetime(2024, 4, 1)]


def test_catalogue_upsert_keeps_newest(spark):
    src, out = _scratch(), _scratch()
    feed = spark.createDataFrame(
        [("1", "first song", "3", "pop", "200", datetime(2024, 1, 1)),
         ("2", "second song", "3", "rock", "100", datetime(2024, 1, 1))],
        "song_id string, song_title string, artist_id string, genre string, duration_sec string, updated_ts timestamp")
    from encore.operators import cleaning

    clean_feed = cleaning.clean_songs(feed)

    def meta(part, offset, payload, minute):
        return ("song_metadata", part, offset, datetime(2024, 4, 1, 0, minute, tzinfo=UTC), "s", json.dumps(payload))

    _write_log(src, "one", [
        meta(0, 0, {"song_id": "1", "song_title": "renamed", "artist_id": "3", "genre": "pop",
                    "duration_sec": "210", "version": 2}, 1),
        meta(0, 1, {"song_id": "2", "song_title": "x!", "artist_id": "3", "genre": "pop",
                    "duration_sec": "210", "version": 5}, 2),
        meta(0, 2, {"song_id": "3", "song_title": "new song", "artist_id": "4", "genre": "jazz",
                    "duration_sec": "300", "version": "1"}, 3),
        meta(0, 3, {"song_id": "1", "song_title": "no version", "artist_id": "3", "genre": "pop",
                    "duration_sec": "210"}, 4),
    ])
    first = stream_catalogue.run_upsert(spark, clean_feed, src, out, stream_catalogue.SONGS)
    _write_log(src, "two", [meta(1, 0, {"song_id": "1", "song_title": "older", "artist_id": "3", "genre": "pop",
                                        "duration_sec": "220", "version": 1}, 5)])
    second = stream_catalogue.run_upsert(spark, clean_feed, src, out, stream_catalogue.SONGS)
    rows = {r["song_id"]: (r["song_title"], r["version"]) for r in second.collect()}
    assert rows == {1: ("Renamed", 2), 2: ("Second Song", 1), 3: ("New Song", 1)}
    assert first.count() == 3


def test_broker_records_get_the_columns_of_the_landed_log(spark):
    from encore.sources.broker import LOG_SCHEMA
    from encore.streaming.sources import broker_columns

    records = spark.sql("select binary('7') key, binary('{}') value, 'user_activity' topic, 3 partition, 9L offset, "
                        "timestamp'2024-04-01 00:00:00' timestamp, 0 timestampType union all "
                        "select null, null, 'user_activity', 3, 10L, timestamp'2024-04-01 00:00:01', 0")
    log = broker_columns(records)
    assert [(f.name, f.dataType) for f in log.schema] == [(f.name, f.dataType) for f in LOG_SCHEMA]
    assert [(r.msg_key, r.payload, r.kafka_offset) for r in log.orderBy("kafka_offset").collect()] == [("7", "{}", 9), (None, None, 10)]

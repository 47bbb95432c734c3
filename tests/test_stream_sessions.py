"""Sessions that a stream closes, held against the batch sessions of the same
events. All events are made up for the test."""

import random
import tempfile
from datetime import datetime, timedelta, timezone
from pathlib import Path

from encore.operators.activity import standardize_events
from encore.streaming.sessions import SESSION, closed_sessions, keyed_state, write_sessions
from encore.streaming.sources import LISTEN_SCHEMA, StreamPaths, listen_stream, run_to_end

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def _land(spark, folder, events):
    """One file with (id, user, seconds from the start, action, song)."""
    rows = [(i, None if s is None else START + timedelta(seconds=s), user, song, action, "ios", 1000, START) for i, user, s, action, song in events]
    spark.createDataFrame(rows, LISTEN_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _found(spark, paths):
    return sorted(tuple(r) for r in spark.read.schema(SESSION).parquet(paths.sink).collect())


def test_open_sessions_wait_and_late_events_change_nothing(spark):
    source, paths = tempfile.mkdtemp(prefix="listens-"), StreamPaths.under(tempfile.mkdtemp(prefix="sessions-"))
    at = lambda seconds: START + timedelta(seconds=seconds)
    _land(spark, source, [(1, 1, 0, "play", 5), (2, 1, 60, "play", 6)])
    write_sessions(listen_stream(spark, source), paths)
    assert _found(spark, paths) == []
    _land(spark, source, [(3, 1, 50_000, "play", 5)])
    write_sessions(listen_stream(spark, source), paths)
    closed = [(1, at(0).replace(tzinfo=None), at(60).replace(tzinfo=None), 2, 2, 2)]
    assert _found(spark, paths) == closed
    _land(spark, source, [(4, 1, 90, "play", 7)])
    write_sessions(listen_stream(spark, source), paths)
    assert _found(spark, paths) == closed


def test_a_busy_user_is_summed_up_before_the_shuffle_by_user(spark):
    plan = closed_sessions(listen_stream(spark, _one_listen(spark)))._jdf.queryExecution().analyzed().toString()
    assert plan.index("TransformWithState") < plan.index("collect_set")


def test_landed_sessions_need_no_state_per_event_and_equal_the_streamed_ones(spark):
    source, landed, streamed = tempfile.mkdtemp(prefix="listens-"), *(StreamPaths.under(tempfile.mkdtemp(prefix="sessions-")) for _ in range(2))
    chance = random.Random(6)
    events = [(i, chance.randrange(8), chance.randrange(60_000), chance.choice(["play", "skip"]), chance.randrange(5)) for i in range(300)]
    for part in (events, [*events[:9], (300, 1, 58_000, "play", 1), (301, 2, 61_000, "play", 1), (302, 3, 90, "play", 1)]):  # copies, one in time and one late
        _land(spark, source, part)
        write_sessions(listen_stream(spark, source), landed)
        with keyed_state(spark):
            query = (closed_sessions(listen_stream(spark, source)).writeStream.format("parquet").option("checkpointLocation", streamed.checkpoint)
                     .trigger(availableNow=True).start(streamed.sink))
        run_to_end(query)
        assert _found(spark, landed) == _found(spark, streamed) != []
    assert not list(Path(landed.checkpoint).glob("**/state"))


def _one_listen(spark):
    folder = tempfile.mkdtemp(prefix="listens-")
    _land(spark, folder, [(1, 1, 0, "play", 5)])
    return folder

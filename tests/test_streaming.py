"""Tests for deduplication, late data and result finalization across micro-batches and restarts."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from holdfast import streaming
from holdfast.errors import ValidationError
from holdfast.functions.states import is_held
from holdfast.sources.inputs import SCHEMAS
from holdfast.streaming import ordered
from holdfast.streaming.event_time import (
    LapsedSessions,
    UnconfirmedLeaders,
    UnpublishedFiles,
    WriteRates,
)
from holdfast.streaming.memory import run_until_caught_up
from tests.comparison import rows
from tests.fleet import at, make_heartbeats, make_log_rows, create_stream, write_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends one batch per table, restarts the query and processes all available data."""
    file_ids = count()

    def run_query(build_writer, **batches):
        streams = []
        for table, batch in batches.items():
            write_rows(
                tmp_path / table / f"{next(file_ids)}.parquet", SCHEMAS[table], batch
            )
            streams.append(
                spark.readStream.schema(SCHEMAS[table]).parquet(str(tmp_path / table))
            )
        build_writer(*streams).trigger(availableNow=True).start().awaitTermination()

    return run_query


def test_sequence_continues_after_idle_batches_and_ignores_duplicates(deliver, out):
    first, second, other, third = make_log_rows(
        {"job_id": "a"}, {"job_id": "a"}, {"job_id": "b"}, {"job_id": "a"}, op="NEXT"
    )
    for batch in [[second, first, second], [other], [first, third, second]]:
        deliver(
            lambda df: ordered.stream_sequence(
                df, "job_id", "seq", "op", "set_to", out
            ),
            counter_calls=batch,
        )
    assert rows(out.table("ids").read(), "seq", "id") == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 2),
    ]


def test_duplicate_of_evicted_row_is_ignored(deliver, out):
    checkpoints = make_log_rows(
        *[{"checkpoint_id": checkpoint_id} for checkpoint_id in (5, 4, 4, 9)],
        job_id="a",
    )
    for batch in [checkpoints[:3], [checkpoints[0], checkpoints[3]]]:
        deliver(
            lambda df: ordered.stream_retention(df, "job_id", "seq", 2, out),
            completed_checkpoints=batch,
        )
    assert rows(out.table("evictions").read(), "seq", "evictor.seq") == [(1, 3), (2, 4)]


def test_stream_retention_rejects_limit_below_one(spark):
    with pytest.raises(ValueError, match="at least one"):
        streaming.stream_retention(spark, "unread", limit=0)


def test_compacted_table_is_readable_between_batches_and_retains_tombstones(
    deliver, out
):
    write, delete = make_log_rows(
        {"op": "PUT", "value": "x"}, {"op": "DELETE"}, path="a"
    )
    for batch in [[delete], [write]]:
        deliver(
            lambda df: ordered.stream_latest_state(df, "path", "seq", out),
            kv_changes=batch,
        )
        assert rows(out.keyed_table("state", "path", "seq").read(), "seq", "op") == [
            (2, "DELETE")
        ]


def test_lock_release_blocks_older_states_without_clearing_last_emitted_change(
    deliver, out
):
    a, b, released, a_reacquired = make_log_rows(
        *[{"holder": name, "token": name} for name in ("A", "B", None, "A")],
        resource="lock",
    )
    for batch in [[a, released], [b, a_reacquired]]:
        deliver(
            lambda df: ordered.stream_changes(
                df, "resource", "seq", "token", out, is_held()
            ),
            leader_log=batch,
        )
    assert rows(out.table("changes").read(), "seq", "token") == [(1, "A")]


def test_checkpoint_is_fenced_once_against_lock_state_from_earlier_batch(deliver, out):
    lock, valid_write, stale_write = make_log_rows(
        {"holder": "A", "token": "a"},
        {"token": "a"},
        {"token": "b"},
        resource="j",
        job_id="j",
    )

    def build_writer(writes_df, log_df):
        return ordered.stream_fencing(
            writes_df,
            log_df.withColumnRenamed("resource", "job_id"),
            "job_id",
            "seq",
            out,
        )

    deliver(build_writer, completed_checkpoints=[valid_write], leader_log=[lock])
    deliver(
        build_writer, completed_checkpoints=[valid_write, stale_write], leader_log=[]
    )
    assert rows(out.table("accepted").read(), "seq", "lock_seq") == [(2, 1)]
    assert rows(out.table("quarantine").read(), "seq", "verdict") == [
        (3, "STALE_TOKEN")
    ]


def test_stall_spanning_batches_alerts_once(deliver, out):
    calls = make_log_rows(*[{}] * 9, job_id="a", op="NEXT")
    completed = make_log_rows({"checkpoint_id": 7}, job_id="a")
    for batch in [calls[:2], calls[1:5], calls[2:]]:
        deliver(
            lambda *streams: ordered.stream_stalls(*streams, 3, out),
            counter_calls=batch,
            completed_checkpoints=completed,
        )
    assert rows(out.table("alerts").read()) == [(3, "a", at(3), at(1), 7)]


def test_session_is_emitted_only_when_no_on_time_heartbeat_can_change_it(deliver, out):
    job = LapsedSessions(out)
    deliver(
        job.writer,
        heartbeats=make_heartbeats("A", 0, 20)
        + make_heartbeats("clock", 610, ok=False),
    )
    assert rows(out.table("results").read()) == []
    late_heartbeats = make_heartbeats(
        "A", 10, 20, received_at=at(610)
    ) + make_heartbeats("A", 29, received_at=at(630))
    deliver(job.writer, heartbeats=late_heartbeats + make_heartbeats("B", 631))
    assert rows(out.table("results").read()) == [("A", at(0), at(20), at(30), 3)]
    assert rows(out.table("set_aside").read(), "ts") == [(at(29),)]
    assert (
        rows(job.close(), "holder") == rows(job.close(), "holder") == [("A",), ("B",)]
    )


def test_advancing_time_without_input_expires_sessions_and_stream_resumes(
    spark, tmp_path, out
):
    def run_batches(*batches):
        job = LapsedSessions(out)
        run_until_caught_up(
            job.writer(
                create_stream(spark, tmp_path / "beats", SCHEMAS["heartbeats"], batches)
            )
        )
        return job

    with pytest.raises(ValidationError, match="catch up"):
        LapsedSessions(out).pass_time(at(0))
    first_batch = make_heartbeats("A", 0, 9) + make_heartbeats("B", 5, 14, 23)
    job = run_batches(first_batch)
    job.pass_time(at(619))
    assert rows(job.alive()) == [
        ("A", at(0), at(9), at(19), 2),
        ("B", at(5), at(14), at(24), 2),
    ]
    for second in (625, 625, 100):
        job.pass_time(at(second))
    assert rows(job.results.read(), "holder", "beats") == [("A", 2)]
    assert rows(job.alive(), "holder", "beats") == [("B", 3)]
    job = run_batches(
        first_batch,
        make_heartbeats("B", 32, received_at=at(626)) + make_heartbeats("A", 18),
    )
    assert rows(job.snapshot(), "holder", "beats") == [("A", 2), ("B", 4)]
    assert rows(out.table("set_aside").read(), "ts") == [(at(18),)]


def test_late_confirmation_prevents_alert_and_long_unconfirmed_term_alerts_once(
    deliver, out
):
    def make_state(seq, resource, event_second, received_second, address=None):
        timestamps = {"ts": at(event_second), "received_at": at(received_second)}
        return {
            "seq": seq,
            "resource": resource,
            "holder": "A",
            "address": address,
            **timestamps,
        }

    job = UnconfirmedLeaders(out)
    deliver(
        job.writer,
        leader_log=[
            make_state(1, "slow", 0, 0),
            make_state(2, "mute", 0, 0),
            make_state(3, "mute", 610, 610),
        ],
    )
    assert rows(out.table("results").read()) == []
    deliver(
        job.writer,
        leader_log=[
            make_state(4, "slow", 10, 610, "host"),
            make_state(5, "mute", 611, 611),
        ],
    )
    assert rows(out.table("results").read()) == [("mute", 2, "A", at(10))]
    assert job.close().count() == 1


def test_files_and_pointers_match_regardless_of_arrival_order(deliver, out):
    def make_file_row(path, second):
        return {
            "file_path": path,
            "kind": "graph",
            "written_at": at(second),
            "size_bytes": 1,
        }

    job = UnpublishedFiles(out)
    early_pointer, late_pointer = make_log_rows(
        {"value": "early", "ts": at(660)},
        {"value": "late", "ts": at(60), "received_at": at(660)},
        op="PUT",
    )

    def build_writer(files_df, changes_df):
        return job.writer(job.combine(files_df, changes_df))

    deliver(
        build_writer,
        stored_files=[make_file_row("late", 0), make_file_row("never", 0)],
        kv_changes=[early_pointer],
    )
    assert rows(out.table("results").read()) == []
    deliver(
        build_writer,
        stored_files=[make_file_row("early", 720)],
        kv_changes=[late_pointer],
    )
    assert (
        rows(out.table("results").read(), "file_path")
        == rows(job.close(), "file_path")
        == [("never",)]
    )


def test_write_rates_count_row_at_lateness_limit_after_future_dated_row(deliver, out):
    event_times = [{"ts": at(0)}, {"ts": at(1500)}, {"ts": at(300)}, {"ts": at(299)}]
    first, future_dated, delayed, too_late = make_log_rows(
        *event_times, received_at=at(900), op="PUT", path="a/b", value="é"
    )
    for batch in [
        [first | {"received_at": at(0)}, future_dated],
        [future_dated],
        [delayed, too_late],
    ]:
        deliver(WriteRates(out).writer, kv_changes=batch)
    assert rows(out.table("results").read(), "window_start") == [(at(0),)]
    assert rows(WriteRates(out).close(), "window_start", "writes", "value_bytes") == [
        (at(s), 1, 2) for s in (0, 300, 1500)
    ]
    assert rows(out.table("set_aside").read(), "seq") == [(4,)]


def test_watermark_is_monotonic_and_finalized_rows_are_not_reprocessed(deliver, out):
    for batch in [
        make_heartbeats("A", 0) + make_heartbeats("B", 700),
        make_heartbeats("A", 0),
        make_heartbeats("A", 5),
    ]:
        deliver(LapsedSessions(out).writer, heartbeats=batch)
    assert rows(LapsedSessions(out).snapshot(), "holder", "beats") == [
        ("A", 1),
        ("B", 1),
    ]
    assert rows(out.table("set_aside").read(), "ts") == [(at(0),), (at(5),)]


def test_closed_stream_rejects_new_rows(deliver, out):
    deliver(LapsedSessions(out).writer, heartbeats=make_heartbeats("A", 0))
    LapsedSessions(out).close()
    with pytest.raises(StreamingQueryException, match="was closed"):
        deliver(LapsedSessions(out).writer, heartbeats=make_heartbeats("A", 5))

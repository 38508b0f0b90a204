"""Tests for state store reads, state size and how updates are applied."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from holdfast.operators import Timeline, assign_sequence
from holdfast.sources.folders import Folder
from holdfast.sources.inputs import SCHEMAS
from holdfast.sources.tables import Outputs
from holdfast.streaming import ordered
from holdfast.streaming.memory import Journal, run_until_caught_up
from tests.comparison import rows
from tests.fleet import at, make_log_rows, create_stream
from tests.interruption import stop_at


def build_sequence_stream(spark, source_dir, out, batches):
    calls_stream = create_stream(
        spark, source_dir, SCHEMAS["counter_calls"], batches
    ).select("seq", "job_id", "op", "set_to")
    return ordered.stream_sequence(calls_stream, "job_id", "seq", "op", "set_to", out)


def make_call_batches(*batches):
    seqs = count(1)
    return [
        [{"seq": next(seqs), "job_id": str(job_id), "op": "NEXT"} for job_id in job_ids]
        for job_ids in batches
    ]


def test_state_reads_per_batch_are_independent_of_store_size(
    spark, tmp_path, monkeypatch
):
    def measure_state_reads(num_keys):
        run_dir = tmp_path / str(num_keys)
        out = Outputs(spark, str(run_dir / "out"))
        batches = make_call_batches(
            range(num_keys), range(0, num_keys, num_keys // 500)
        )
        state = run_until_caught_up(
            build_sequence_stream(spark, run_dir / "calls", out, batches[:1])
        ).lastProgress.stateOperators[0]
        assert state.numRowsTotal == num_keys
        state = (
            run_until_caught_up(
                build_sequence_stream(spark, run_dir / "calls", out, batches)
            )
            .recentProgress[0]
            .stateOperators[0]
        )
        assert rows(out.table("ids").read().groupBy("id").count()) == [
            (0, num_keys),
            (1, 500),
        ]
        return [
            state.customMetrics[f"rocksdb{name}"]
            for name in ("GetCount", "TotalBytesReadThroughIterator")
        ]

    monkeypatch.delattr(Journal, "read_waiting")
    assert measure_state_reads(5000) == measure_state_reads(100_000) == [500, 0]


def test_hot_key_is_split_and_updates_state_once_per_batch(
    slicing_spark, tmp_path, monkeypatch
):
    out = Outputs(slicing_spark, str(tmp_path / "out"))
    original_timeline_of = Timeline.of
    cut_counts = []

    def timeline_of_spy(*args):
        cut_counts.append((timeline := original_timeline_of(*args)).cuts.most)
        return timeline

    batches = make_call_batches("a" * 60 + "b", "b" + "a" * 60)
    with monkeypatch.context() as patch:
        patch.setattr(Timeline, "of", timeline_of_spy)
        query = run_until_caught_up(
            build_sequence_stream(slicing_spark, tmp_path / "calls", out, batches)
        )
    assert len(cut_counts) == 2 and min(cut_counts) > 10
    assert (
        max(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        == 2
    )
    expected_df = assign_sequence(
        slicing_spark.read.parquet(str(tmp_path / "calls")), "job_id", "seq"
    )
    assert rows(out.table("ids").read(), "seq", "id") == rows(expected_df, "seq", "id")


def test_pending_updates_are_visible_only_after_commit(spark, tmp_path, out):
    def run_query():
        writer = build_sequence_stream(
            spark, tmp_path / "calls", out, make_call_batches("ab", "a", "ab", "b")
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    with stop_at("memory", write=2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_query()
    run_query()
    assert rows(out.table("ids").read(), "seq", "id") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 2),
        (5, 1),
        (6, 2),
    ]


def test_versions_per_key_and_journal_size_are_bounded(spark, tmp_path, out):
    versions_stream = create_stream(
        spark,
        tmp_path / "added",
        "seq bigint, job_id string",
        make_call_batches("aaab", "a", "aa", "ca"),
    )
    run_until_caught_up(
        ordered.stream_retention(versions_stream, "job_id", "seq", 2, out)
    )
    state_df = spark.read.format("statestore").load(out.path("progress"))
    retained_seqs = F.sort_array(F.col("value.valueWithExtremumOrdering.seq"))
    assert rows(state_df.select("key.job_id", retained_seqs)) == [
        ("a", [7, 9]),
        ("b", [4]),
        ("c", [8]),
    ]
    assert rows(out.table("evictions").read(), "seq", "evictor.seq") == [
        (1, 3),
        (2, 5),
        (3, 6),
        (5, 7),
        (6, 9),
    ]
    assert len(Folder(spark, out.path("memory")).names()) == 2
    assert len(Journal(spark, out.path("memory")).unused_folders()) == 1


@pytest.mark.parametrize("expiry", [None, ordered.StateExpiry(timedelta(seconds=100))])
def test_state_size_under_key_churn_is_bounded_only_with_expiry(
    spark, tmp_path, out, expiry
):
    states = make_log_rows(
        *[{"resource": str(n), "ts": at(n // 20 * 1000)} for n in range(80)], token="t"
    )
    reused_key_row = {**states[0], "seq": 99, "received_at": at(3000)}
    batches = [
        states[:20],
        states[20:40],
        states[40:60],
        [*states[60:], reused_key_row],
    ]
    log_stream = create_stream(spark, tmp_path / "log", SCHEMAS["leader_log"], batches)
    query = run_until_caught_up(
        ordered.stream_changes(
            log_stream, "resource", "seq", "token", out, expiry=expiry
        )
    )
    state_sizes = [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress[:5]
    ]
    # With expiry enabled, a key has one state row in each of two overlapping windows.
    assert state_sizes == ([40, 80, 80, 82, 42] if expiry else [20, 40, 60, 80, 80])
    assert out.table("changes").read().count() == 80 + bool(expiry)


@pytest.mark.parametrize("batch_rows", [1, 4])
def test_key_expires_only_after_exceeding_ttl_regardless_of_batch_boundaries(
    spark, tmp_path, out, batch_rows
):
    states = make_log_rows(
        *[{"ts": at(second)} for second in (99, 199, 299.000001, 300)],
        resource="lock",
        token="t",
    )
    batches = [states[start : start + batch_rows] for start in range(0, 4, batch_rows)]
    log_stream = create_stream(spark, tmp_path / "log", SCHEMAS["leader_log"], batches)
    ttl = timedelta(seconds=100)
    run_until_caught_up(
        ordered.stream_changes(
            log_stream, "resource", "seq", "token", out, expiry=ordered.StateExpiry(ttl)
        )
    )
    assert rows(out.table("changes").read(), "seq") == [(1,), (3,)]

"""Tests that each micro-batch is distributed across tasks and scanned only a few times."""

from datetime import timedelta
from hashlib import sha512

from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from holdfast import streaming
from holdfast.sources.inputs import SCHEMAS
from holdfast.sources.tables import Outputs
from holdfast.streaming import ordered
from holdfast.streaming.event_time import LapsedSessions
from holdfast.streaming.memory import KeyedState, run_until_caught_up
from holdfast.streaming.replay import Feed, replay
from tests.comparison import assert_matches_sql, rows
from tests.fleet import at, make_heartbeats, make_log_rows, create_stream, write_tables


def make_long_key(seed):
    return sha512(str(seed).encode()).hexdigest()


def get_max_task_fraction(batch_df):
    counts = [
        count for _, count in rows(batch_df.groupBy(F.spark_partition_id()).count())
    ]
    return max(counts) / sum(counts)


def test_keyed_batch_is_distributed_across_tasks_regardless_of_state_partition_count(
    spark_with, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        counter_calls=[{"seq": n, "job_id": make_long_key(n)} for n in range(20_000)],
    )
    out = Outputs(spark_with({"spark.sql.shuffle.partitions": "24"}), f"{data_dir}/out")
    max_fractions = []

    def process_batch(batch_df, state_df, label):
        max_fractions.append(get_max_task_fraction(batch_df))
        return state_df

    state = KeyedState(out, "job_id", LongType())
    replay(
        data_dir,
        out,
        [Feed("counter_calls", "seq")],
        lambda df: state.writer(df, process_batch),
        deliveries=1,
    )
    assert len(max_fractions) == 1 and max_fractions[0] < 0.5


def test_sessionization_scans_heartbeat_batch_at_most_three_times(spark, tmp_path, out):
    job = LapsedSessions(out)
    heartbeats = make_heartbeats("a", 0, 10, 10, 21, 5000)
    query = run_until_caught_up(
        job.writer(
            create_stream(
                spark, tmp_path / "beats", SCHEMAS["heartbeats"], [heartbeats]
            )
        )
    )
    assert rows(job.results.read(), "started_at", "beats") == [(at(0), 2), (at(21), 1)]
    assert sum(progress.numInputRows for progress in query.recentProgress) <= 3 * len(
        heartbeats
    )


def test_liveness_distributes_heartbeat_batch_across_tasks(
    spark, tmp_path, monkeypatch
):
    max_fractions = []
    original_admit = LapsedSessions.admit
    job = streaming.stream_holder_liveness

    def admit_spy(self, on_time_df):
        max_fractions.append(get_max_task_fraction(on_time_df))
        return original_admit(self, on_time_df)

    monkeypatch.setattr(LapsedSessions, "admit", admit_spy)
    heartbeats = [
        row
        for n in range(20_000)
        for row in make_heartbeats(f"h{n // 1000}", n, host=make_long_key(n))
    ]
    data_dir = write_tables(tmp_path, heartbeats=heartbeats)
    assert assert_matches_sql(job(spark, data_dir, deliveries=1), job, data_dir) == 20
    assert len(max_fractions) == 1 and max_fractions[0] < 0.5


def test_stream_with_expiry_reads_state_without_rescanning_batch(
    spark, tmp_path, out, monkeypatch
):
    shared_files = []
    original_number_spells = ordered._number_spells

    def number_spells_spy(batch_df, state_df, *args):
        shared_files.append(set(batch_df.inputFiles()) & set(state_df.inputFiles()))
        return original_number_spells(batch_df, state_df, *args)

    monkeypatch.setattr(ordered, "_number_spells", number_spells_spy)
    states = make_log_rows(
        *[{"ts": at(second)} for second in (0, 50, 500)], resource="lock", token="t"
    )
    log_stream = create_stream(
        spark, tmp_path / "log", SCHEMAS["leader_log"], [states[:1], states[1:]]
    )
    expiry = ordered.StateExpiry(timedelta(seconds=100))
    run_until_caught_up(
        ordered.stream_changes(
            log_stream, "resource", "seq", "token", out, expiry=expiry
        )
    )
    assert rows(out.table("changes").read(), "seq") == [(1,), (3,)]
    assert shared_files == [set(), set()]


def test_stall_detection_deduplicates_state_without_hash_aggregate(
    either_spark, tmp_path, monkeypatch, capsys
):
    out = Outputs(either_spark, str(tmp_path / "out"))
    original_newest_rows = ordered.newest_rows

    def newest_rows_spy(events_df, *args):
        events_df.explain()
        return original_newest_rows(events_df, *args)

    monkeypatch.setattr(ordered, "newest_rows", newest_rows_spy)
    first, second, third = make_log_rows(
        *[{"ts": at(n)} for n in range(3)], job_id="a", op="NEXT"
    )
    calls_stream = create_stream(
        either_spark,
        tmp_path / "calls",
        SCHEMAS["counter_calls"],
        [[first, *[second] * 4], [third]],
    )
    completed_stream = calls_stream.where("op != 'NEXT'").withColumn(
        "checkpoint_id", F.col("set_to")
    )
    run_until_caught_up(ordered.stream_stalls(calls_stream, completed_stream, 3, out))
    assert rows(out.table("alerts").read()) == [(3, "a", at(2), at(0), None)]
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "Aggregate" not in plans

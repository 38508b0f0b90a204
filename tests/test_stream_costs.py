"""Batches stay small however large the table, and rows that wait for a deadline are written once."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from holdfast.sources.inputs import SCHEMAS
from holdfast.sources.tables import Outputs
from holdfast.streaming.event_time import (
    LapsedSessions,
    UnconfirmedLeaders,
    UnpublishedFiles,
    WriteRates,
)
from holdfast.streaming.memory import run_until_caught_up
from holdfast.streaming.replay import Feed, replay
from tests.comparison import rows
from tests.fleet import at, make_heartbeats, make_log_rows, create_stream, write_tables

FILES_AND_POINTERS_SCHEMA = (
    f"{SCHEMAS['kv_changes']}, file_path string, kind string, size_bytes bigint"
)
BUFFERING_STREAMS = {
    LapsedSessions: (SCHEMAS["heartbeats"], {}),
    UnconfirmedLeaders: (SCHEMAS["leader_log"], {}),
    UnpublishedFiles: (FILES_AND_POINTERS_SCHEMA, {"within": timedelta(seconds=5)}),
    WriteRates: (SCHEMAS["kv_changes"], {"window": timedelta(seconds=20)}),
}


def read_data_files(table):
    return table.spark.read.parquet(f"{table.location}/data/*")


@pytest.fixture(scope="module")
def thirty_batches(spark, tmp_path_factory):
    """Each job's outputs after 300 rows, a second apart and some late, in thirty batches and in one."""

    def row(second):
        return {
            "ts": at(second - (37 if second % 9 == 0 else 0)),
            "received_at": at(second),
            "holder": f"h{second // 25}-{second % 2}",
            "resource": f"r{second % 2}",
            "address": "host" if second % 4 == 0 else None,
            "file_path": f"f{second // 2}",
            "kind": "graph" if second % 2 else None,
        }

    def run(job, size):
        folder, (schema, settings) = (
            root / f"{job.__name__}-{size}",
            BUFFERING_STREAMS[job],
        )
        stream = job(
            Outputs(spark, str(folder / "out")),
            max_delay=timedelta(seconds=90),
            **settings,
        )
        batches = [log[first : first + size] for first in range(0, 300, size)]
        run_until_caught_up(
            stream.writer(create_stream(spark, folder / "in", schema, batches))
        )
        return stream

    root = tmp_path_factory.mktemp("waiting")
    log = make_log_rows(*map(row, range(300)), op="PUT", ok=True, path="a/b")
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            (job, size): pool.submit(run, job, size)
            for size in (10, 300)
            for job in BUFFERING_STREAMS
        }


@pytest.mark.parametrize("job", BUFFERING_STREAMS)
def test_small_batches_write_few_more_rows_than_they_receive_and_let_old_writes_go(
    thirty_batches, job
):
    small = thirty_batches[job, 10].result()
    whole = thirty_batches[job, 300].result()
    assert 300 <= read_data_files(small.pending).count() <= 1.3 * 300
    assert len(small.pending.folders()) <= 21
    assert rows(small.results.read()) == rows(whole.results.read()) != []
    assert rows(small.snapshot()) == rows(whole.snapshot())


def test_a_batch_writes_only_the_holders_that_it_touches_or_that_lapse(
    spark, tmp_path, out
):
    def deliver(*batches):
        job = LapsedSessions(
            out, ttl=timedelta(seconds=100), max_delay=timedelta(seconds=1)
        )
        run_until_caught_up(
            job.writer(
                create_stream(spark, tmp_path / "beats", SCHEMAS["heartbeats"], batches)
            )
        )
        return job, rows(read_data_files(job.pending), "holder", "last_seen")

    idle = [
        beat for number in range(500) for beat in make_heartbeats(f"idle{number}", 50)
    ]
    first = idle + make_heartbeats("brief", 0) + make_heartbeats("busy", 60)
    (_, before), (job, after) = deliver(first), deliver(
        first, make_heartbeats("busy", 110)
    )
    assert len(before) == 502
    assert (
        len(after) == 504
        and after.count(("busy", at(60))) == 2
        and ("busy", at(110)) in after
    )
    assert rows(job.results.read(), "holder") == [("brief",)]
    assert job.snapshot().count() == 502


def test_a_larger_table_gives_more_batches_of_the_same_size_with_the_feeds_in_step(
    spark, tmp_path
):
    def batches(size):
        log = [
            {"seq": seq, "job_id": f"{seq * 0x9E3779B97F4A7C15:x}"}
            for seq in range(size)
        ][::-1]
        data_dir = write_tables(
            tmp_path / str(size), counter_calls=log, status_calls=log[::2]
        )
        seen = []
        out = Outputs(spark, f"{data_dir}/out")

        def note(batch, _):
            seen.append(
                tuple(batch.agg(F.min("seq"), F.max("seq"), F.count("*")).first())
            )

        def connect(*streams):
            both = streams[0].select("seq").union(streams[1].select("seq"))
            return both.writeStream.foreachBatch(note).option(
                "checkpointLocation", out.path("progress")
            )

        replay(
            data_dir,
            out,
            [Feed("counter_calls", "seq"), Feed("status_calls", "seq")],
            connect,
            1,
            100_000,
        )
        assert sum(count for _, _, count in seen) == 1.5 * size
        assert all(earlier[1] + 1 == later[0] for earlier, later in zip(seen, seen[1:]))
        return [count for _, _, count in seen]

    small, large = batches(6000), batches(24_000)
    assert len(small) > 1 and len(large) >= 3 * len(small)
    assert max(large) <= 1.3 * max(small)

"""Test counters and checkpoint stores across shutdowns, restarts and interruptions."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from holdfast.sources.inputs import SCHEMAS
from holdfast.streaming.memory import run_until_caught_up
from holdfast.streaming.service import CheckpointService
from tests.comparison import rows
from tests.fleet import create_df, create_stream
from tests.interruption import stop_at

COMBINED_LOG_SCHEMA = (
    f"{SCHEMAS['completed_checkpoints']}, op string, set_to bigint, job_status string"
)
LIFE_COLUMNS = ["job_id", "life", "end_seq", "held_ids", "held_bytes", "next_id"]


def make_checkpoint(seq, checkpoint_id, job_id="a"):
    return {
        "seq": seq,
        "job_id": job_id,
        "checkpoint_id": checkpoint_id,
        "state_bytes": 10 * seq,
    }


def make_call(seq, op, job_id="a", **fields):
    return {"seq": seq, "job_id": job_id, "op": op, **fields}


@pytest.fixture
def serve(spark, tmp_path, out):
    """Return a function that appends batches and runs a new service instance until it catches up."""
    batches = []

    def run_service(*new_batches):
        batches.extend(new_batches)
        service = CheckpointService(
            out,
            create_df(spark, "job_id string, retention int", [("a", 2), ("barred", 0)]),
        )
        log = create_stream(spark, tmp_path / "log", COMBINED_LOG_SCHEMA, batches)
        run_until_caught_up(
            service.writer(log.where("op IS NOT NULL"), log.where("op IS NULL"))
        )
        return service

    return run_service


def test_job_starts_new_lifecycle_in_same_store_after_shutdown(spark, serve):
    first_batch = [
        make_call(1, "SET", set_to=7),
        make_checkpoint(2, 5),
        make_checkpoint(3, 4),
        make_checkpoint(4, 5),
        make_checkpoint(5, 1, "barred"),
        make_checkpoint(6, 1, "b"),
    ]
    second_batch = [
        make_checkpoint(7, 9),
        make_call(7, "SHUTDOWN", job_status="SUSPENDED"),
        make_call(8, "NEXT"),
        *first_batch,
    ]
    service = serve(
        first_batch, [*second_batch, make_call(9, "SHUTDOWN", job_status="FAILED")]
    )
    ended_lifecycles = [("a", 1, 7, [5, 9], 110, 7), ("a", 2, 9, [], 0, 0)]
    assert rows(service.lives.read(), *LIFE_COLUMNS) == [
        *ended_lifecycles,
        ("b", 1, None, [1], 60, 0),
    ]

    service = serve([make_call(10, "NEXT"), make_checkpoint(11, 0)])
    assert rows(service.lives.read().where("job_id = 'a'"), *LIFE_COLUMNS) == [
        *ended_lifecycles,
        ("a", 3, None, [0], 110, 1),
    ]
    assert rows(
        service.lives.read_labelled(service.lives.labels()[-1:], like=""),
        "job_id",
        "life",
    ) == [("a", 3)]
    retained = service.checkpoints_of(create_df(spark, "job_id string", [("a",)]))
    assert rows(retained, "checkpoint_id", "state_bytes", "problem") == [(0, 110, None)]
    assert rows(service.refused.read(), "seq") == [(5,)]

    assert len(service.retire_payloads()) == 0
    assert rows(service.payloads.read(), "payload_id") == [("a/0/11",), ("b/1/6",)]
    assert len(serve([make_call(12, "SHUTDOWN", "b")]).retire_payloads()) == 1


def test_interruptions_leave_no_dangling_payload_pointers(serve, out):
    def get_referenced_and_stored_payloads():
        service = CheckpointService(out, limits=None)
        pointers = service.lives.read().select(F.inline("pointers"))
        return [
            set(rows(df, "payload_id", "data_file"))
            for df in (pointers, service.payloads.read())
        ]

    serve([make_checkpoint(1, 1), make_checkpoint(2, 2)])
    for table, new_batches in [
        ("lives", [[make_checkpoint(3, 3)]]),
        ("evictions", []),
        ("memory", []),
    ]:
        with stop_at(table), pytest.raises(StreamingQueryException, match="Stopped"):
            serve(*new_batches)
        referenced, stored = get_referenced_and_stored_payloads()
        assert referenced <= stored
    assert rows(serve([make_checkpoint(4, 4)]).lives.read(), "held_ids") == [([3, 4],)]
    referenced, stored = get_referenced_and_stored_payloads()
    assert referenced == stored

"""Tests that a stream restored from a savepoint continues exactly as the original stream would."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from holdfast.cli import main
from holdfast.errors import ValidationError
from holdfast.sources.inputs import SCHEMAS
from holdfast.sources.tables import Outputs
from holdfast.streaming import ordered
from holdfast.streaming.memory import run_until_caught_up
from holdfast.streaming.savepoints import (
    has_state,
    read_state_rows,
    create_savepoint,
    bootstrap_state,
    bootstrap_state_from_rows,
)
from tests.comparison import rows
from tests.fleet import at, create_df, make_log_rows, create_stream
from tests.interruption import Stopped, stop_at

CALL_SCHEMA = "seq bigint, job_id string, op string, set_to bigint"


def build_sequence_writer(out, source_dir, *batches):
    calls = [
        [{"seq": seq, "job_id": job_id, "op": "NEXT"} for seq, job_id in batch.items()]
        for batch in batches
    ]
    return ordered.stream_sequence(
        create_stream(out.spark, source_dir, CALL_SCHEMA, calls),
        "job_id",
        "seq",
        "op",
        "set_to",
        out,
    )


def test_restore_supports_new_partition_count_added_columns_and_overlapping_source(
    spark_with, tmp_path, out
):
    schema = "seq bigint, path string, value string"
    writes = [
        {"seq": seq, "path": path, "value": f"v{seq}"}
        for seq, path in enumerate("aaabab", start=1)
    ]
    first_stream = create_stream(out.spark, tmp_path / "first", schema, [writes[:4]])
    run_until_caught_up(ordered.stream_retention(first_stream, "path", "seq", 2, out))

    restored_out = Outputs(
        spark_with({"spark.sql.shuffle.partitions": "5"}), str(tmp_path / "wider")
    )
    bootstrap_state(restored_out, create_savepoint(out))
    writes_with_holder = [write | {"holder": "h"} for write in writes[2:]]
    second_stream = create_stream(
        restored_out.spark,
        tmp_path / "second",
        f"{schema}, holder string",
        [writes_with_holder],
    )
    query = run_until_caught_up(
        ordered.stream_retention(second_stream, "path", "seq", 2, restored_out)
    )

    assert query.lastProgress.stateOperators[0].numShufflePartitions == 5
    assert rows(restored_out.table("evictions").read(), "seq", "evictor.seq") == [
        (2, 5)
    ]
    expected = [
        ("a", 3, "v3", None),
        ("a", 5, "v5", "h"),
        ("b", 4, "v4", None),
        ("b", 6, "v6", "h"),
    ]
    assert (
        rows(read_state_rows(restored_out), "path", "seq", "value", "holder")
        == expected
    )


def test_savepoint_includes_pending_updates_and_is_rejected_mid_batch(tmp_path, out):
    def run_query():
        writer = build_sequence_writer(
            out, tmp_path / "calls", {1: "a", 2: "b"}, {3: "a"}
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    with pytest.raises(ValidationError, match="catch up"):
        create_savepoint(out)
    with stop_at("memory", write=2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_query()
    with pytest.raises(ValidationError, match="catch up"):
        create_savepoint(out)
    run_query()
    export_out = Outputs(out.spark, str(tmp_path / "export"))
    assert (
        main(
            [
                "export_stream_state",
                "--input",
                out.location,
                "--output",
                export_out.location,
            ]
        )
        == 0
    )
    assert rows(export_out.table("result").read(), "job_id", "value.set_to") == [
        ("a", [2]),
        ("b", [1]),
    ]


def test_only_first_successful_bootstrap_takes_effect(spark, tmp_path, out):
    def bootstrap(next_id):
        bootstrap_state_from_rows(
            out,
            create_df(
                spark, CALL_SCHEMA, [(5, "a", "SET", next_id), (1, "idle", "SET", 7)]
            ),
            "job_id",
        )

    with stop_at("memory"), pytest.raises(Stopped):
        bootstrap(10)
    assert not has_state(out)
    bootstrap(40)
    bootstrap(99)
    run_until_caught_up(
        build_sequence_writer(out, tmp_path / "calls", {5: "a", 6: "a", 7: "new"})
    )
    assert rows(out.table("ids").read(), "seq", "id") == [(6, 40), (7, 0)]
    assert rows(read_state_rows(out), "job_id", "set_to") == [
        ("a", 41),
        ("idle", 7),
        ("new", 1),
    ]


def test_savepoint_excludes_expired_keys_and_preserves_idle_time(spark, tmp_path, out):
    def run_change_stream(outputs, dir_name, batches):
        log_stream = create_stream(
            spark, tmp_path / dir_name, SCHEMAS["leader_log"], batches
        )
        expiry = ordered.StateExpiry(timedelta(seconds=100))
        run_until_caught_up(
            ordered.stream_changes(
                log_stream, "resource", "seq", "token", outputs, expiry=expiry
            )
        )

    events = [
        ("gone", 0),
        ("soon", 1000),
        ("late", 1000),
        ("soon", 1100),
        ("late", 1101),
    ]
    states = make_log_rows(
        *[{"resource": resource, "ts": at(second)} for resource, second in events],
        token="t",
    )
    run_change_stream(out, "first", [states[:1], states[1:3]])
    savepoint_df = create_savepoint(out)
    restored_out = Outputs(spark, str(tmp_path / "successor"))
    assert rows(savepoint_df, "resource", "active_at") == [
        ("late", at(1000)),
        ("soon", at(1000)),
    ]
    bootstrap_state(restored_out, savepoint_df)
    run_change_stream(restored_out, "second", [states[3:]])
    assert rows(restored_out.table("changes").read(), "resource") == [("late",)]

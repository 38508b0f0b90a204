"""Tests for gapless sequence ID assignment."""

import pytest

from holdfast.operators import assign_sequence, next_sequence
from tests.comparison import rows
from tests.fleet import create_df


def create_calls(spark, operations, first_seq=1):
    """Build a counter call log with its first row duplicated. An integer operation is a SET to that value."""
    calls = [
        ("job", seq, "SET", op) if isinstance(op, int) else ("job", seq, op, None)
        for seq, op in enumerate(operations, first_seq)
    ]
    return create_df(
        spark, "key string, seq bigint, op string, set_to bigint", calls + calls[:1]
    )


def collect_assigned_ids(calls_df, start=None):
    return [
        assigned_id
        for _, assigned_id in rows(
            assign_sequence(calls_df, "key", "seq", "op", "set_to", start), "seq", "id"
        )
    ]


@pytest.mark.parametrize(
    ("steps", "expected"),
    [
        (["NEXT", "NEXT"], [0, 1]),
        ([3, "NEXT"], [3]),
        (["NEXT", "NEXT", "RESET", "NEXT"], [0, 1, 0]),
        ([2**40, "NEXT", 1, "NEXT"], [2**40, 1]),
        (["NEXT", "GET", "SET", "next", "NEXT"], [0, 1]),
    ],
)
def test_assigns_ids_from_counter_operations(spark, steps, expected):
    assert collect_assigned_ids(create_calls(spark, steps)) == expected


def test_sequence_resumes_from_stored_counter(either_spark):
    counters_df = next_sequence(
        create_calls(either_spark, ["NEXT"] * 20), "key", "seq", "op", "set_to"
    )
    assert rows(counters_df) == [("job", 20)]
    assert collect_assigned_ids(
        create_calls(either_spark, ["NEXT"] * 9, first_seq=21), start=counters_df
    ) == list(range(20, 29))


def test_next_sequence_preserves_idle_keys_and_counts_all_rows_without_op_column(spark):
    start_df = create_df(spark, "key string, next_id bigint", [("idle", 7)])
    assert rows(
        next_sequence(create_calls(spark, ["GET", "GET"]), "key", "seq", start=start_df)
    ) == [("idle", 7), ("job", 2)]

"""Test changelog compaction, change feeds, histories and snapshot merges."""

import pytest

from holdfast import operators as ops
from tests.comparison import rows
from tests.fleet import create_df

SNAPSHOT_SCHEMA = "key string, value string, holder string, version bigint"
REQUEST_SCHEMA = "key string, seq bigint, value string, expected bigint"


def create_changes(spark, *changes):
    """Build a changelog from (key, value) pairs, duplicating the last row. The value 'DELETE' marks a delete."""
    log = [
        (key, seq, "DELETE" if value == "DELETE" else "PUT", value)
        for seq, (key, value) in enumerate(changes, 1)
    ]
    return create_df(
        spark, "key string, seq bigint, op string, value string", log + log[-1:]
    )


def test_latest_state_drops_deleted_keys_and_keeps_null_values(spark):
    log = create_changes(spark, ("a", "x"), ("a", "DELETE"), ("b", "x"), ("b", None))
    assert rows(ops.latest_state(log, "key", "seq"), "key", "value") == [("b", None)]
    assert rows(ops.latest_state(log, "key", "seq", as_of=1), "key", "value") == [
        ("a", "x")
    ]


def test_change_feed_emits_overwrites_and_deletes_of_missing_keys(spark):
    log = create_changes(
        spark, ("a", "DELETE"), ("a", "x"), ("a", "x"), ("a", "DELETE")
    )
    assert rows(ops.change_feed(log, "key", "seq").drop("key")) == [
        (1, "REMOVED", False, None, None),
        (2, "ADDED", False, None, "x"),
        (3, "ADDED", True, "x", "x"),
        (4, "REMOVED", True, "x", None),
    ]


def test_distinct_until_changed_drops_consecutive_duplicates_and_is_idempotent(spark):
    deduplicated = ops.distinct_until_changed(
        create_changes(spark, *[("k", v) for v in ["A", "A", None, None, "A"]]),
        "key",
        "seq",
        "value",
    )
    assert rows(deduplicated, "seq", "value") == [(1, "A"), (3, None), (5, "A")]
    assert rows(
        ops.distinct_until_changed(deduplicated, "key", "seq", "value")
    ) == rows(deduplicated)


@pytest.mark.parametrize("until", [4, 5, 6])
def test_compacted_log_replays_to_same_state(spark, until):
    log = create_changes(
        spark,
        ("a", "1"),
        ("a", "2"),
        ("b", "1"),
        ("b", "DELETE"),
        ("a", "DELETE"),
        ("b", "3"),
    )
    compacted = ops.compact(log, "key", "seq", horizon=5)
    assert rows(compacted, "seq") == [(2,), (5,), (6,)]
    assert rows(ops.latest_state(compacted, "key", "seq", until)) == rows(
        ops.latest_state(log, "key", "seq", until)
    )


def test_lookup_uses_default_for_missing_keys_but_not_stored_nulls(spark):
    state = create_df(
        spark, "key string, status string", [("done", "DONE"), ("damaged", None)]
    )
    lookup_keys = create_df(spark, "key string", zip(["done", "damaged", "new"]))
    result = ops.lookup_with_default(lookup_keys, state, "key", "status")
    assert rows(result) == [("damaged", None), ("done", "DONE"), ("new", "PENDING")]


def test_upsert_applies_latest_update_even_if_null(spark):
    snapshot = create_df(
        spark, SNAPSHOT_SCHEMA, [("a", "old", "h", 1), ("b", "old", "h", 2)]
    )
    updates = create_df(
        spark,
        "key string, seq bigint, value string",
        [("a", 6, None), ("a", 5, "x"), ("c", 7, "new")],
    )
    assert rows(ops.upsert(snapshot, updates, "key", "seq")) == [
        ("a", None, "h", 6, "UPDATED"),
        ("b", "old", "h", 2, "KEPT"),
        ("c", "new", None, 7, "INSERTED"),
    ]


def test_only_first_of_conflicting_conditional_writes_is_applied(spark):
    snapshot = create_df(spark, SNAPSHOT_SCHEMA, [("a", "old", "h", 3)])
    requests = create_df(
        spark,
        REQUEST_SCHEMA,
        [
            ("a", 10, "w", None),
            ("a", 11, "x", 3),
            ("a", 12, "y", 3),
            ("a", 13, "z", 11),
            ("b", 14, None, 0),
        ],
    )

    batch_result = ops.upsert_if_version(snapshot, requests, "key", "seq", "expected")
    assert rows(batch_result.verdicts.where("verdict = 'APPLIED'"), "seq") == [
        (11,),
        (14,),
    ]
    assert rows(batch_result.snapshot) == [("a", "x", "h", 11), ("b", None, None, 14)]

    sequential_result = ops.replay_compare_and_set(
        snapshot, requests, "key", "seq", "expected"
    )
    assert rows(
        sequential_result.verdicts,
        "seq",
        "verdict",
        "found_version",
        "conflicts_before",
    ) == [
        (10, "CONFLICT", 3, 0),
        (11, "APPLIED", 3, 1),
        (12, "CONFLICT", 11, 0),
        (13, "APPLIED", 11, 1),
        (14, "APPLIED", 0, 0),
    ]
    assert rows(sequential_result.snapshot) == [
        ("a", "z", "h", 13),
        ("b", None, None, 14),
    ]


def test_long_compare_and_set_chain_applies_until_first_version_gap(spark):
    requests = spark.range(1, 50_001).selectExpr(
        "'a' AS key", "id AS seq", "'v' AS value", "id - 1 AS expected"
    )
    merged = ops.replay_compare_and_set(
        create_df(spark, SNAPSHOT_SCHEMA, []),
        requests.where("seq != 45000"),
        "key",
        "seq",
        "expected",
    )
    assert rows(merged.snapshot) == [("a", "v", None, 44_999)]


def test_purge_retains_suspended_and_unknown_keys(spark):
    records = create_df(
        spark, "key string", zip(["finished", "finished", "suspended", "unknown"])
    )
    outcomes = create_df(
        spark,
        "key string, status string",
        [("finished", "FINISHED"), ("suspended", "SUSPENDED")],
    )
    retained, purged = ops.purge_terminated(records, outcomes, "key")
    assert (rows(retained), rows(purged)) == (
        [("suspended",), ("unknown",)],
        [("finished",)] * 2,
    )
    assert rows(
        ops.purge_terminated(records, outcomes, "key", terminal={"SUSPENDED"}).purged
    ) == [("suspended",)]

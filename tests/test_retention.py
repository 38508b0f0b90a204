"""Tests for version retention and recovery from retained versions."""

import pytest

from holdfast import operators as ops
from holdfast.errors import ValidationError
from holdfast.functions.times import timestamp_literal
from tests.comparison import get_final_plan, rows
from tests.fleet import at, create_df


def create_versions(spark, *versions):
    return create_df(
        spark,
        "key string, version bigint, payload_id string",
        [("job", n, f"p{n}") for n in versions],
    )


def payloads(spark, **contents):
    records = [
        (payload_id, content, at(index))
        for index, (payload_id, content) in enumerate(contents.items())
    ]
    return create_df(
        spark, "payload_id string, payload binary, written_at timestamp_ntz", records
    )


def test_versions_are_sorted_numerically_and_split_into_retained_and_expired(spark):
    versions_df = create_versions(spark, 10, 9, 11)
    assert rows(
        ops.retain_last_n(versions_df, "key", "version", 2), "version", "recency"
    ) == [(10, 2), (11, 1)]
    assert rows(
        ops.expired_versions(versions_df, "key", "version", 2), "version", "evicted_by"
    ) == [(9, 11)]
    assert rows(ops.version_summary(versions_df, "key", "version", 10)) == [
        ("job", 3, 10, 11, [9, 10, 11])
    ]


def test_small_limit_is_applied_before_shuffle(spark):
    plan = get_final_plan(
        ops.retain_last_n(create_versions(spark, 1, 2, 3), "key", "version", 2)
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_limit_above_window_group_limit_threshold_is_exact(slicing_spark):
    retained_df = ops.retain_last_n(
        create_versions(slicing_spark, *range(1500)), "key", "version", 1200
    )
    assert rows(retained_df, "recency", "version") == [
        (recency, 1500 - recency) for recency in range(1, 1201)
    ]


@pytest.mark.parametrize(
    "operator", [ops.retain_last_n, ops.expired_versions, ops.version_summary]
)
def test_rejects_limit_below_one(spark, operator):
    with pytest.raises(ValueError, match="at least one"):
        operator(create_versions(spark, 1), "key", "version", 0)


def test_recovery_requires_payloads_for_all_retained_versions(spark):
    versions_df = create_versions(spark, 1, 2, 3)
    payloads_df = payloads(spark, p2=b"", p3=b"x")
    assert rows(ops.recovery_points(versions_df, payloads_df, "key", "version", 3)) == [
        ("job", 3, 2, False, None)
    ]
    assert rows(ops.recovery_points(versions_df, payloads_df, "key", "version", 2)) == [
        ("job", 2, 2, True, 3)
    ]


def test_strict_resolution_fails_on_unreadable_payload(spark):
    payloads_df = payloads(spark, p1=b"x", p2=None)
    assert rows(
        ops.resolve_payloads(create_versions(spark, 1), payloads_df, strict=True),
        "payload",
        "resolved",
    ) == [(b"x", True)]
    with pytest.raises(ValidationError, match="p2"):
        ops.resolve_payloads(create_versions(spark, 1, 2), payloads_df, strict=True)


def test_orphaned_payloads_excludes_recent_payloads(spark):
    payloads_df = payloads(spark, p0=b"", p1=b"", p2=b"")
    orphaned_df = ops.orphaned_payloads(
        payloads_df, create_versions(spark, 1), older_than=timestamp_literal(str(at(2)))
    )
    assert rows(orphaned_df, "payload_id") == [("p0",)]

"""Tests for lock ownership, write fencing and heartbeat sessions."""

from datetime import timedelta

import pytest

from holdfast import operators as ops
from holdfast.functions.states import SESSION_TTL, is_held
from tests.comparison import rows
from tests.fleet import at, create_df


def create_lock_log(spark, *states):
    """Build a lock log from (holder, token, address) tuples, spaced 10 sequence numbers and 10 seconds apart."""
    log = [
        ("lock", 10 * index, at(10 * index), *state)
        for index, state in enumerate(states, 1)
    ]
    return create_df(
        spark,
        "resource string, seq bigint, ts timestamp_ntz, holder string, token string, address string",
        log,
    )


def test_new_leader_has_unknown_address_and_released_lock_has_no_owner(spark):
    owner = ops.current_owner(
        create_lock_log(spark, ("A", "a", None)), "resource", "seq"
    )
    assert rows(owner, "holder", "address") == [("A", "unknown")]
    assert (
        rows(
            ops.current_owner(
                create_lock_log(spark, ("A", "a", "host"), (None, "a", "host")),
                "resource",
                "seq",
            )
        )
        == []
    )


def test_reacquiring_released_lock_starts_new_term_without_notifying_watchers(spark):
    log = create_lock_log(
        spark, ("A", "a", "host"), (None, "a", "host"), ("A", "a", "host")
    )
    assert rows(
        ops.distinct_until_changed(
            log, "resource", "seq", ["address", "token"], is_held()
        ),
        "seq",
    ) == [(10,)]
    events = ops.ownership_transitions(log, "resource", "seq")
    assert rows(events, "seq", "event") == [
        (10, "ACQUIRED"),
        (20, "REVOKED"),
        (30, "ACQUIRED"),
    ]
    terms = ops.ownership_terms(log, "resource", "seq")
    assert rows(terms, "term_no", "valid_from", "valid_to") == [
        (1, at(10), at(20)),
        (2, at(30), None),
    ]


def test_handover_emits_revoked_and_acquired_but_confirmation_emits_no_event(spark):
    log = create_lock_log(
        spark,
        ("A", "a", "unknown"),
        ("A", "a", "first"),
        ("A", "a", "second"),
        ("A", "a", None),
        ("B", "b", None),
    )
    events = ops.ownership_transitions(log, "resource", "seq")
    assert rows(events, "seq", "event", "holder") == [
        (10, "ACQUIRED", "A"),
        (50, "ACQUIRED", "B"),
        (50, "REVOKED", "A"),
    ]
    terms = ops.ownership_terms(log, "resource", "seq")
    assert rows(terms, "holder", "confirmed_at", "address") == [
        ("A", at(20), "second"),
        ("B", None, "unknown"),
    ]


def test_fencing_accepts_only_token_valid_at_write_time(spark):
    log = create_lock_log(
        spark, ("A", "a", None), ("B", "b", None), (None, "b", None), ("C", None, None)
    )
    attempts = {
        (5, "a"): "NO_OWNER",
        (10, "a"): "ACCEPTED",
        (15, "b"): "STALE_TOKEN",
        (20, "a"): "STALE_TOKEN",
        (25, "b"): "ACCEPTED",
        (35, "b"): "NO_OWNER",
        (45, None): "STALE_TOKEN",
    }
    writes = create_df(
        spark,
        "resource string, seq bigint, token string",
        [("lock", *attempt) for attempt in attempts],
    )
    fenced = ops.fence_writes(writes, log, "resource", "seq")
    assert {
        (seq, token): verdict
        for seq, token, verdict in rows(fenced, "seq", "token", "verdict")
    } == attempts


def test_gap_equal_to_ttl_continues_session(spark):
    heartbeats = create_df(
        spark,
        "holder string, ts timestamp_ntz",
        [("A", at(second)) for second in (0, 9, 9, 19, 29.000001)],
    )
    assert rows(
        ops.heartbeat_sessions(heartbeats, "holder", "ts", SESSION_TTL),
        "started_at",
        "expires_at",
        "beats",
    ) == [
        (at(0), at(29), 3),
        (at(29.000001), at(39.000001), 1),
    ]
    with pytest.raises(ValueError, match="positive"):
        ops.heartbeat_sessions(heartbeats, "holder", "ts", timedelta(0))


def test_stop_event_ends_session_unless_already_expired(spark):
    events = [(0, False), (5, False), (5, True), (6, False), (17, True)]
    calls = create_df(
        spark,
        "holder string, ts timestamp_ntz, stop boolean",
        [("A", at(s), stop) for s, stop in events],
    )
    sessions = ops.stoppable_sessions(calls, "holder", "ts", "stop", SESSION_TTL)
    assert rows(sessions, "started_at", "beats", "stopped_at") == [
        (at(0), 2, at(5)),
        (at(6), 1, None),
    ]

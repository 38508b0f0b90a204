"""Test query edge cases on small inputs against hand-computed results."""

import pytest

from holdfast import jobs, plans
from tests.comparison import rows
from tests.fleet import (
    JOB_A,
    JOB_B,
    JOB_C,
    at,
    make_heartbeats,
    make_log_rows,
    write_tables,
)

HOUR, DAY, MICROS = 3600, 86_400, 1_000_000


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects its rows.

    `ha_clusters` defaults to a single cluster with the default layout.
    """
    return lambda query, **tables: rows(
        query(
            spark,
            write_tables(tmp_path, **{"ha_clusters": [{"cluster_id": 1}]} | tables),
        )
    )


def make_kv_snapshot(entries):
    return [
        {"path": f"app/{key}", "value": value, "modify_index": 0}
        for key, value in entries.items()
    ]


def log(columns, *records, **common_fields):
    """Build log rows from tuples of `columns`, with `ts` in seconds. Duplicate the first row to simulate redelivery."""
    row_dicts = [dict(zip(columns.split(), values, strict=True)) for values in records]
    log_rows = make_log_rows(
        *[r | {"ts": at(r["ts"])} if "ts" in r else r for r in row_dicts],
        **common_fields,
    )
    return [*log_rows, log_rows[0]]


def test_failover_plan_selects_first_applicable_action(run):
    # Each case is (status, graph, checkpoints, counter, expected row). Cases combine faults to test action precedence.
    cases = [
        ("done", "lost", {1: "lost"}, "x", ("done", None, "BAD_STATUS", None)),
        (None, "ok", {}, "1", (None, 1, "BAD_STATUS", None)),
        ("DONE", "lost", {1: "lost"}, "x", ("DONE", None, "SKIP", None)),
        ("RUNNING", "null", {1: "lost"}, "x", ("RUNNING", None, "BAD_GRAPH", None)),
        (
            "RUNNING",
            "ok",
            {1: "null", 2: "ok"},
            "x",
            ("RUNNING", None, "BAD_CHECKPOINT", None),
        ),
        ("RUNNING", "ok", {2: "ok"}, "9" * 19, ("RUNNING", None, "BAD_COUNTER", None)),
        ("PENDING", "ok", {9: "ok", 10: "ok"}, "011", ("PENDING", 11, "RESTORE", 10)),
    ]
    entries = {f"jobgraphs/{JOB_A}": "ok", f"jobstatus/{JOB_B}": "RUNNING"}
    for index, (status, graph, checkpoints, counter, _) in enumerate(cases):
        job = f"{index}".ljust(32, "f")
        entries |= {
            f"jobstatus/{job}": status,
            f"jobgraphs/{job}": graph,
            f"checkpoint-counter/{job}": counter,
        }
        entries |= {
            f"checkpoints/{job}{version}": file for version, file in checkpoints.items()
        }
    files = [{"file_path": "ok", "content": b""}, {"file_path": "null"}]
    plan = run(
        jobs.cluster_failover_plan,
        kv_snapshot=make_kv_snapshot(entries),
        stored_files=files,
    )
    assert [row[2:] for row in plan] == [
        *[case[-1] for case in cases],
        ("PENDING", 0, "START_FRESH", None),
    ]


def test_delete_keys_permanently_removes_only_exact_matches_after_snapshot(run):
    snapshot = [{"path": path, "modify_index": 1} for path in ("old", "a", "a/b", "c")]
    changes = log(
        "op path",
        ("DELETE", "old"),
        ("DELETE", "a"),
        ("PUT", "a"),
        ("delete", "c"),
        ("DELETE", "absent"),
    )
    assert run(plans.delete_keys, kv_snapshot=snapshot, kv_changes=changes) == [
        (p, None, 1, None) for p in ("a/b", "c", "old")
    ]


def test_leader_directory_lists_held_locks_with_nulls_for_malformed_values(run):
    values = {
        "dispatcher": "host:1 t",
        "rest_server": "unknown u",
        f"{JOB_A}job_manager": "too many parts",
    }
    locks = [
        entry | {"holder": "H"}
        for entry in make_kv_snapshot(
            {f"leader/{role}_lock": value for role, value in values.items()}
        )
    ]
    assert run(
        plans.leader_directory,
        kv_snapshot=locks
        + make_kv_snapshot({"leader/resource_manager_lock": "vacant t"}),
    ) == [
        (1, "dispatcher", None, "H", "host:1", "t", True),
        (1, "job_manager", JOB_A, "H", None, None, False),
        (1, "rest_server", None, "H", "unknown", "u", False),
    ]


def test_value_period_ends_on_delete_or_change_and_distinguishes_null_from_empty(run):
    changes = log(
        "op value",
        ("PUT", None),
        ("CAS", None),
        ("PUT", ""),
        ("DELETE", ""),
        ("PUT", ""),
        path="k",
    )
    assert run(plans.key_value_history, kv_changes=changes) == [
        ("k", None, 1, at(1), 3, at(3), 2, "OVERWRITE"),
        ("k", "", 3, at(3), 4, at(4), 1, "DELETE"),
        ("k", "", 5, at(5), None, None, 1, None),
    ]


def test_state_as_of_counts_writes_from_last_delete_to_inclusive_cutoff(run):
    events = [
        ("PUT", "k", 0),
        ("DELETE", "k", 1),
        ("PUT", "k", 3 * DAY),
        ("PUT", "k", 2),
        ("DELETE", "k", 3 * DAY + 1e-6),
    ]
    changes = log("op path ts", *events, ("DELETE", "gone", 0), value="v")
    assert run(plans.state_as_of, kv_changes=changes) == [("k", "v", None, 4, 3, 2)]


def test_snapshot_diff_reports_only_net_changes(run):
    old = [("PUT", path, None, 2 * DAY) for path in ("changed", "removed", "back")]
    new = [
        ("PUT", "changed", ""),
        ("DELETE", "removed", "x"),
        ("PUT", "back", "x"),
        ("PUT", "back", None),
    ]
    new += [("PUT", "added", None), ("PUT", "brief", "x"), ("DELETE", "brief", None)]
    changes = log(
        "op path value ts",
        *old,
        *[(*event, 4 * DAY) for event in new],
        ("PUT", "late", "x", 4 * DAY + 1),
    )
    assert run(plans.snapshot_diff, kv_changes=changes) == [
        ("added", "ADDED", None, None),
        ("changed", "CHANGED", None, ""),
        ("removed", "REMOVED", None, None),
    ]


def test_reconciliation_reports_first_mismatch_and_ignores_changes_after_snapshot(run):
    paths = ["deleted", "lacking", "index", "value", "same", "later"]
    changes = log(
        "op path", *[("DELETE" if path == "deleted" else "PUT", path) for path in paths]
    )
    entries = [
        ("deleted", "x", 0),
        ("index", "x", 2),
        ("value", "", 4),
        ("same", None, 5),
    ]
    snapshot = [
        {"path": path, "value": value, "modify_index": index}
        for path, value, index in entries
    ]
    assert run(
        plans.snapshot_reconciliation, kv_snapshot=snapshot, kv_changes=changes
    ) == [
        ("deleted", "ONLY_IN_SNAPSHOT", "x", 0, None, None),
        ("index", "INDEX_DIFFERS", "x", 2, None, 3),
        ("lacking", "ONLY_IN_LOG", None, None, None, 2),
        ("value", "VALUE_DIFFERS", "", 4, None, 4),
    ]


def test_namespace_usage_counts_empty_segments_trailing_slashes_and_utf8_bytes(run):
    snapshot = [
        {"path": "a//b", "value": "é", "modify_index": 1, "holder": "H"},
        {"path": "a/", "modify_index": 2},
        {"path": "top", "value": "x", "modify_index": 3},
    ]
    assert run(plans.namespace_usage, kv_snapshot=snapshot) == [
        ("", 0, 3, 1, 1, 3, 3),
        ("a/", 1, 2, 1, 1, 2, 2),
        ("a//", 2, 1, 1, 1, 2, 1),
    ]


def test_live_key_counts_fill_empty_hours_and_ignore_overwrites_and_noop_deletes(run):
    events = [
        ("DELETE", "a", 0),
        ("PUT", "a", 1),
        ("PUT", "a", 2),
        ("PUT", "b", 3),
        ("DELETE", "a", 2 * HOUR),
    ]
    assert run(plans.live_key_counts, kv_changes=log("op path ts", *events)) == [
        (at(0), 2, 0, 2),
        (at(HOUR), 0, 0, 2),
        (at(2 * HOUR), 0, 1, 1),
    ]


def test_row_is_late_only_after_ten_minutes_and_arrival_ties_are_not_out_of_order(run):
    changes = log(
        "ts received_at", (0, at(601)), (0, at(600)), (700, at(600)), path="k"
    )
    assert run(plans.feed_delivery_audit, kv_changes=changes) == [
        ("kv_changes", at(0).date(), 4, 3, 1, 1, 601 * MICROS)
    ]


def test_checkpoint_id_gap_of_any_size_is_one_row_with_earliest_timestamps(run):
    completed = log(
        "checkpoint_id ts", (2**40, 9), (9, 1), (10, 5), (10, 3), job_id="j"
    )
    assert run(plans.checkpoint_id_gaps, completed_checkpoints=completed) == [
        ("j", 11, 2**40 - 1, 2**40 - 11, at(3), at(9))
    ]


def test_rollup_keeps_null_cluster_and_excludes_negative_durations(run):
    completed = log(
        "cluster_id job_id state_bytes ts",
        (1, "a", 5, 11),
        (1, "a", None, 13),
        (None, "b", 2, 9),
        triggered_at=at(10),
    )
    day = at(0).date()
    assert run(plans.checkpoint_health_rollup, completed_checkpoints=completed) == [
        ("CLUSTER", None, None, 1, 1, 2, None, None),
        ("CLUSTER", 1, None, 2, 1, 5, MICROS, 3 * MICROS),
        ("CLUSTER_DAY", None, day, 1, 1, 2, None, None),
        ("CLUSTER_DAY", 1, day, 2, 1, 5, MICROS, 3 * MICROS),
        ("FLEET", None, None, 3, 2, 7, MICROS, 3 * MICROS),
    ]


def test_reissued_ids_are_detected_only_within_one_counter_lifetime(run):
    next_op = ("NEXT", None, None)
    events = [
        next_op,
        next_op,
        ("SET", 1, None),
        ("SHUTDOWN", None, "SUSPENDED"),
        next_op,
        ("SHUTDOWN", None, "FAILED"),
        next_op,
    ]
    assert run(
        plans.reissued_ids,
        counter_calls=log("op set_to job_status", *events, job_id="j"),
    ) == [("j", 1, 1, 2, 2, 5)]


def test_counter_is_stale_if_missing_unreadable_or_not_above_latest_id(run):
    healthy_job = "d" * 32
    entries = {
        f"checkpoints/{job}{version}": "f"
        for job in (JOB_A, JOB_B, JOB_C, healthy_job)
        for version in (9, 10)
    }
    entries |= {
        f"checkpoint-counter/{job}": value
        for job, value in [(JOB_B, "-1"), (JOB_C, "10"), (healthy_job, "11")]
    }
    assert run(plans.stale_counters, kv_snapshot=make_kv_snapshot(entries)) == [
        (1, JOB_A, 10, 0, "NO_COUNTER"),
        (1, JOB_B, 10, None, "UNREADABLE"),
        (1, JOB_C, 10, 10, "BEHIND"),
    ]


def test_lexicographic_restore_is_wrong_only_when_shorter_id_sorts_last(run):
    keys = [
        f"{JOB_A}9",
        f"{JOB_A}10",
        f"{JOB_A}11",
        f"{JOB_A}099",
        f"{JOB_B}1",
        f"{JOB_B}10",
    ]
    assert run(
        plans.text_order_restores,
        kv_snapshot=make_kv_snapshot({f"checkpoints/{key}": None for key in keys}),
    ) == [(1, JOB_A, 11, 9, 2)]


def test_retention_trim_applies_per_cluster_limits_to_shared_folder(run):
    clusters = [
        {"cluster_id": cluster_id, "max_retained": limit}
        for cluster_id, limit in enumerate([0, None, 2])
    ]
    snapshot = make_kv_snapshot(
        {f"checkpoints/{JOB_A}{version}": f"f{version}" for version in (8, 9, 10)}
    )
    trimmed = run(
        plans.retention_trim,
        ha_clusters=clusters,
        kv_snapshot=snapshot,
        stored_files=[{"file_path": "f9", "size_bytes": 4}],
    )
    assert trimmed == [
        (1, JOB_A, 8, 3, f"app/checkpoints/{JOB_A}8", "f8", None),
        (1, JOB_A, 9, 2, f"app/checkpoints/{JOB_A}9", "f9", 4),
        (2, JOB_A, 8, 3, f"app/checkpoints/{JOB_A}8", "f8", None),
    ]


def test_cost_curve_uses_latest_record_per_checkpoint_and_excludes_unknown_jobs(run):
    events = [
        ("a", 10, 100),
        ("a", 9, 1),
        ("a", 10, 20),
        ("b", 1, None),
        ("unknown", 1, 7),
    ]
    catalog = [{"job_id": job, "cluster_id": 1} for job in "ab"]
    curve = run(
        plans.retention_cost_curve,
        completed_checkpoints=log("job_id checkpoint_id state_bytes", *events),
        job_catalog=catalog,
    )
    assert curve == [
        (1, 1, 2, 20, 1),
        *[(1, limit, 3, 21, 0) for limit in range(2, 11)],
    ]


def test_subtask_state_skew_uses_only_latest_checkpoint(run):
    states = [
        None,
        {"operator_id": "op", "subtask_bytes": [None, 6, 0, 6]},
        {"operator_id": None, "subtask_bytes": None},
    ]
    events = [("a", 2, states), ("a", 1, states[1:]), ("b", 1, states), ("b", 1, [])]
    assert run(
        plans.subtask_state_skew,
        completed_checkpoints=log("job_id checkpoint_id operator_states", *events),
    ) == [
        ("a", 1, 2, "op", 4, 12, 1, 2.0),
        ("a", 2, 2, None, 0, 0, None, None),
    ]


def test_restore_point_requires_fencing_token_of_lock_held_as_of_checkpoint(run):
    locks = log("seq holder", (2, "H"), (4, None), resource="a", token="t")
    events = [
        ("a", 1, "t"),
        ("a", 2, "t"),
        ("a", 3, None),
        ("a", 4, "t"),
        ("b", 7, "t"),
    ]
    completed = log("job_id checkpoint_id token", *events)
    assert run(
        plans.fenced_restore_points, leader_log=locks, completed_checkpoints=completed
    ) == [
        ("a", 4, 2, 3, 2),
        ("b", 7, None, 1, 1),
    ]


def test_availability_splits_at_midnight_and_final_vacancy_has_zero_duration(run):
    events = [
        ("a", None, None, DAY - 4),
        ("a", "H", "unknown", DAY - 3),
        ("a", "H", "host", DAY - 1),
        ("b", None, None, 2 * DAY + 5),
    ]
    assert run(
        plans.leader_availability_daily,
        leader_log=log("resource holder address ts", *events),
    ) == [
        ("a", at(0).date(), MICROS, 2 * MICROS, MICROS, 0.25),
        ("a", at(DAY).date(), DAY * MICROS, 0, 0, 1.0),
        ("a", at(2 * DAY).date(), 5 * MICROS, 0, 0, 1.0),
    ]


def test_four_acquisitions_within_five_minutes_inclusive_count_as_flapping(run):
    def make_lock_events(resource, last_ts):
        events = [
            ("A", None, 0),
            ("A", None, 1),
            ("A", "t", 2),
            (None, "t", 3),
            ("A", "t", 4),
            ("B", "t", last_ts),
        ]
        return [(resource, *event) for event in events]

    locks = log(
        "resource holder token ts",
        *make_lock_events("a", 300),
        *make_lock_events("b", 301),
    )
    assert run(plans.leader_flapping, leader_log=locks) == [("a", 4, 4, at(300), 2)]


def test_leadership_without_session_merges_overlapping_heartbeat_intervals(run):
    locks = log("holder ts", ("A", 0), ("B", 30), (None, 32), resource="r")
    heartbeats = make_heartbeats("A", 0, 5, 25) + make_heartbeats("B", 30, ok=False)
    assert run(
        plans.leadership_without_session, leader_log=locks, heartbeats=heartbeats
    ) == [
        ("r", "A", 30 * MICROS, 10 * MICROS, at(15)),
        ("r", "B", 2 * MICROS, 2 * MICROS, at(30)),
    ]


def test_session_lapse_affects_locks_held_at_expiry(run):
    events = [
        ("a", "A", 20),
        ("a", None, 25),
        ("a", "A", 26),
        ("a", "B", 30),
        ("b", "A", 0),
        ("c", "A", 0),
        ("c", "B", 20),
    ]
    heartbeats = make_heartbeats("A", 0, 10) + make_heartbeats("B", 21)
    assert run(
        plans.session_lapse_impact,
        leader_log=log("resource holder ts", *events),
        heartbeats=heartbeats,
    ) == [
        ("A", at(20), "a", at(25), "B"),
        ("A", at(20), "b", None, None),
    ]


def test_split_brain_detects_nested_token_range_containing_no_outer_token_calls(run):
    calls = log(
        "token", *zip(["old", "new", "new", None, "old", "next"]), job_id="j", op="NEXT"
    )
    assert run(plans.split_brain_overlaps, counter_calls=calls) == [
        ("j", "old", "new", 2, 3, 0, 2)
    ]


def test_live_holder_interval_continues_when_one_session_ends_as_another_starts(run):
    heartbeats = [
        heartbeat
        for holder, *seconds in [("A", 0, 5), ("B", 15), ("C", 20, 40)]
        for heartbeat in make_heartbeats(holder, *seconds, cluster_id=1)
    ]
    assert run(
        plans.live_holder_timeline,
        heartbeats=heartbeats + make_heartbeats("no cluster", 0),
    ) == [
        (1, at(0), at(20), 1),
        (1, at(20), at(25), 2),
        (1, at(25), at(30), 1),
        (1, at(40), at(50), 1),
    ]


def test_checkpoint_is_reported_unless_as_of_status_is_running(run):
    calls = log(
        "seq op", (2, "RUNNING"), (3, "GET"), (4, "DONE"), (5, "CLEAR"), job_id="j"
    )
    completed = log("checkpoint_id", *zip(range(5)), job_id="j")
    assert run(
        plans.status_at_checkpoint, status_calls=calls, completed_checkpoints=completed
    ) == [
        (1, "j", 0, "PENDING", None),
        (4, "j", 3, "DONE", 4),
        (5, "j", 4, "PENDING", 5),
    ]


def test_job_run_periods_allow_negative_durations_and_open_ended_runs(run):
    events = [
        ("DONE", "A", 0),
        ("RUNNING", "A", 9),
        ("GET", "B", 9),
        ("RUNNING", None, 9),
        ("CLEAR", "B", 7),
        ("RUNNING", None, 20),
    ]
    assert run(
        plans.job_run_periods, status_calls=log("op holder ts", *events, job_id="j")
    ) == [
        ("j", 1, at(9), 1, 1, "CLEAR", at(7), -2 * MICROS),
        ("j", 2, at(20), 0, 0, None, None, None),
    ]


def test_call_is_confirmed_by_matching_write_within_one_minute_inclusive(run):
    path = f"app/checkpoint-counter/{JOB_A}"
    events = [
        (JOB_A, 5, 39),
        (JOB_A, 5, 40),
        (JOB_A, 5, 160),
        (JOB_A, 6, 100),
        (JOB_B, 5, 100),
        (JOB_A, None, 0),
    ]
    calls = log("job_id set_to ts", *events, op="SET")
    changes = log("op value ts", ("CAS", "5", 100), ("DELETE", "6", 100), path=path)
    catalog = [{"job_id": JOB_A, "cluster_id": 1}]
    assert run(
        plans.silent_write_failures,
        counter_calls=calls,
        kv_changes=changes,
        job_catalog=catalog,
    ) == [
        ("counter", 1, JOB_A, at(39), path, "NOT_STORED"),
        ("counter", 4, JOB_A, at(100), path, "NOT_STORED"),
        ("counter", 5, JOB_B, at(100), None, "NO_LAYOUT"),
    ]

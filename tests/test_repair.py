"""Tests for repairing a corrupted store. All corruption in these tests is synthetic."""

import pytest

from holdfast.jobs import store_repair_run
from holdfast.jobs.recovery import plan_failover
from holdfast.operators import cluster_layouts
from holdfast.plans.keys import find_stale_counters
from holdfast.plans.storage import find_broken_files
from holdfast.plans.views import checkpoint_keys
from holdfast.sources.inputs import read_table
from tests.comparison import rows
from tests.fleet import (
    JOB_A,
    JOB_B,
    JOB_C,
    at,
    make_heartbeats,
    make_log_rows,
    generate_messy_fleet,
    write_tables,
)


@pytest.fixture
def damaged():
    def make_entry(path, value, modify_index=0, holder=None):
        return {
            "path": f"app/{path}",
            "value": value,
            "modify_index": modify_index,
            "holder": holder,
        }

    def make_change(path, value, op="PUT", **extra_fields):
        return {"path": f"app/{path}", "value": value, "op": op, **extra_fields}

    return {
        "ha_clusters": [{"cluster_id": 1}],
        "job_catalog": [{"job_id": JOB_B, "cluster_id": 1, "last_status": "FAILED"}],
        "kv_changes": make_log_rows(
            make_change(f"jobgraphs/{JOB_A}", "vault://good"),
            make_change(f"jobstatus/{JOB_A}", "RUNNING"),
            make_change(f"checkpoints/{JOB_A}3", None, "DELETE"),
            make_change(f"jobgraphs/{JOB_B}", "vault://good"),
            make_change(f"jobgraphs/{JOB_B}", "vault://lost"),
            make_change("note", "older than the dump's entry"),
            make_change(
                "leader/rest_server_lock", "host t", holder="alive", ts=at(100)
            ),
            make_change("future", "after the dump"),
        ),
        "kv_snapshot": [
            make_entry(f"jobstatus/{JOB_A}", "RUN", 2),
            make_entry(f"jobstatus/{JOB_B}", None),
            make_entry(f"jobgraphs/{JOB_B}", "vault://lost", 5),
            make_entry(f"checkpoints/{JOB_A}3", "vault://good"),
            make_entry(f"checkpoints/{JOB_A}4", "vault://good"),
            make_entry(f"checkpoints/{JOB_A}5", "vault://unreadable"),
            make_entry(f"checkpoint-counter/{JOB_C}", "1e3"),
            make_entry("note", "kept", 7),
            make_entry("leader/rest_server_lock", "host t", 7, "alive"),
            make_entry("leader/dispatcher_lock", "host t", holder="lapsed"),
            make_entry("leader/resource_manager_lock", "host t", holder="stopped"),
        ],
        "stored_files": [
            {"file_path": "vault://good", "content": b"x"},
            {"file_path": "vault://unreadable"},
        ],
        "completed_checkpoints": make_log_rows({"job_id": JOB_A, "checkpoint_id": 5}),
        "heartbeats": [
            *make_heartbeats("alive", 90),
            *make_heartbeats("lapsed", 89),
            *make_heartbeats("stopped", 95),
            *make_heartbeats("stopped", 96, op="DESTROY"),
        ],
    }


def test_repair_fixes_each_corruption_type_and_is_idempotent(
    spark, tmp_path, out, damaged
):
    repairs = store_repair_run(
        spark, write_tables(tmp_path / "damaged", **damaged), out.location
    )
    assert rows(repairs, "path", "repair", "new_value", "new_holder") == [
        (f"app/checkpoint-counter/{JOB_A}", "ADVANCED_COUNTER", "6", None),
        (f"app/checkpoint-counter/{JOB_C}", "ADVANCED_COUNTER", "0", None),
        (f"app/checkpoints/{JOB_A}3", "REMOVED_LEFTOVER", None, None),
        (f"app/checkpoints/{JOB_A}5", "DROPPED_POINTER", None, None),
        (f"app/jobgraphs/{JOB_A}", "RESTORED_KEY", "vault://good", None),
        (f"app/jobgraphs/{JOB_B}", "REPOINTED", "vault://good", None),
        (f"app/jobstatus/{JOB_A}", "RESTORED_VALUE", "RUNNING", None),
        (f"app/jobstatus/{JOB_B}", "RESET_STATUS", "DONE", None),
        ("app/leader/dispatcher_lock", "RELEASED_LOCK", "", None),
        ("app/leader/resource_manager_lock", "RELEASED_LOCK", "", None),
    ]
    repaired = damaged | {
        "kv_snapshot": out.table("snapshot").read().toArrow().to_pylist()
    }
    assert (
        rows(store_repair_run(spark, write_tables(tmp_path / "repaired", **repaired)))
        == []
    )


def test_every_job_in_repaired_sample_can_restart(spark, sample_dir, out):
    data_dir = sample_dir(0.01)
    layouts = cluster_layouts(read_table(spark, data_dir, "ha_clusters"))
    snapshot = read_table(spark, data_dir, "kv_snapshot")
    files = read_table(spark, data_dir, "stored_files")
    assert (
        not plan_failover(snapshot, layouts, files)
        .where("action LIKE 'BAD%'")
        .isEmpty()
    )
    store_repair_run(spark, data_dir, out.location)
    repaired = out.table("snapshot").read()
    assert plan_failover(repaired, layouts, files).where("action LIKE 'BAD%'").isEmpty()
    assert find_stale_counters(repaired, layouts).isEmpty()
    broken_files = find_broken_files(files)
    assert (
        not checkpoint_keys(snapshot, layouts).join(broken_files, "file_path").isEmpty()
    )
    assert checkpoint_keys(repaired, layouts).join(broken_files, "file_path").isEmpty()
    jobs_before, jobs_after, lost_job_keys = (
        set(rows(jobs, "cluster_id", "job_id"))
        for jobs in (
            plan_failover(snapshot, layouts, files),
            plan_failover(repaired, layouts, files),
            out.table("lost_jobs").read(),
        )
    )
    assert (
        lost_job_keys
        and jobs_before - jobs_after <= lost_job_keys
        and lost_job_keys.isdisjoint(jobs_after)
    )


def test_repair_drops_broken_reference_chains_and_does_not_restore_deleted_pointers(
    spark, tmp_path, out
):
    graph_path = f"app/jobgraphs/{JOB_A}"
    checkpoint_prefix = f"app/checkpoints/{JOB_A}"
    entries = {
        graph_path: "vault://lost",
        f"{checkpoint_prefix}1": "vault://good",
        f"{checkpoint_prefix}2": "vault://broken",
    }
    data_dir = write_tables(
        tmp_path,
        ha_clusters=[{"cluster_id": 1}],
        kv_changes=make_log_rows(
            {"value": "vault://good"},
            {"op": "DELETE"},
            {"value": "vault://lost"},
            op="PUT",
            path=graph_path,
        ),
        kv_snapshot=[
            {"path": path, "value": value, "modify_index": 3}
            for path, value in entries.items()
        ],
        stored_files=[
            {"file_path": "vault://good", "content": b"x"},
            {"file_path": "vault://broken", "content": b"x", "refs": ["vault://state"]},
            {"file_path": "vault://state", "refs": ["vault://lost"]},
        ],
    )
    dropped = store_repair_run(spark, data_dir, out.location).where(
        "repair = 'DROPPED_POINTER'"
    )
    assert rows(dropped, "path") == [(f"{checkpoint_prefix}2",), (graph_path,)]
    assert rows(out.table("lost_jobs").read()) == [(1, JOB_A, "DROPPED_POINTER", 1)]


def test_replaying_repairs_on_messy_snapshot_reproduces_repaired_snapshot(
    spark, tmp_path, out
):
    fleet = generate_messy_fleet(seed=5)
    store = {
        entry["path"]: (entry["value"], entry["holder"])
        for entry in fleet["kv_snapshot"]
    }
    for repair in store_repair_run(
        spark, write_tables(tmp_path, **fleet), out.location
    ).collect():
        assert store.pop(repair.path, (None, None)) == (
            repair.old_value,
            repair.old_holder,
        )
        if repair.repair not in ("REMOVED_LEFTOVER", "DROPPED_POINTER"):
            store[repair.path] = (repair.new_value, repair.new_holder)
    assert rows(out.table("snapshot").read(), "path", "value", "holder") == [
        (path, *store[path]) for path in sorted(store)
    ]

"""Tests for batch job side outputs, recovery after interruption, idempotency and strict mode."""

from datetime import datetime

import pytest

from holdfast import jobs
from holdfast.errors import ValidationError
from holdfast.jobs.checkpoint_store import add_checkpoints
from holdfast.jobs.graph_store import apply_graph_calls
from holdfast.jobs.histories import (
    load_lock_states,
    load_session_calls,
    read_sessions,
    read_terms,
)
from holdfast.jobs.merges import (
    merge_change_batch,
    merged_entries_table,
    seed_from_snapshot,
)
from holdfast.operators import orphaned_payloads
from holdfast.sources.inputs import read_table
from holdfast.sources.payloads import PayloadStore
from tests.comparison import assert_matches_sql, rows
from tests.damage import data_file, garble, rewrite_file
from tests.fleet import (
    JOB_A,
    JOB_B,
    at,
    make_heartbeats,
    create_df,
    make_log_rows,
    generate_messy_fleet,
    write_tables,
)
from tests.interruption import Stopped, stop_at


@pytest.fixture(scope="module")
def messy(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_fleet(seed=4)
    )


def interrupt_and_resume(
    job, spark, data_dir, out, table, write_number, check_partial_state=lambda: None
):
    with stop_at(table, write_number), pytest.raises(Stopped):
        job(spark, data_dir, out.location)
    check_partial_state()
    assert_matches_sql(job(spark, data_dir, out.location), job, data_dir)


def assert_unique(df, column):
    assert df.count() == df.select(column).distinct().count() > 0


@pytest.mark.parametrize("job", [jobs.checkpoint_store_run, jobs.job_graph_store_run])
@pytest.mark.parametrize(
    ("table", "write"), [("payloads", 2), ("manifest", 2), ("evictions", 1)]
)
def test_interrupted_store_has_no_dangling_pointers_and_rerun_removes_orphans(
    spark, messy, out, job, table, write
):
    def assert_no_dangling_pointers():
        store = PayloadStore(spark, out.path("store"))
        assert (
            store.manifest.read()
            .join(store.payloads.read(), "payload_id", "left_anti")
            .isEmpty()
        )

    interrupt_and_resume(
        job, spark, messy, out, table, write, assert_no_dangling_pointers
    )
    store = PayloadStore(spark, out.path("store"))
    assert_unique(store.payloads.read(), "payload_id")
    assert orphaned_payloads(store.payloads.read(), store.manifest.read()).isEmpty()


def test_counter_run_interrupted_after_writing_ids_assigns_no_duplicates(
    spark, messy, out
):
    interrupt_and_resume(jobs.checkpoint_counter_run, spark, messy, out, "counters", 2)
    assert_unique(out.table("ids").read(), "seq")


def test_interrupted_merge_resumes_from_incomplete_day(spark, messy, out):
    interrupt_and_resume(
        jobs.incremental_snapshot_merge, spark, messy, out, "entries", 3
    )


def test_retirement_publishes_keys_before_files_and_completes_on_rerun(
    spark, messy, out
):
    def assert_only_keys_deleted():
        assert out.table("snapshot").exists() and not out.table("files").exists()

    interrupt_and_resume(
        jobs.job_retirement_run, spark, messy, out, "files", 1, assert_only_keys_deleted
    )
    deleted = out.table("deleted").read()
    deleted_paths = deleted.where("what = 'key'").select("path").distinct()
    snapshot_paths = rows(read_table(spark, messy, "kv_snapshot"), "path")
    assert (
        rows(out.table("snapshot").read().select("path").union(deleted_paths))
        == snapshot_paths
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(jobs.leader_history_run, "terms"), (jobs.session_tracking_run, "sessions")],
)
def test_history_job_resumes_when_interrupted_after_archiving_a_day(
    spark, tmp_path, out, job, table
):
    late_arrival = {"received_at": at(86_400)}
    data_dir = write_tables(
        tmp_path,
        leader_log=make_log_rows(
            {"holder": "A"},
            {"holder": "B", **late_arrival},
            {"holder": "A"},
            resource="lock",
        ),
        heartbeats=make_heartbeats("A", 0, 18)
        + make_heartbeats("A", 9, **late_arrival),
    )
    interrupt_and_resume(job, spark, data_dir, out, table, 2)
    assert_matches_sql(job(spark, data_dir, out.location), job, data_dir)


def test_late_lock_state_splits_term_and_renumbers_later_terms(spark, tmp_path, out):
    states = make_log_rows(
        *[{"holder": holder} for holder in ["Z", "A", None, "A", "B"]], resource="lock"
    )
    log = read_table(spark, write_tables(tmp_path, leader_log=states), "leader_log")
    load_lock_states(out, log.where("seq != 3"), "first")
    assert rows(read_terms(out), "term_no", "start_seq") == [(1, 1), (2, 2), (3, 5)]
    load_lock_states(out, log.where("seq = 3"), "late")
    assert rows(read_terms(out), "term_no", "start_seq") == [
        (1, 1),
        (2, 2),
        (3, 4),
        (4, 5),
    ]


def test_open_session_lapses_when_any_later_call_advances_event_time(
    spark, tmp_path, out
):
    calls = read_table(
        spark,
        write_tables(
            tmp_path,
            heartbeats=make_heartbeats("A", 0) + make_heartbeats("B", 60, ok=False),
        ),
        "heartbeats",
    )
    load_session_calls(out, calls.where("ok"), "first")
    assert rows(read_sessions(out), "end_reason") == [("OPEN",)]
    load_session_calls(out, calls.where("NOT ok"), "second")
    assert rows(read_sessions(out), "end_reason") == [("LAPSED",)]
    assert rows(out.table("errors").read(), "holder") == [("B",)]


def test_checkpoint_store_retains_most_recently_added_regardless_of_batch_order(
    spark, tmp_path, out
):
    log_rows = make_log_rows(
        *[
            {"checkpoint_id": n, "state_bytes": size}
            for size, n in enumerate([7, 9, 8, 7])
        ],
        job_id=JOB_A,
    )
    completed = read_table(
        spark,
        write_tables(tmp_path, completed_checkpoints=log_rows),
        "completed_checkpoints",
    )
    limits = create_df(spark, "job_id string, retention int", [(JOB_A, 2)])
    for batch_filter in ["seq = 4", "seq < 4"]:
        add_checkpoints(
            PayloadStore(spark, out.location), completed.where(batch_filter), limits
        )
    assert rows(
        PayloadStore(spark, out.location).read(),
        "recency",
        "checkpoint_id",
        "state_bytes",
    ) == [
        (1, 7, 3),
        (2, 8, 2),
    ]


def test_late_put_does_not_restore_removed_graph_or_affect_identical_graph(
    spark, tmp_path, out
):
    put = {"op": "PUT", "graph": b"plan"}
    log_rows = make_log_rows(
        {"job_id": JOB_A, **put},
        {"job_id": JOB_B, **put},
        {"job_id": JOB_A, "op": "REMOVE"},
    )
    calls = read_table(
        spark, write_tables(tmp_path, graph_calls=log_rows), "graph_calls"
    )
    apply_graph_calls(out, calls.where("seq > 1"))
    apply_graph_calls(out, calls.where("seq < 3"))
    assert rows(PayloadStore(spark, out.path("store")).read(), "job_id", "graph") == [
        (JOB_B, b"plan")
    ]
    assert rows(out.table("notices").read(), "seq", "event") == [
        (1, "ADDED"),
        (2, "ADDED"),
        (3, "REMOVED"),
    ]


def test_late_write_does_not_overwrite_newer_value_or_restore_deleted_key(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path,
        kv_snapshot=[{"path": "a", "value": "dumped", "modify_index": 1}],
        kv_changes=make_log_rows(
            {"path": "old"},
            {"path": "a"},
            {"path": "b"},
            {"path": "a", "op": "DELETE"},
            {"path": "b"},
            op="PUT",
        ),
    )
    seed_from_snapshot(out, read_table(spark, data_dir, "kv_snapshot"))
    merge_change_batch(
        out, read_table(spark, data_dir, "kv_changes").where("seq > 3"), "newer"
    )
    merge_change_batch(
        out, read_table(spark, data_dir, "kv_changes").where("seq <= 3"), "older"
    )
    assert rows(
        merged_entries_table(out).read().where("NOT deleted"), "path", "modify_index"
    ) == [("b", 5)]


def test_registry_rejects_write_only_while_another_owner_is_alive(spark, tmp_path, out):
    calls = make_log_rows(
        {"job_id": JOB_A, "op": "RUNNING", "holder": "A"},
        {"job_id": JOB_A, "op": "DONE", "holder": "B", "ts": at(10)},
        {"job_id": JOB_A, "op": "DONE", "holder": "B", "ts": at(10.000001)},
        {"job_id": JOB_B, "op": "DONE", "holder": "A"},
        {"job_id": JOB_B, "op": "CLEAR", "holder": "B"},
    )
    statuses = jobs.job_registry_run(
        spark,
        write_tables(tmp_path, status_calls=calls, heartbeats=make_heartbeats("A", 0)),
        out.location,
    )
    assert rows(statuses) == [(JOB_A, "DONE", "B", 1), (JOB_B, "PENDING", None, 0)]
    assert rows(out.table("registry").read()) == [(JOB_A, "DONE", "B")]
    assert rows(out.table("refused").read(), "seq", "holder", "owner") == [
        (2, "B", "A")
    ]


@pytest.mark.parametrize("table", ["replies", "registry"])
def test_interrupted_handover_resumes_with_new_and_late_arriving_calls(
    spark, messy, tmp_path, out, table
):
    fleet = generate_messy_fleet(seed=4)
    fleet["status_calls"] = [
        call for call in fleet["status_calls"] if call["seq"] < 300 and call["seq"] % 40
    ]
    with stop_at(table, 2), pytest.raises(Stopped):
        jobs.job_registry_handover(spark, write_tables(tmp_path, **fleet), out.location)
    for job in (jobs.job_registry_handover, jobs.job_registry_run):
        assert_matches_sql(job(spark, messy, out.location, runs=1), job, messy)


def test_handover_restores_state_from_stored_registry_alone(spark, tmp_path, out):
    first, second = make_log_rows(
        {"op": "RUNNING", "holder": "A"}, {"op": "DONE", "holder": "B"}, job_id=JOB_A
    )
    for call in (first, second):
        data_dir = write_tables(
            tmp_path / call["op"],
            status_calls=[call],
            heartbeats=make_heartbeats("A", 0),
        )
        replies = jobs.job_registry_handover(spark, data_dir, out.location)
    assert rows(replies) == [
        (1, JOB_A, "STORED", "RUNNING", "A"),
        (2, JOB_A, "REFUSED", "RUNNING", "A"),
    ]


@pytest.mark.parametrize(
    ("table", "write"), [("recovery", 1), ("retired", 1), ("evictions", 2)]
)
def test_interrupted_lifecycle_resumes_and_is_idempotent(
    spark, messy, out, table, write
):
    job = jobs.checkpoint_store_lifecycle
    interrupt_and_resume(job, spark, messy, out, table, write)
    assert_matches_sql(job(spark, messy, out.location), job, messy)
    store = PayloadStore(spark, out.path("store"))
    assert rows(store.payloads.read(), "payload_id") == rows(
        store.manifest.read(), "payload_id"
    )


def test_lifecycle_processes_incremental_input_before_and_after_handover(
    spark, messy, tmp_path, out
):
    job = jobs.checkpoint_store_lifecycle
    fleet = generate_messy_fleet(seed=4)
    for cutoff in (datetime(2025, 3, 6, 12), datetime(2025, 3, 8, 16, 23)):
        checkpoints = [
            row for row in fleet["completed_checkpoints"] if row["ts"] < cutoff
        ]
        partial_dir = write_tables(
            tmp_path / str(cutoff.day), **fleet | {"completed_checkpoints": checkpoints}
        )
        assert_matches_sql(job(spark, partial_dir, out.location), job, partial_dir)
    assert_matches_sql(job(spark, messy, out.location), job, messy)


def test_corrupt_file_blocks_recovery_only_for_jobs_stored_in_it(spark, tmp_path, out):
    log_rows = make_log_rows(
        *[
            {"job_id": job, "checkpoint_id": 1, "state_bytes": 5}
            for job in (JOB_A, JOB_B)
        ]
    )
    data_dir = write_tables(tmp_path, completed_checkpoints=log_rows)
    store = PayloadStore(spark, out.path("store"))
    completed = read_table(spark, data_dir, "completed_checkpoints")
    limits_schema = "job_id string, retention int"
    add_checkpoints(
        store, completed.where("seq = 1"), create_df(spark, limits_schema, [])
    )
    with stop_at("unreadable"), pytest.raises(Stopped):
        jobs.checkpoint_store_lifecycle(spark, data_dir, out.location)
    garble(data_file(store, "seq = 1"))
    report = jobs.checkpoint_store_lifecycle(spark, data_dir, out.location)
    assert rows(report) == [(JOB_A, 0, None, None, 0, []), (JOB_B, 1, 1, 5, 0, [1])]
    assert rows(out.table("unreadable").read(), "job_id", "problem") == [
        (JOB_A, "MISSING_PAYLOAD")
    ]


def test_job_with_missing_payload_recovers_nothing_but_stores_new_checkpoints(
    spark, tmp_path, out
):
    log_rows = make_log_rows(
        *[
            {"job_id": job, "checkpoint_id": n, "state_bytes": n}
            for job in (JOB_A, JOB_B)
            for n in (9, 10)
        ],
        {"job_id": JOB_A, "checkpoint_id": 11, "ts": at(6 * 86_400)},
    )
    catalog = [
        {"job_id": JOB_A, "cluster_id": 1},
        {"job_id": JOB_B, "cluster_id": 1, "last_status": "FINISHED"},
    ]
    clusters = [{"cluster_id": 1, "max_retained": 3}]
    data_dir = write_tables(
        tmp_path,
        completed_checkpoints=log_rows,
        job_catalog=catalog,
        ha_clusters=clusters,
    )
    with stop_at("unreadable"), pytest.raises(Stopped):
        jobs.checkpoint_store_lifecycle(spark, data_dir, out.location)
    file = data_file(PayloadStore(spark, out.path("store")), "seq = 1")
    rewrite_file(
        file,
        lambda payloads: [
            payload for payload in payloads if payload["payload_id"] != f"{JOB_A}/9/1"
        ],
    )
    assert rows(jobs.checkpoint_store_lifecycle(spark, data_dir, out.location)) == [
        (JOB_A, 0, None, None, 0, [11]),
        (JOB_B, 2, 10, 10, 2, []),
    ]
    assert rows(out.table("unreadable").read(), "job_id", "checkpoint_id") == [
        (JOB_A, 9)
    ]


def test_export_includes_only_complete_bundles_and_publishes_keys_last(
    spark, tmp_path, out
):
    def make_file_row(path, *refs):
        return {"file_path": path, "size_bytes": 10, "content": b"", "refs": list(refs)}

    keys = {
        f"jobgraphs/{JOB_A}": "a",
        f"jobstatus/{JOB_A}": "DONE",
        f"jobgraphs/{JOB_B}": "b",
        f"checkpoints/{JOB_B}1": None,
    }
    data_dir = write_tables(
        tmp_path,
        ha_clusters=[{"cluster_id": 1}],
        kv_snapshot=[
            {"path": f"app/{key}", "value": value} for key, value in keys.items()
        ],
        stored_files=[
            make_file_row("a", "shared", None),
            make_file_row("shared", "loop"),
            make_file_row("loop", "shared"),
            make_file_row("b", "loop", "lost"),
        ],
    )
    with stop_at("needs"), pytest.raises(Stopped):
        jobs.job_bundle_export(spark, data_dir, out.location)
    assert out.table("files").exists() and not out.table("keys").exists()
    assert rows(jobs.job_bundle_export(spark, data_dir, out.location)) == [
        (1, JOB_A, 3, 30, 20, 0, True),
        (1, JOB_B, 3, 30, 20, 1, False),
    ]
    assert rows(out.table("files").read(), "file_path") == [
        ("a",),
        ("loop",),
        ("shared",),
    ]
    assert rows(out.table("keys").read(), "job_id", "kind") == [
        (JOB_A, "graph"),
        (JOB_A, "status"),
    ]
    assert rows(out.table("failures").read(), "problem", "file_path") == [
        ("MISSING_FILE", "lost"),
        ("UNREADABLE_KEY", None),
    ]


@pytest.mark.parametrize(
    ("job", "report"),
    [
        (jobs.cluster_startup_check, "refused"),
        (jobs.checkpoint_recovery, "unreadable"),
        (jobs.job_graph_recovery, "quarantine"),
    ],
)
def test_strict_mode_reports_and_raises_only_on_invalid_data(
    spark, messy, tmp_path, out, job, report
):
    with pytest.raises(ValidationError):
        job(spark, messy, out.location, strict=True)
    assert not out.table(report).read().isEmpty()
    valid_dir = write_tables(
        tmp_path,
        ha_clusters=[{"cluster_id": 1, "storage_dir": "vault://"}],
        kv_snapshot=[
            {"path": f"app/{key}", "value": "vault://f"}
            for key in (f"jobgraphs/{JOB_A}", f"checkpoints/{JOB_A}1")
        ],
        stored_files=[{"file_path": "vault://f", "content": b""}],
    )
    assert job(spark, valid_dir, out.location, strict=True).count() == 1
    assert out.table(report).read().isEmpty()


def test_migration_quarantines_exactly_the_unmigrated_entries(spark, messy, out):
    migrated_paths = (
        jobs.layout_migration(spark, messy, out.location).select("old_path").distinct()
    )
    snapshot_paths = rows(read_table(spark, messy, "kv_snapshot"), "path")
    assert (
        rows(out.table("quarantine").read().select("path").union(migrated_paths))
        == snapshot_paths
    )

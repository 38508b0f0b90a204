"""Batch jobs that write tables. Each takes a session, the input folder and, optionally, an output folder."""

from holdfast.jobs.archive import write_with_manifest
from holdfast.jobs.bundles import job_bundle_export
from holdfast.jobs.checkpoint_store import (
    checkpoint_store_lifecycle,
    checkpoint_store_run,
)
from holdfast.jobs.counter_store import checkpoint_counter_run
from holdfast.jobs.graph_store import job_graph_store_run
from holdfast.jobs.histories import leader_history_run, session_tracking_run
from holdfast.jobs.merges import (
    compact_changelog,
    compare_and_set_replay,
    incremental_snapshot_merge,
    upsert,
    upsert_if_version,
)
from holdfast.jobs.recovery import (
    checkpoint_recovery,
    cluster_failover_plan,
    job_graph_recovery,
)
from holdfast.jobs.registry import job_registry_handover, job_registry_run
from holdfast.jobs.relocation import storage_relocation_run
from holdfast.jobs.repair import store_repair_run
from holdfast.jobs.retirement import job_retirement_run, storage_mark_sweep
from holdfast.jobs.startup import cluster_startup_check
from holdfast.jobs.summaries import approx_active_keys
from holdfast.jobs.transfer import (
    layout_migration,
    snapshot_range_export,
    store_backup_restore,
)

__all__ = [
    "approx_active_keys",
    "checkpoint_counter_run",
    "checkpoint_recovery",
    "checkpoint_store_lifecycle",
    "checkpoint_store_run",
    "cluster_failover_plan",
    "cluster_startup_check",
    "compact_changelog",
    "compare_and_set_replay",
    "incremental_snapshot_merge",
    "job_bundle_export",
    "job_graph_recovery",
    "job_graph_store_run",
    "job_registry_handover",
    "job_registry_run",
    "job_retirement_run",
    "layout_migration",
    "leader_history_run",
    "session_tracking_run",
    "snapshot_range_export",
    "storage_mark_sweep",
    "storage_relocation_run",
    "store_backup_restore",
    "store_repair_run",
    "upsert",
    "upsert_if_version",
    "write_with_manifest",
]

"""Read-only queries on the recovery metadata. Each takes a SparkSession and the input data directory."""

from holdfast.plans.checkpoints import (
    checkpoint_health_rollup,
    checkpoint_id_gaps,
    expired_versions,
    incremental_chain_cost,
    purge_terminated,
    retain_last_n,
    retention_cost_curve,
    subtask_state_skew,
    version_summary,
)
from holdfast.plans.counters import (
    assign_sequence,
    next_sequence,
    reissued_ids,
    split_brain_overlaps,
)
from holdfast.plans.feeds import (
    approx_hot_keys,
    feed_delivery_audit,
    silent_write_failures,
)
from holdfast.plans.incidents import failover_cause_groups, shared_host_domains
from holdfast.plans.keys import (
    build_keys,
    leader_directory,
    parse_keys,
    recovery_points,
    retention_trim,
    stale_counters,
    text_order_restores,
)
from holdfast.plans.leaders import (
    current_owner,
    distinct_until_changed,
    failover_gaps,
    failover_rollback,
    fence_writes,
    fenced_restore_points,
    leader_availability_daily,
    leader_flapping,
    ownership_terms,
    ownership_transitions,
)
from holdfast.plans.lifecycle import (
    job_restore_lineage,
    job_run_periods,
    lookup_with_default,
    status_at_checkpoint,
)
from holdfast.plans.sessions import (
    approx_renewal_gaps,
    heartbeat_sessions,
    leadership_without_session,
    live_holder_timeline,
    session_lapse_impact,
)
from holdfast.plans.storage import (
    broken_state_chains,
    orphaned_payloads,
    resolve_payloads,
    storage_accounting,
)
from holdfast.plans.store import (
    change_feed,
    delete_keys,
    key_value_history,
    latest_state,
    live_key_counts,
    namespace_usage,
    scan_prefix,
    snapshot_diff,
    snapshot_reconciliation,
    state_as_of,
)

__all__ = [
    "approx_hot_keys",
    "approx_renewal_gaps",
    "assign_sequence",
    "broken_state_chains",
    "build_keys",
    "change_feed",
    "checkpoint_health_rollup",
    "checkpoint_id_gaps",
    "current_owner",
    "delete_keys",
    "distinct_until_changed",
    "expired_versions",
    "failover_cause_groups",
    "failover_gaps",
    "failover_rollback",
    "feed_delivery_audit",
    "fence_writes",
    "fenced_restore_points",
    "heartbeat_sessions",
    "incremental_chain_cost",
    "job_restore_lineage",
    "job_run_periods",
    "key_value_history",
    "latest_state",
    "leader_availability_daily",
    "leader_directory",
    "leader_flapping",
    "leadership_without_session",
    "live_holder_timeline",
    "live_key_counts",
    "lookup_with_default",
    "namespace_usage",
    "next_sequence",
    "orphaned_payloads",
    "ownership_terms",
    "ownership_transitions",
    "parse_keys",
    "purge_terminated",
    "recovery_points",
    "reissued_ids",
    "resolve_payloads",
    "retain_last_n",
    "retention_cost_curve",
    "retention_trim",
    "scan_prefix",
    "session_lapse_impact",
    "shared_host_domains",
    "silent_write_failures",
    "snapshot_diff",
    "snapshot_reconciliation",
    "split_brain_overlaps",
    "stale_counters",
    "state_as_of",
    "status_at_checkpoint",
    "storage_accounting",
    "subtask_state_skew",
    "text_order_restores",
    "version_summary",
]

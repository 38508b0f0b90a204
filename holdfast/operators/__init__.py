"""Generic DataFrame transformations. Callers specify the key and ordering columns."""

from holdfast.operators.bloom import sieve
from holdfast.operators.changelog import (
    change_feed,
    compact,
    current_lives,
    distinct_until_changed,
    latest_state,
    net_changes,
    value_history,
)
from holdfast.operators.claims import replay_claims
from holdfast.operators.graphs import (
    connected_components,
    follow_chains,
    nearest_sources,
    reachable,
)
from holdfast.operators.joins import as_of, lookup, match_prefixes, points_within
from holdfast.operators.layout import (
    build_keys,
    cluster_keys,
    cluster_layouts,
    parse_keys,
)
from holdfast.operators.liveness import heartbeat_sessions, stoppable_sessions
from holdfast.operators.manifests import orphaned_payloads, resolve_payloads
from holdfast.operators.merge import (
    delete_keys,
    lookup_with_default,
    purge_terminated,
    replay_compare_and_set,
    upsert,
    upsert_if_version,
)
from holdfast.operators.ownership import (
    current_owner,
    fence_writes,
    ownership_terms,
    ownership_transitions,
)
from holdfast.operators.retention import (
    expired_versions,
    recovery_points,
    retain_last_n,
    version_summary,
)
from holdfast.operators.sequences import assign_sequence, next_sequence
from holdfast.operators.statistics import exact_percentiles, frequent_values
from holdfast.operators.timeline import Timeline

__all__ = [
    "Timeline",
    "as_of",
    "assign_sequence",
    "build_keys",
    "change_feed",
    "cluster_keys",
    "cluster_layouts",
    "compact",
    "connected_components",
    "current_lives",
    "current_owner",
    "delete_keys",
    "distinct_until_changed",
    "exact_percentiles",
    "expired_versions",
    "fence_writes",
    "follow_chains",
    "frequent_values",
    "heartbeat_sessions",
    "latest_state",
    "lookup",
    "lookup_with_default",
    "match_prefixes",
    "nearest_sources",
    "net_changes",
    "next_sequence",
    "orphaned_payloads",
    "ownership_terms",
    "ownership_transitions",
    "parse_keys",
    "points_within",
    "purge_terminated",
    "reachable",
    "recovery_points",
    "replay_claims",
    "replay_compare_and_set",
    "resolve_payloads",
    "retain_last_n",
    "sieve",
    "stoppable_sessions",
    "upsert",
    "upsert_if_version",
    "value_history",
    "version_summary",
]

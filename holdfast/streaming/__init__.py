"""Structured Streaming operators, and jobs that replay the stored tables through them."""

from holdfast.streaming.handovers import (
    stream_retention_rescale,
    stream_sequence_backfill,
)
from holdfast.streaming.monitors import (
    leader_discovery_stream,
    stream_active_leaders,
    stream_changes,
    stream_checkpoint_service,
    stream_checkpoint_stalls,
    stream_fence_writes,
    stream_holder_liveness,
    stream_latest_state,
    stream_ownership,
    stream_retention,
    stream_sequence,
    stream_sessions,
    stream_unconfirmed_leaders,
    stream_unpublished_files,
    stream_write_rates,
)

__all__ = [
    "leader_discovery_stream",
    "stream_active_leaders",
    "stream_changes",
    "stream_checkpoint_service",
    "stream_checkpoint_stalls",
    "stream_fence_writes",
    "stream_holder_liveness",
    "stream_latest_state",
    "stream_ownership",
    "stream_retention",
    "stream_retention_rescale",
    "stream_sequence",
    "stream_sequence_backfill",
    "stream_sessions",
    "stream_unconfirmed_leaders",
    "stream_unpublished_files",
    "stream_write_rates",
]

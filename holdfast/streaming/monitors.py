"""Streaming jobs that replay the stored tables in several deliveries, restarting between deliveries.

Each batch reads at most `batch_bytes` of input, so larger tables produce more batches rather than larger ones.

When rerun on the same output folder, a job resumes with the rows added since its last run. Event-time jobs therefore
write results that depend on the input ending to `provisional`, separately from their final `results`.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.states import is_delete, is_held, published_address
from holdfast.jobs.checkpoint_store import get_retention_limits
from holdfast.operators.retention import validate_retention_limit
from holdfast.plans.views import counter_log
from holdfast.session import materialize
from holdfast.sources.inputs import read_table
from holdfast.sources.tables import Outputs
from holdfast.streaming import ordered
from holdfast.streaming.event_time import (
    LapsedSessions,
    UnconfirmedLeaders,
    UnpublishedFiles,
    WriteRates,
)
from holdfast.streaming.replay import BATCH_BYTES, DELIVERIES, Feed, replay
from holdfast.streaming.service import CheckpointService

CHANGES_BY_ARRIVAL = Feed("kv_changes", "received_at")
HEARTBEATS_BY_ARRIVAL = Feed("heartbeats", "received_at")
LOCKS_BY_ARRIVAL = Feed("leader_log", "received_at")
LOCKS_BY_SEQ = Feed("leader_log", "seq")
CALLS_BY_SEQ = Feed("counter_calls", "seq", unread=["token"])
CHECKPOINTS_BY_SEQ = Feed(
    "completed_checkpoints",
    "seq",
    unread=["operator_states", "state_bytes", "triggered_at"],
)
PAYLOADS_BY_SEQ = Feed(
    "completed_checkpoints",
    "seq",
    unread=["cluster_id", "token", "triggered_at", "base_id"],
)
FILES_BY_WRITE_TIME = Feed("stored_files", "written_at", unread=["content", "refs"])


def stream_latest_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain a compacted copy of the store, including tombstones, from its change stream."""
    out = Outputs(spark, output_dir)

    def build_writer(changes):
        return ordered.stream_latest_state(
            changes.drop("ts", "received_at"), "path", "seq", out
        )

    replay(data_dir, out, [CHANGES_BY_ARRIVAL], build_writer, deliveries, batch_bytes)
    value_cols = [
        F.when(~is_delete(), F.col(name)).alias(name) for name in ("value", "holder")
    ]
    return (
        out.keyed_table("state", "path", "seq")
        .read()
        .select("path", "seq", is_delete().alias("deleted"), *value_cols)
    )


def stream_sequence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Assign gapless ids per job from a stream of counter calls, resuming the sequence after a restart."""
    out = Outputs(spark, output_dir)

    def build_writer(calls):
        return ordered.stream_sequence(
            counter_log(calls), "job_id", "seq", "op", "set_to", out
        )

    replay(data_dir, out, [CALLS_BY_SEQ], build_writer, deliveries, batch_bytes)
    return out.table("ids").read().select("seq", "job_id", "id")


def stream_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    limit: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Retain a bounded checkpoint history per job, and emit each checkpoint when a newer one evicts it."""
    validate_retention_limit(limit)
    out = Outputs(spark, output_dir)

    def build_writer(checkpoints):
        additions = checkpoints.select("job_id", "seq", "checkpoint_id", "ts")
        return ordered.stream_retention(additions, "job_id", "seq", limit, out)

    replay(data_dir, out, [CHECKPOINTS_BY_SEQ], build_writer, deliveries, batch_bytes)
    evictor_cols = [
        F.col("evictor.checkpoint_id").alias("evicted_by"),
        F.col("evictor.ts").alias("evicted_at"),
    ]
    return (
        out.table("evictions")
        .read()
        .select("seq", "job_id", "checkpoint_id", *evictor_cols)
    )


def leader_discovery_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Emit each leader address or token change from lock states in arrival order, ignoring stale states."""
    return _replay_leader_changes(
        data_dir, Outputs(spark, output_dir), deliveries, batch_bytes, "received_at"
    )


def stream_active_leaders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    idle_seconds: int = 300,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Emit leader changes like `leader_discovery_stream`, but expire idle locks, such as those of finished jobs.

    State size then scales with the number of active locks. A lock that reappears after more than `idle_seconds`
    is emitted again, as it would be by a newly started watcher.
    """
    expiry = ordered.StateExpiry(timedelta(seconds=idle_seconds), "received_at")
    return _replay_leader_changes(
        data_dir,
        Outputs(spark, output_dir),
        deliveries,
        batch_bytes,
        "received_at",
        expiry,
    )


def stream_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Emit each leader address or token change from lock states in `seq` order, so that no change is missed."""
    return _replay_leader_changes(
        data_dir, Outputs(spark, output_dir), deliveries, batch_bytes, received=None
    )


def stream_ownership(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Emit acquired and revoked events from a stream of lock states, ignoring states that arrive after newer ones."""
    out = Outputs(spark, output_dir)

    def build_writer(leader_log):
        return ordered.stream_ownership(
            leader_log.drop("address"), "resource", "seq", out, received="received_at"
        )

    replay(data_dir, out, [LOCKS_BY_ARRIVAL], build_writer, deliveries, batch_bytes)
    return (
        out.table("events")
        .read()
        .select("resource", "seq", "event", "ts", "holder", "token")
    )


def stream_fence_writes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Fence checkpoint writes against the stream of lock states, accepting only those from the current leader."""
    out = Outputs(spark, output_dir)

    def build_writer(checkpoints, leader_log):
        writes = checkpoints.select("job_id", "seq", "checkpoint_id", "token")
        return ordered.stream_fencing(
            writes,
            leader_log.withColumnRenamed("resource", "job_id"),
            "job_id",
            "seq",
            out,
        )

    replay(
        data_dir,
        out,
        [CHECKPOINTS_BY_SEQ, LOCKS_BY_SEQ],
        build_writer,
        deliveries,
        batch_bytes,
    )
    fenced = out.table("accepted").read().unionByName(out.table("quarantine").read())
    return fenced.select("seq", "job_id", "checkpoint_id", "verdict", "lock_seq")


def stream_checkpoint_stalls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    after: int = 5,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Alert, once per stall, when a job has allocated several checkpoint ids without completing a checkpoint."""
    out = Outputs(spark, output_dir)

    def build_writer(calls, checkpoints):
        return ordered.stream_stalls(calls, checkpoints, after, out)

    replay(
        data_dir,
        out,
        [CALLS_BY_SEQ, CHECKPOINTS_BY_SEQ],
        build_writer,
        deliveries,
        batch_bytes,
    )
    return out.table("alerts").read()


def stream_checkpoint_service(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain each job's id counter and checkpoint store across job shutdowns and restarts.

    Returns one row per job lifecycle: the shutdown that ended it, if any, the checkpoints and bytes retained at
    shutdown (or currently, if still running), and the resulting counter value. Writes `payloads`, `lives` with their
    pointers, and rejected rows in `refused`.
    """
    limits = get_retention_limits(
        read_table(spark, data_dir, "job_catalog"),
        read_table(spark, data_dir, "ha_clusters"),
    )
    job = CheckpointService(Outputs(spark, output_dir), materialize(limits))
    replay(
        data_dir,
        job.out,
        [CALLS_BY_SEQ, PAYLOADS_BY_SEQ],
        job.writer,
        deliveries,
        batch_bytes,
    )
    return job.lives.read().select(
        "job_id", "life", "end_seq", "held_ids", "held_bytes", "next_id"
    )


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Sessionize heartbeats and emit each session once it has expired and no late heartbeat can change it."""
    job = LapsedSessions(Outputs(spark, output_dir))
    replay(
        data_dir, job.out, [HEARTBEATS_BY_ARRIVAL], job.writer, deliveries, batch_bytes
    )
    return job.snapshot()


def stream_holder_liveness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    quiet_until: str = "",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Report each holder's liveness as of the frontier, the latest time that no late heartbeat can affect.

    Returns, per holder, the number of expired sessions (`lapses`), the last heartbeat up to the frontier (`last_seen`),
    and `alive_since` if it has an open session. Open sessions are written to `provisional`. If nothing was received
    between the table's last row and a known time, pass that as `quiet_until` so sessions also expire in that period.
    """
    job = LapsedSessions(Outputs(spark, output_dir))
    replay(
        data_dir, job.out, [HEARTBEATS_BY_ARRIVAL], job.writer, deliveries, batch_bytes
    )
    if quiet_until:
        job.pass_time(datetime.fromisoformat(quiet_until))
    open_sessions = job.out.publish("provisional", job.alive()).withColumn(
        "alive_since", F.col("started_at")
    )
    sessions = open_sessions.unionByName(job.results.read(), allowMissingColumns=True)
    latest_times = [F.max(name).alias(name) for name in ("last_seen", "alive_since")]
    return sessions.groupBy("holder").agg(
        F.count_if(F.isnull("alive_since")).alias("lapses"), *latest_times
    )


def stream_unconfirmed_leaders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Alert when a leader holds a lock for more than ten seconds without publishing its address."""
    job = UnconfirmedLeaders(Outputs(spark, output_dir))
    replay(data_dir, job.out, [LOCKS_BY_ARRIVAL], job.writer, deliveries, batch_bytes)
    return job.snapshot()


def stream_unpublished_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Report graph and checkpoint files whose pointer was not written within a minute of the file."""
    job = UnpublishedFiles(Outputs(spark, output_dir))

    def build_writer(files, changes):
        return job.writer(job.combine(files, changes))

    replay(
        data_dir,
        job.out,
        [FILES_BY_WRITE_TIME, CHANGES_BY_ARRIVAL],
        build_writer,
        deliveries,
        batch_bytes,
    )
    return job.snapshot()


def stream_write_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count writes, deletes and bytes per top-level namespace in five-minute windows, deduplicating redeliveries."""
    job = WriteRates(Outputs(spark, output_dir))
    replay(data_dir, job.out, [CHANGES_BY_ARRIVAL], job.writer, deliveries, batch_bytes)
    return job.snapshot()


def _replay_leader_changes(
    data_dir: str,
    out: Outputs,
    deliveries: int,
    batch_bytes: int,
    received: str | None,
    expiry: ordered.StateExpiry | None = None,
) -> DataFrame:
    def build_writer(leader_log):
        leader_log = leader_log.withColumn("address", published_address())
        return ordered.stream_changes(
            leader_log,
            "resource",
            "seq",
            ["address", "token"],
            out,
            is_held(),
            received,
            expiry,
        )

    replay(
        data_dir,
        out,
        [LOCKS_BY_ARRIVAL if received else LOCKS_BY_SEQ],
        build_writer,
        deliveries,
        batch_bytes,
    )
    return (
        out.table("changes").read().select("resource", "seq", "ts", "address", "token")
    )

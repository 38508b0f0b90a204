"""Queries for incident analysis: shared failure domains and failover root causes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.states import SESSION_TTL, is_heartbeat
from holdfast.functions.times import MICROSECOND, epoch_micros, micros_between
from holdfast.operators.graphs import connected_components
from holdfast.operators.joins import max_subquery, lookup
from holdfast.operators.measures import LastKnown
from holdfast.operators.timeline import Timeline
from holdfast.plans.leaders import find_failovers
from holdfast.session import materialize
from holdfast.sources.inputs import read_table


def shared_host_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clusters into failure domains: sets connected directly or transitively by shared hosts."""
    placements = materialize(
        read_table(spark, data_dir, "heartbeats")
        .select("cluster_id", "host")
        .dropna()
        .distinct()
    )
    # An edge from every cluster on a host to the lowest cluster id connects them without enumerating all pairs.
    hosts = placements.groupBy("host").agg(F.min("cluster_id").alias("dst"))
    edges = lookup(
        placements.withColumnRenamed("cluster_id", "src"), hosts, "host", "inner"
    )
    clusters = edges.groupBy(F.col("src").alias("node")).agg(
        F.count_if(F.expr("src = dst")).alias("hosts")
    )
    members = materialize(
        connected_components(clusters, edges).toDF("cluster_id", "hosts", "domain_id")
    )
    domains = members.groupBy("domain_id").agg(
        F.count("*").alias("domain_clusters"), F.sum("hosts").alias("domain_hosts")
    )
    return lookup(members.drop("hosts"), domains, "domain_id", "inner")


def failover_cause_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each failover by its likely `cause` and include the supporting evidence.

    Rules are checked in order against the old leader's session calls around the lock loss; the first match applies:

        UNKNOWN       it sent no heartbeat before losing the lock
        PLANNED_STOP  it destroyed its session
        LOCK_FLAP     its session stayed active and it reacquired the lock
        HANDOVER      its session stayed active and another holder acquired the lock
        SHARED_HOST   its heartbeats stopped along with those of another process on its host
        BRIEF_OUTAGE  it kept calling, and its calls failed temporarily
        CUT_OFF       it kept calling, and its calls never succeeded again
        PAUSE         its heartbeats stopped but later resumed, or it still requested ids after the takeover
        CRASH         its heartbeats stopped permanently
    """
    failovers = materialize(find_failovers(read_table(spark, data_dir, "leader_log")))
    evidence = _with_session_evidence(
        failovers, read_table(spark, data_dir, "heartbeats")
    )
    last_writes = (
        read_table(spark, data_dir, "counter_calls")
        .groupBy(F.col("job_id").alias("resource"), F.col("token").alias("old_token"))
        .agg(F.max("seq").alias("last_write"))
    )
    wrote_after_takeover = F.coalesce(
        F.expr("last_write > start_seq AND NOT same_token"), F.lit(False)
    )
    last_seen = F.col("last_seen")
    lost_at = F.col("lost_at")
    heartbeat_resumed = F.isnotnull("seen_again")
    session_active = F.col("seen_again") <= last_seen + SESSION_TTL
    cause = (
        F.when(last_seen.isNull(), "UNKNOWN")
        .when(
            (F.col("last_stop") >= last_seen)
            | (F.col("next_stop") <= lost_at + SESSION_TTL),
            "PLANNED_STOP",
        )
        .when(
            session_active & (F.col("old_holder") == F.col("new_holder")), "LOCK_FLAP"
        )
        .when(session_active, "HANDOVER")
        .when(F.col("silent_on_host") > 1, "SHARED_HOST")
        .when(
            F.col("last_failure") > last_seen,
            F.when(heartbeat_resumed, "BRIEF_OUTAGE").otherwise("CUT_OFF"),
        )
        .when(heartbeat_resumed | wrote_after_takeover, "PAUSE")
        .otherwise("CRASH")
    )
    return lookup(evidence, last_writes, ["resource", "old_token"]).select(
        cause.alias("cause"),
        "resource",
        "start_seq",
        "lost_at",
        "old_holder",
        "new_holder",
        "host",
        micros_between(last_seen, lost_at).alias("silent_us"),
        F.coalesce("silent_on_host", F.lit(0)).alias("silent_on_host"),
        wrote_after_takeover.alias("wrote_after_takeover"),
        "unreachable_us",
    )


def _with_session_evidence(failovers: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Add the old holder's nearest heartbeats, stops and failed call, its host, and that host's timeout count."""
    ts = F.col("ts")
    has_heartbeat = F.col("beat")
    has_stop = F.col("stop")
    calls = heartbeats.groupBy("holder", "ts").agg(
        F.bool_or(is_heartbeat()).alias("beat"),
        F.bool_or(F.expr("ok AND op = 'DESTROY'")).alias("stop"),
        F.bool_or(~F.col("ok")).alias("failed"),
        F.max("host").alias("called_from"),
    )
    probes = failovers.select(
        F.col("old_holder").alias("holder"), F.col("lost_at").alias("ts"), "start_seq"
    )
    timeline = Timeline.of(
        heartbeats.unionByName(probes, allowMissingColumns=True),
        "holder",
        ["ts", "start_seq"],
    )
    events = timeline.scan(
        calls.unionByName(probes, allowMissingColumns=True),
        last_seen=LastKnown(F.when(has_heartbeat, ts)),
        last_stop=LastKnown(F.when(has_stop, ts)),
        last_failure=LastKnown(F.when(F.col("failed"), ts)),
        host=LastKnown("called_from"),
    )
    events = timeline.reversed().scan(
        events,
        seen_again=LastKnown(F.when(has_heartbeat, ts), before=True),
        next_stop=LastKnown(F.when(has_stop, ts)),
    )
    gap_end = F.least("seen_again", "next_stop", max_subquery(heartbeats, "ts"))
    evidence_columns = [
        "start_seq",
        "host",
        "last_seen",
        "last_stop",
        "last_failure",
        "seen_again",
        "next_stop",
    ]
    evidence = events.where(
        F.isnotnull("start_seq") | (has_heartbeat & (gap_end > ts + SESSION_TTL))
    )
    evidence = materialize(
        evidence.select(
            "holder", *evidence_columns, _time_bucket(F.col("last_seen")).alias("slot")
        )
    )

    bucket = F.col("slot")
    timeout_counts = (
        evidence.where("start_seq IS NULL")
        .select(
            "host",
            "holder",
            F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot"),
        )
        .groupBy("host", "slot")
        .agg(F.count_distinct("holder").alias("silent_on_host"))
    )
    return lookup(
        failovers.join(evidence.drop("holder"), "start_seq"),
        timeout_counts,
        ["host", "slot"],
    )


def _time_bucket(timestamp: Column) -> Column:
    """Return the index of the TTL-sized time bucket. Timeouts in adjacent buckets count as simultaneous."""
    return F.floor(epoch_micros(timestamp) / (SESSION_TTL // MICROSECOND))

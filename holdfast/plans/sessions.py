"""Queries on session heartbeats and the overlap between sessions and lock ownership."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import is_distinct_from
from holdfast.functions.states import SESSION_TTL, is_heartbeat, is_held
from holdfast.functions.times import MICROSECOND, micros_between
from holdfast.operators import liveness
from holdfast.operators.joins import max_subquery, points_within
from holdfast.operators.measures import (
    Following,
    LastKnown,
    Previous,
    RunningMax,
    RunningSum,
)
from holdfast.operators.timeline import Timeline
from holdfast.plans.leaders import build_lock_periods
from holdfast.plans.views import holder_sessions
from holdfast.session import materialize
from holdfast.sources.inputs import read_table

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def heartbeat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each holder's successful heartbeats. A gap longer than the TTL starts a new session."""
    return holder_sessions(read_table(spark, data_dir, "heartbeats"))


def live_holder_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live processes in each cluster over time. A count of one means there was no standby."""
    heartbeats = read_table(spark, data_dir, "heartbeats").where(
        is_heartbeat() & F.col("cluster_id").isNotNull()
    )
    sessions = liveness.heartbeat_sessions(
        heartbeats, ["cluster_id", "holder"], "ts", SESSION_TTL
    )
    deltas = materialize(
        sessions.select(
            "cluster_id",
            F.expr("stack(2, started_at, 1, expires_at, -1)").alias(
                "valid_from", "step"
            ),
        )
        .groupBy("cluster_id", "valid_from")
        .agg(F.sum("step").alias("step"))
        .where("step != 0")
    )
    return (
        Timeline.of(deltas, "cluster_id", "valid_from")
        .scan(deltas, valid_to=Following("valid_from"), live_holders=RunningSum("step"))
        .where("live_holders > 0")
        .select("cluster_id", "valid_from", "valid_to", "live_holders")
    )


def approx_renewal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of the time between renewals, to show the headroom under the TTL."""
    heartbeats = read_table(spark, data_dir, "heartbeats")
    timeline = Timeline.of(heartbeats, "holder", "ts")
    renewals = timeline.scan(
        heartbeats.where(is_heartbeat()), distinct=True, previous=Previous("ts")
    )
    percentiles = (50, 95, 99)
    return (
        renewals.where("previous IS NOT NULL")
        .withColumn("gap", micros_between(F.col("previous"), F.col("ts")))
        .groupBy(F.col("ts").cast("date").alias("beat_day"))
        .agg(
            F.count("*").alias("gaps"),
            F.count_if(F.col("gap") > SESSION_TTL // MICROSECOND).alias("over_ttl"),
            F.max("gap").alias("max_us"),
            F.percentile_approx(
                "gap", [percent / 100 for percent in percentiles], PERCENTILE_ACCURACY
            ).alias("found"),
        )
        .withColumns(
            {
                f"p{percent}_us": F.col("found")[index]
                for index, percent in enumerate(percentiles)
            }
        )
        .drop("found")
    )


def leadership_without_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long each holder held each lock without a live session, and when that first happened."""
    sessions = holder_sessions(read_table(spark, data_dir, "heartbeats"))
    held_periods = build_lock_periods(read_table(spark, data_dir, "leader_log")).where(
        is_held()
    )
    event_ts = F.col("at")
    sign = F.col("side")
    alive_until = F.col("alive_until")

    # Uptime within a period is the holder's cumulative uptime at the period's end minus that at its start.
    boundaries = held_periods.withColumn(
        "held_us", micros_between(F.col("ts"), F.col("until"))
    ).select(
        "holder",
        "resource",
        "held_us",
        F.expr("stack(2, ts, -1, until, 1)").alias("at", "side"),
    )
    session_starts = sessions.select(
        "holder", F.col("started_at").alias("at"), "expires_at"
    )
    events = materialize(
        boundaries.unionByName(session_starts, allowMissingColumns=True)
    )
    # Session starts have a null resource, so they sort before period boundaries with the same timestamp.
    events = Timeline.of(events, "holder", ["at", "resource"]).scan(
        events,
        granted_us=RunningSum(micros_between(event_ts, F.col("expires_at"))),
        alive_until=RunningMax("expires_at"),
    )
    cumulative_uptime_us = F.col("granted_us") - F.greatest(
        micros_between(event_ts, alive_until), F.lit(0)
    )
    downtime_start = F.greatest(event_ts, alive_until)
    has_downtime = (sign < 0) & (
        micros_between(event_ts, downtime_start) < F.col("held_us")
    )
    held_us = F.sum(F.when(sign < 0, F.col("held_us")))
    return (
        events.where(sign.isNotNull())
        .groupBy("resource", "holder")
        .agg(
            held_us.alias("held_us"),
            (held_us - F.sum(sign * cumulative_uptime_us)).alias("dead_us"),
            F.min(F.when(has_downtime, downtime_start)).alias("first_dead_at"),
        )
        .where("dead_us > 0")
    )


def session_lapse_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each expired session, return the locks its holder still held and each lock's successor."""
    heartbeats = read_table(spark, data_dir, "heartbeats")
    expirations = materialize(
        holder_sessions(heartbeats).select(
            "holder", F.col("expires_at").alias("lapsed_at")
        )
    )
    # Sessions still live at the end of the data have not expired, so cap the intervals at the last heartbeat.
    intervals = _build_ownership_intervals(read_table(spark, data_dir, "leader_log"))
    intervals = materialize(
        intervals.withColumn(
            "until", F.least("freed_at", max_subquery(heartbeats, "ts"))
        )
    )
    return points_within(
        intervals, expirations, "holder", "since", "until", "lapsed_at"
    ).select("holder", "lapsed_at", "resource", "freed_at", "successor")


def _build_ownership_intervals(log: DataFrame) -> DataFrame:
    """Return each resource's continuous ownership intervals, with the release time and the next different holder."""
    holder = F.col("holder")
    timeline = Timeline.of(log, "resource", ["ts", "seq"])
    states = timeline.scan(
        log,
        distinct=True,
        before=Previous(holder),
        last_holder=LastKnown(holder, before=True),
    )
    changes = states.where(is_distinct_from(holder, F.col("before")))
    new_holder = F.when(holder != F.col("last_holder"), holder)
    return (
        timeline.reversed()
        .scan(
            changes,
            freed_at=Previous("ts"),
            successor=LastKnown(new_holder, before=True),
        )
        .where(is_held())
        .select(
            "holder", "resource", F.col("ts").alias("since"), "freed_at", "successor"
        )
    )

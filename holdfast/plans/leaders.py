"""Queries on the leader lock log: current leaders, leadership changes and failover impact."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import is_distinct_from
from holdfast.functions.states import (
    is_confirmed,
    is_held,
    lock_owner,
    published_address,
)
from holdfast.functions.times import MICROSECOND, epoch_micros, micros_between
from holdfast.operators import changelog, ownership
from holdfast.operators.joins import max_subquery, lookup
from holdfast.operators.measures import Following, LastKnown, RunningMax, RunningSum
from holdfast.operators.timeline import Timeline
from holdfast.plans.views import current_checkpoints
from holdfast.session import materialize
from holdfast.sources.inputs import read_table


def current_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current leader, token and address of each resource, excluding vacant resources."""
    log = read_table(spark, data_dir, "leader_log")
    return ownership.current_owner(log, "resource", "seq").select(
        "resource", "holder", "token", "address", "seq"
    )


def distinct_until_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lock states where a resource's published address or token changed. Vacancies emit no rows."""
    log = read_table(spark, data_dir, "leader_log").withColumn(
        "address", published_address()
    )
    changes = changelog.distinct_until_changed(
        log, "resource", "seq", ["address", "token"], present=is_held()
    )
    return changes.select("resource", "seq", "ts", "address", "token")


def ownership_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acquired and revoked events of each lock. A direct handover emits both."""
    events = ownership.ownership_transitions(
        read_table(spark, data_dir, "leader_log"), "resource", "seq"
    )
    return events.select("resource", "seq", "event", "ts", "holder", "token")


def ownership_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leadership term history in one pass, with acquisition, confirmation and release times."""
    return ownership.ownership_terms(
        read_table(spark, data_dir, "leader_log"), "resource", "seq"
    ).select(
        "resource",
        "start_seq",
        "term_no",
        "holder",
        "token",
        "valid_from",
        "valid_to",
        "confirmed_at",
        "address",
    )


def fence_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each counter write against the leader at write time, flagging stale tokens and missing owners."""
    writes = (
        read_table(spark, data_dir, "counter_calls")
        .where("op != 'GET'")
        .select("seq", "job_id", "token")
    )
    fenced = ownership.fence_writes(
        writes, _read_job_locks(spark, data_dir), "job_id", "seq"
    )
    return fenced.select("seq", "job_id", "verdict", "owner")


def fenced_restore_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest checkpoint that passes fencing, and the number of newer checkpoints skipped."""
    completed = read_table(spark, data_dir, "completed_checkpoints")
    writes = completed.select("seq", "job_id", "checkpoint_id", "token")
    fenced = current_checkpoints(
        ownership.fence_writes(
            writes, _read_job_locks(spark, data_dir), "job_id", "seq"
        )
    )
    trusted_id = F.when(F.col("verdict") == "ACCEPTED", F.col("checkpoint_id"))
    checkpoints = materialize(
        fenced.select("job_id", "checkpoint_id", trusted_id.alias("trusted"))
    )
    newest_first = Timeline.of(checkpoints, "job_id", "checkpoint_id").reversed()
    return (
        newest_first.scan(checkpoints, trusted_so_far=RunningMax("trusted"))
        .groupBy("job_id")
        .agg(
            F.max("checkpoint_id").alias("latest_id"),
            F.max("trusted").alias("trusted_id"),
            F.count_if(F.isnull("trusted")).alias("untrusted"),
            F.count_if(F.isnull("trusted_so_far")).alias("skipped"),
        )
    )


def failover_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failover, with how long the lock was vacant and how long no leader was reachable."""
    return find_failovers(read_table(spark, data_dir, "leader_log")).drop("old_token")


def find_failovers(log: DataFrame) -> DataFrame:
    """Return one row per term after a resource's first, with the old and new owners and the gap between them."""
    lost_at = F.col("predecessor.valid_to")
    return (
        ownership.ownership_terms(log, "resource", "seq")
        .where("term_no > 1")
        .select(
            "resource",
            "start_seq",
            F.col("predecessor.holder").alias("old_holder"),
            F.col("predecessor.token").alias("old_token"),
            F.col("holder").alias("new_holder"),
            F.col("token").eqNullSafe(F.col("predecessor.token")).alias("same_token"),
            lost_at.alias("lost_at"),
            micros_between(lost_at, F.col("valid_from")).alias("vacant_us"),
            micros_between(lost_at, F.col("confirmed_at")).alias("unreachable_us"),
        )
    )


def failover_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restore checkpoint and the amount of progress lost for each job failover."""
    locks = _read_job_locks(spark, data_dir).select(
        "job_id",
        "seq",
        "ts",
        F.lit(False).alias("is_checkpoint"),
        F.struct(lock_owner().alias("owner")).alias("lock"),
    )
    checkpoints = read_table(spark, data_dir, "completed_checkpoints").select(
        "job_id",
        "seq",
        F.lit(True).alias("is_checkpoint"),
        F.struct("checkpoint_id", "seq", "triggered_at").alias("checkpoint"),
    )
    events = locks.unionByName(checkpoints, allowMissingColumns=True)
    owner = F.col("lock.owner")
    events = Timeline.of(events, "job_id", ["seq", "is_checkpoint"]).scan(
        events,
        distinct=True,
        last_lock=LastKnown("lock", before=True),
        was_led=RunningMax(owner.isNotNull(), before=True),
        restore=RunningMax("checkpoint"),
    )
    failovers = events.where(
        owner.isNotNull()
        & F.col("was_led")
        & is_distinct_from(owner, F.col("last_lock.owner"))
    )
    lost_us = micros_between(F.col("restore.triggered_at"), F.col("ts"))
    rollbacks = failovers.select(
        "job_id", "seq", "ts", "restore.checkpoint_id", lost_us.alias("lost_us")
    )
    return lookup(
        rollbacks,
        read_table(spark, data_dir, "job_catalog").select("job_id"),
        "job_id",
        "left_semi",
    )


def build_lock_periods(log: DataFrame) -> DataFrame:
    """Convert deduplicated lock states into [`ts`, `until`) intervals, each ending at the next state.

    A resource's last state extends to the end of the log if held and is dropped if vacant. Zero-length intervals
    are also dropped.
    """
    states = Timeline.of(log, "resource", ["ts", "seq"]).scan(
        log, distinct=True, until=Following("ts")
    )
    until = F.coalesce("until", F.when(is_held(), max_subquery(log, "ts")))
    return states.select(
        "resource", "holder", "address", "ts", until.alias("until")
    ).where("until > ts")


def leader_availability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lock's daily availability from its confirmed, unconfirmed and vacant durations."""
    start = F.col("ts")
    end = F.col("until")
    day = F.col("day")
    days = F.sequence(
        F.unix_date(start.cast("date")), F.unix_date((end - MICROSECOND).cast("date"))
    )
    day_us = timedelta(days=1) // MICROSECOND
    overlap_us = F.least(epoch_micros(end), (day + 1) * day_us) - F.greatest(
        epoch_micros(start), day * day_us
    )

    def sum_duration(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("length")).otherwise(0))

    return (
        build_lock_periods(read_table(spark, data_dir, "leader_log"))
        .withColumn("day", F.explode(days))
        .withColumn("length", overlap_us)
        .groupBy("resource", F.date_from_unix_date(day).alias("lock_day"))
        .agg(
            sum_duration(is_held() & is_confirmed()).alias("confirmed_us"),
            sum_duration(is_held() & ~is_confirmed()).alias("unconfirmed_us"),
            sum_duration(~is_held()).alias("vacant_us"),
        )
        .withColumn(
            "availability",
            F.expr("confirmed_us / (confirmed_us + unconfirmed_us + vacant_us)"),
        )
    )


def leader_flapping(
    spark: SparkSession, data_dir: str, at_least: int = 4, minutes: int = 5
) -> DataFrame:
    """Find locks acquired `at_least` times or more in a sliding window of `minutes`, and report each lock's peak."""
    window = timedelta(minutes=minutes)
    ts = F.col("ts")
    log = read_table(spark, data_dir, "leader_log")
    acquisitions = materialize(
        ownership.find_acquisitions(log, "resource", "seq").select(
            "resource", "ts", "holder"
        )
    )

    # An acquisition enters the sliding window at `ts` and leaves it one microsecond after `ts + window`.
    deltas = F.stack(
        F.lit(2), ts, F.lit(1), ts + (window + MICROSECOND), F.lit(-1)
    ).alias("ts", "step")
    net_deltas = (
        acquisitions.select("resource", deltas)
        .groupBy("resource", "ts")
        .agg(
            F.sum("step").alias("step"),
            F.count_if(F.col("step") > 0).alias("acquisitions"),
        )
    )
    peaks = (
        Timeline.of(acquisitions, "resource", "ts")
        .scan(net_deltas, burst=RunningSum("step"))
        .groupBy("resource")
        .agg(
            F.sum("acquisitions").alias("acquisitions"),
            F.max("burst").alias("peak"),
            F.min_by("ts", F.struct(-F.col("burst"), "ts")).alias("peak_at"),
        )
        .where(F.col("peak") >= at_least)
    )
    return (
        lookup(acquisitions, peaks, "resource", "inner")
        .where(ts.between(F.col("peak_at") - window, F.col("peak_at")))
        .groupBy(*peaks.columns)
        .agg(F.count_distinct("holder").alias("peak_holders"))
    )


def _read_job_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "leader_log").withColumnRenamed(
        "resource", "job_id"
    )

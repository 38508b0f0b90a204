"""Queries on the log of completed checkpoints: retention, gaps, sizes and durations."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.states import TERMINAL_STATUSES
from holdfast.functions.times import micros_between
from holdfast.operators import merge, retention
from holdfast.operators.graphs import follow_chains
from holdfast.operators.measures import Previous
from holdfast.operators.ranking import latest_rows
from holdfast.operators.statistics import exact_percentiles
from holdfast.operators.timeline import Timeline
from holdfast.plans.views import current_checkpoints
from holdfast.session import materialize
from holdfast.sources.inputs import read_table


def retain_last_n(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return each job's `limit` checkpoints with the highest ids, regardless of write time."""
    checkpoints = current_checkpoints(
        read_table(spark, data_dir, "completed_checkpoints")
    )
    return retention.retain_last_n(
        checkpoints, "job_id", "checkpoint_id", limit
    ).select("job_id", "checkpoint_id", "recency", "seq", "ts", "state_bytes")


def version_summary(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Summarize retained checkpoints per job: count, retention limit, latest id and ids in ascending order."""
    versions = (
        read_table(spark, data_dir, "completed_checkpoints")
        .select("job_id", "checkpoint_id")
        .distinct()
    )
    return retention.version_summary(versions, "job_id", "checkpoint_id", limit)


def expired_versions(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Return the checkpoints beyond the retention limit, each with the checkpoint that evicts it."""
    completed = read_table(spark, data_dir, "completed_checkpoints")
    timeline = Timeline.of(completed, "job_id", "checkpoint_id")
    checkpoints = current_checkpoints(completed).select(
        "job_id", "checkpoint_id", "seq", "state_bytes"
    )
    return retention.expired_versions(
        checkpoints, "job_id", "checkpoint_id", limit, timeline
    )


def purge_terminated(
    spark: SparkSession,
    data_dir: str,
    terminal: Collection[str] = TERMINAL_STATUSES,
    purged: bool = False,
) -> DataFrame:
    """Return the checkpoint records of non-terminated jobs, or of terminated jobs if `purged` is true."""
    records = read_table(spark, data_dir, "completed_checkpoints").select(
        "seq", "job_id", "checkpoint_id", "ts", "state_bytes"
    )
    catalog = read_table(spark, data_dir, "job_catalog")
    result = merge.purge_terminated(
        records, catalog, "job_id", terminal, status="last_status"
    )
    return result.purged if purged else result.surviving


def checkpoint_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of ids that a job skipped or never completed, with the completion times of the adjacent ids."""
    completed = read_table(spark, data_dir, "completed_checkpoints")
    ids = completed.groupBy("job_id", "checkpoint_id").agg(F.min("ts").alias("ts"))
    pairs = Timeline.of(completed, "job_id", "checkpoint_id").scan(
        ids, lower=Previous(F.struct("checkpoint_id", "ts"))
    )
    previous_id = F.col("lower.checkpoint_id")
    current_id = F.col("checkpoint_id")
    return pairs.where(previous_id + 1 < current_id).select(
        "job_id",
        (previous_id + 1).alias("gap_start"),
        (current_id - 1).alias("gap_end"),
        (current_id - 1 - previous_id).alias("missing"),
        F.col("lower.ts").alias("before_ts"),
        F.col("ts").alias("after_ts"),
    )


def retention_cost_curve(
    spark: SparkSession, data_dir: str, up_to: int = 10
) -> DataFrame:
    """Compute the checkpoints and bytes retained per cluster for each retention limit from 1 to `up_to`."""
    retention.validate_retention_limit(up_to)
    checkpoints = current_checkpoints(
        read_table(spark, data_dir, "completed_checkpoints")
    )
    job_clusters = read_table(spark, data_dir, "job_catalog").select(
        "job_id", "cluster_id"
    )
    # One checkpoint beyond the highest limit is enough to determine which jobs each limit trims.
    latest = retention.retain_last_n(checkpoints, "job_id", "checkpoint_id", up_to + 1)
    by_recency = (
        latest.drop("cluster_id")
        .join(job_clusters, "job_id")
        .groupBy("cluster_id", "recency")
    )
    by_recency = by_recency.agg(
        F.count("*").alias("jobs"),
        F.sum(F.coalesce("state_bytes", F.lit(0))).alias("bytes"),
    )
    is_retained = F.expr("recency <= retention")
    is_first_trimmed = F.expr("recency = retention + 1")
    return (
        by_recency.withColumn(
            "retention", F.explode(F.sequence(F.lit(1), F.lit(up_to)))
        )
        .groupBy("cluster_id", "retention")
        .agg(
            F.sum(F.when(is_retained, F.col("jobs"))).alias("kept"),
            F.sum(F.when(is_retained, F.col("bytes"))).alias("kept_bytes"),
            F.sum(F.when(is_first_trimmed, F.col("jobs")).otherwise(0)).alias(
                "trimmed_jobs"
            ),
        )
    )


def subtask_state_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state size skew across each operator's subtasks in every job's latest checkpoint."""
    latest = latest_rows(
        read_table(spark, data_dir, "completed_checkpoints"),
        "job_id",
        ["checkpoint_id", "seq"],
    )
    zero = F.lit(0).cast("bigint")
    sizes = F.transform(
        F.coalesce("operator.subtask_bytes", F.array()),
        lambda size: F.coalesce(size, zero),
    )
    max_size = F.array_max("sizes")
    return (
        latest.select(
            "job_id",
            "checkpoint_id",
            F.posexplode("operator_states").alias("operator_index", "operator"),
        )
        .where("operator IS NOT NULL")
        .withColumn("sizes", sizes)
        .withColumn(
            "total_bytes", F.aggregate("sizes", zero, lambda acc, size: acc + size)
        )
        .select(
            "job_id",
            "operator_index",
            "checkpoint_id",
            "operator.operator_id",
            F.size("sizes").alias("subtasks"),
            "total_bytes",
            (F.array_position("sizes", max_size) - 1)
            .cast("int")
            .alias("heaviest_subtask"),
            F.try_divide(max_size, F.try_divide("total_bytes", F.size("sizes"))).alias(
                "skew"
            ),
        )
    )


def checkpoint_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up checkpoint counts, bytes and exact duration percentiles at cluster-day, cluster and fleet level."""
    duration = micros_between(F.col("triggered_at"), F.col("ts"))
    checkpoints = materialize(
        read_table(spark, data_dir, "completed_checkpoints")
        .select("seq", "job_id", "cluster_id", "state_bytes", "ts", "triggered_at")
        .distinct()
        .withColumns(
            {
                "day": F.col("ts").cast("date"),
                "duration": F.when(F.expr("ts >= triggered_at"), duration),
            }
        )
        .drop("seq", "ts", "triggered_at")
    )
    group_keys = ["level", "cluster_id", "checkpoint_day"]
    levels = F.expr(
        "stack(3, 'CLUSTER_DAY', cluster_id, day, 'CLUSTER', cluster_id, NULL, 'FLEET', NULL, NULL)"
    )
    stacked = checkpoints.select(
        levels.alias(*group_keys), "job_id", "state_bytes", "duration"
    )
    totals = stacked.groupBy(*group_keys).agg(
        F.count("*").alias("checkpoints"),
        F.count_distinct("job_id").alias("jobs"),
        F.sum(F.coalesce("state_bytes", F.lit(0))).alias("total_bytes"),
    )
    percentiles = exact_percentiles(
        stacked, group_keys, "duration", {"p50_us": 50, "p95_us": 95}
    )
    # Emit the fleet row even for empty input. Union and group instead of joining so that null keys match.
    fleet = spark.range(1).select(F.lit("FLEET").alias("level"))
    combined = totals.unionByName(percentiles, allowMissingColumns=True).unionByName(
        fleet, allowMissingColumns=True
    )
    counts = [
        F.coalesce(F.max(name), F.lit(0)).alias(name)
        for name in ("checkpoints", "jobs", "total_bytes")
    ]
    return combined.groupBy(*group_keys).agg(
        *counts, F.max("p50_us").alias("p50_us"), F.max("p95_us").alias("p95_us")
    )


def incremental_chain_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each checkpoint's chain back to its full checkpoint and sum the bytes that a restore must read.

    A chain is not `complete` if it stops at a base that is missing or not older.
    """
    checkpoints = current_checkpoints(
        read_table(spark, data_dir, "completed_checkpoints")
    )
    checkpoint_id = F.col("checkpoint_id")
    base_id = F.col("base_id")
    job_prefix = F.concat("job_id", F.lit(":"))
    chains = follow_chains(
        checkpoints.select("job_id", "checkpoint_id", "base_id", "state_bytes"),
        node=F.concat(job_prefix, checkpoint_id.cast("string")),
        parent=F.when(
            base_id < checkpoint_id, F.concat(job_prefix, base_id.cast("string"))
        ),
        label=F.struct(checkpoint_id.alias("id"), base_id.isNull().alias("is_full")),
        near=["job_id", "checkpoint_id"],
        weight=F.col("state_bytes"),
    )
    return chains.select(
        "job_id",
        "checkpoint_id",
        F.col("root.id").alias("root_id"),
        F.col("length").alias("chain_length"),
        F.col("total").alias("chain_bytes"),
        F.col("root.is_full").alias("complete"),
    )

"""Queries that interpret the key-value snapshot using each cluster's key layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.states import is_confirmed, is_held
from holdfast.operators import layout, retention
from holdfast.operators.joins import lookup
from holdfast.operators.layout import (
    CLUSTER_ROLES,
    JOB_KINDS,
    JOB_ROLE,
    cluster_layouts,
    parse_counter_value,
)
from holdfast.operators.measures import RunningCount
from holdfast.operators.timeline import Timeline
from holdfast.plans.views import (
    checkpoint_keys,
    join_cluster_layouts,
    readable_files,
    with_job_entry,
)
from holdfast.session import materialize
from holdfast.sources.inputs import read_table


def build_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build key paths for clusters, jobs and checkpoints from each cluster's layout, for export."""
    layouts = cluster_layouts(read_table(spark, data_dir, "ha_clusters"))
    jobs = read_table(spark, data_dir, "job_catalog").select("cluster_id", "job_id")
    completed = read_table(spark, data_dir, "completed_checkpoints")
    versions = completed.select(
        "job_id", F.col("checkpoint_id").alias("version_id")
    ).distinct()

    cluster_locks = layouts.select(
        "cluster_id",
        F.lit("leader").alias("kind"),
        F.explode(F.lit(list(CLUSTER_ROLES))).alias("role"),
    )
    job_keys = jobs.withColumn(
        "kind", F.explode(F.lit([*JOB_KINDS, "leader"]))
    ).withColumn("role", F.when(F.col("kind") == "leader", JOB_ROLE))
    checkpoints = lookup(versions, jobs, "job_id", "inner").withColumn(
        "kind", F.lit("checkpoint")
    )
    records = cluster_locks.unionByName(job_keys, allowMissingColumns=True)
    return layout.build_keys(
        records.unionByName(checkpoints, allowMissingColumns=True), layouts
    )


def parse_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each snapshot path into its cluster, kind, role, job and checkpoint, where applicable."""
    paths = read_table(spark, data_dir, "kv_snapshot").select("path")
    return layout.parse_keys(
        paths, cluster_layouts(read_table(spark, data_dir, "ha_clusters"))
    )


def leader_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's leader addresses from the held lock keys in the snapshot.

    A lock's value is the leader's address and token, separated by a space. Both are null if the value is malformed.
    """
    locks = layout.parse_lock_paths(
        read_table(spark, data_dir, "kv_snapshot").where(is_held())
    )
    fields = [
        F.nullif(
            F.regexp_extract("value", r"\A([^ ]+) ([^ ]+)\z", group_index), F.lit("")
        ).alias(name)
        for group_index, name in enumerate(["address", "token"], start=1)
    ]
    leaders = join_cluster_layouts(
        locks, cluster_layouts(read_table(spark, data_dir, "ha_clusters")), "leader"
    )
    return leaders.select("cluster_id", "role", "job_id", "holder", *fields).withColumn(
        "confirmed", is_confirmed()
    )


def recovery_points(spark: SparkSession, data_dir: str, limit: int = 3) -> DataFrame:
    """Check whether each job is recoverable when only its latest `limit` stored checkpoints must be readable."""
    layouts, keys = _read_stored_checkpoints(spark, data_dir)
    files = readable_files(read_table(spark, data_dir, "stored_files"))
    points = retention.recovery_points(
        keys, files, ["folder", "job_id"], "version_id", limit, "file_path", "readable"
    )
    return join_cluster_layouts(points, layouts, "checkpoint").select(
        "cluster_id", "job_id", "expected", "found", "recoverable", "restore_version"
    )


def stale_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose counter is missing, unreadable or behind, and would reissue an id that is already in use."""
    layouts = cluster_layouts(read_table(spark, data_dir, "ha_clusters"))
    return find_stale_counters(read_table(spark, data_dir, "kv_snapshot"), layouts)


def find_stale_counters(snapshot: DataFrame, layouts: DataFrame) -> DataFrame:
    """Compare each job's counter with its highest stored checkpoint id and return the jobs with a `finding`."""
    latest = (
        checkpoint_keys(snapshot, layouts)
        .groupBy("folder", "job_id")
        .agg(F.max("version_id").alias("latest_id"))
    )
    jobs = with_job_entry(
        join_cluster_layouts(latest, layouts, "checkpoint"), snapshot, "counter"
    )
    missing = F.col("counter_entry").isNull()
    next_id = F.col("next_id")
    finding = (
        F.when(missing, "NO_COUNTER")
        .when(next_id.isNull(), "UNREADABLE")
        .when(next_id <= F.col("latest_id"), "BEHIND")
    )
    return (
        jobs.withColumn(
            "next_id",
            F.when(missing, 0).otherwise(
                parse_counter_value(F.col("counter_entry.value"))
            ),
        )
        .select(
            "cluster_id", "job_id", "latest_id", "next_id", finding.alias("finding")
        )
        .where("finding IS NOT NULL")
    )


def text_order_restores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs that would restore an older checkpoint if unpadded ids were sorted lexicographically (9 after 10)."""
    layouts, keys = _read_stored_checkpoints(spark, data_dir)
    # Equal-length ids sort the same as text and as numbers, so any id greater than the lexicographic max is longer.
    by_length = keys.groupBy(
        "folder", "job_id", F.length(F.col("version_id").cast("string"))
    ).agg(F.max("version_id").alias("latest"), F.count("*").alias("ids"))
    jobs = by_length.groupBy("folder", "job_id").agg(
        F.max("latest").alias("numeric_latest"),
        F.max_by("latest", F.col("latest").cast("string")).alias("text_latest"),
        F.collect_list(F.struct("latest", "ids")).alias("lengths"),
    )
    longer_id_groups = F.filter(
        "lengths", lambda group: group["latest"] > F.col("text_latest")
    )
    skipped_count = F.aggregate(
        longer_id_groups, F.lit(0).cast("bigint"), lambda acc, group: acc + group["ids"]
    )
    return join_cluster_layouts(
        jobs.where("numeric_latest != text_latest"), layouts, "checkpoint"
    ).select(
        "cluster_id",
        "job_id",
        "numeric_latest",
        "text_latest",
        skipped_count.alias("newer_skipped"),
    )


def retention_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored checkpoints beyond their cluster's retention limit, left by lowered limits or failed deletes."""
    layouts, keys = _read_stored_checkpoints(spark, data_dir)
    keys = materialize(keys)
    ranked = (
        Timeline.of(keys, ["folder", "job_id"], "version_id")
        .reversed()
        .scan(keys, recency=RunningCount())
    )
    expired = join_cluster_layouts(
        ranked, layouts.where("retention >= 1"), "checkpoint"
    ).where("recency > retention")
    file_sizes = read_table(spark, data_dir, "stored_files").select(
        "file_path", "size_bytes"
    )
    return lookup(expired, file_sizes, "file_path").select(
        "cluster_id",
        "job_id",
        F.col("version_id").alias("checkpoint_id"),
        F.col("recency").cast("int"),
        "path",
        "file_path",
        "size_bytes",
    )


def _read_stored_checkpoints(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    layouts = cluster_layouts(read_table(spark, data_dir, "ha_clusters"))
    return layouts, checkpoint_keys(read_table(spark, data_dir, "kv_snapshot"), layouts)

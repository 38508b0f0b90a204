"""Failover recovery for a new leader: reload job graphs and checkpoints, and decide how each job resumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import require_empty
from holdfast.functions.states import REGISTRY_STATUSES
from holdfast.operators.joins import lookup, match_prefixes
from holdfast.operators.layout import (
    cluster_layouts,
    parse_counter_value,
    is_job_id,
    parse_job_paths,
)
from holdfast.operators.manifests import resolve_payloads
from holdfast.operators.merge import delete_keys
from holdfast.operators.retention import summarize_recovery
from holdfast.plans.views import (
    checkpoint_keys,
    join_cluster_layouts,
    readable_files,
    with_job_entry,
)
from holdfast.session import materialize
from holdfast.sources.inputs import read_table
from holdfast.sources.tables import Outputs


def checkpoint_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Resolve each job's checkpoint keys to files and, only if all are readable, select its restore point.

    Writes every checkpoint of the recoverable jobs, with its content, to `recovered`, and the keys that could
    not be read to `unreadable`. Both are keyed by `folder`, which avoids duplicate rows for clusters that share
    one. With `strict`, an unreadable key fails the run.
    """
    out = Outputs(spark, output_dir)
    layouts = cluster_layouts(read_table(spark, data_dir, "ha_clusters"))
    snapshot = read_table(spark, data_dir, "kv_snapshot")
    files = read_table(spark, data_dir, "stored_files")
    job_cols = ["folder", "job_id"]
    key_cols = [*job_cols, "version_id", "path", "file_path"]
    pointers = checkpoint_keys(snapshot, layouts)
    keys = materialize(
        resolve_payloads(pointers, readable_files(files), "file_path", "readable")
    )
    unreadable = out.publish("unreadable", keys.where("NOT resolved").select(*key_cols))
    if strict:
        require_empty(unreadable, "a job has a checkpoint that cannot be read")

    recoverable = delete_keys(keys.select(*key_cols), unreadable, job_cols)
    recovered = out.publish(
        "recovered",
        lookup(recoverable, files.select("file_path", "content"), "file_path", "inner"),
    )
    summary = summarize_recovery(keys, job_cols, "version_id")
    join_keys = [*job_cols, "restore_version"]
    restored = recovered.withColumnRenamed("version_id", "restore_version").join(
        summary, join_keys, "left_semi"
    )
    jobs = summary.join(
        restored.select(*join_keys, F.sha2("content", 256).alias("restore_sha256")),
        join_keys,
        "left",
    )
    jobs = jobs.select(*summary.columns, "restore_sha256")
    return join_cluster_layouts(jobs, layouts, "checkpoint").select(
        "cluster_id", *jobs.drop("folder").columns
    )


def job_graph_recovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Reload the job graphs for the keys under each cluster's graph folder, and return an `outcome` per key.

    Writes the graphs to `recovered`, the other keys to `quarantine`, and the clusters whose folder does not end
    in '/' to `refused_clusters`. With `strict`, an unrecovered key fails the run.
    """
    out = Outputs(spark, output_dir)
    folders = cluster_layouts(read_table(spark, data_dir, "ha_clusters")).select(
        "cluster_id", "graph_folder"
    )
    is_folder = F.col("graph_folder").endswith("/")
    out.publish("refused_clusters", folders.where(~is_folder))

    files = read_table(spark, data_dir, "stored_files")
    entries = read_table(spark, data_dir, "kv_snapshot").select(
        "path", F.col("value").alias("file_path")
    )
    relative_path = F.substr("path", F.length("graph_folder") + 1)
    keys = match_prefixes(entries, "path", folders.where(is_folder), "graph_folder")
    outcome = (
        F.when(F.isnull("job_id"), "BAD_KEY")
        .when(F.coalesce("file_path", F.lit("")) == "", "BAD_POINTER")
        .when(F.isnull("readable"), "MISSING")
        .when(~F.col("readable"), "UNREADABLE")
        .otherwise("RECOVERED")
    )
    keys = materialize(
        lookup(
            keys,
            files.select("file_path", F.isnotnull("content").alias("readable")),
            "file_path",
        )
        .withColumn("job_id", F.when(is_job_id(relative_path), relative_path))
        .select("cluster_id", "path", "job_id", outcome.alias("outcome"), "file_path")
    )
    quarantined = out.publish("quarantine", keys.where("outcome != 'RECOVERED'"))
    if strict:
        require_empty(quarantined, "a job graph cannot be recovered")

    graphs = files.select("file_path", F.col("content").alias("graph"))
    recovered = out.publish(
        "recovered",
        lookup(keys.where("outcome = 'RECOVERED'"), graphs, "file_path", "inner"),
    )
    metadata_cols = {
        "graph_bytes": F.length("graph").cast("bigint"),
        "graph_sha256": F.sha2("graph", 256),
    }
    report = recovered.withColumns(metadata_cols).unionByName(
        quarantined, allowMissingColumns=True
    )
    return report.drop("file_path", "graph")


def cluster_failover_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Determine how a new leader resumes each stored job.

    Overwrites the `plan` table, and writes the jobs that cannot be resumed to `failures`.
    """
    out = Outputs(spark, output_dir)
    layouts = cluster_layouts(read_table(spark, data_dir, "ha_clusters"))
    snapshot = read_table(spark, data_dir, "kv_snapshot")
    files = read_table(spark, data_dir, "stored_files")
    plan = out.publish("plan", plan_failover(snapshot, layouts, files))
    out.publish("failures", plan.where(F.col("action").startswith("BAD_")))
    return plan


def plan_failover(
    snapshot: DataFrame, layouts: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the status, counter and failover `action` for each cluster and job with a graph key.

    `DONE` jobs are skipped. The others restore their highest checkpoint version, or start fresh if they have none,
    unless any state they require is unreadable.
    """
    # Use a plain join both times so that the readable files are scanned and shuffled only once.
    readable = readable_files(files)
    graph_keys = parse_job_paths(
        snapshot.select("path", F.col("value").alias("file_path"))
    )
    jobs = join_cluster_layouts(graph_keys, layouts, "graph").join(
        readable, "file_path", "left"
    )
    jobs = with_job_entry(with_job_entry(jobs, snapshot, "status"), snapshot, "counter")
    pointers = checkpoint_keys(snapshot, layouts).withColumnRenamed(
        "folder", "checkpoint_folder"
    )
    checkpoints = pointers.join(readable, "file_path", "left").withColumn(
        "resolved", F.isnotnull("readable")
    )
    join_keys = ["checkpoint_folder", "job_id"]
    jobs = lookup(
        jobs, summarize_recovery(checkpoints, join_keys, "version_id"), join_keys
    )

    status = F.col("status_entry")
    counter = F.col("counter_entry")
    action = (
        F.when(
            ~F.coalesce(F.col("status").isin(*REGISTRY_STATUSES), F.lit(False)),
            "BAD_STATUS",
        )
        .when(F.col("status") == "DONE", "SKIP")
        .when(F.isnull("readable"), "BAD_GRAPH")
        .when(~F.col("recoverable"), "BAD_CHECKPOINT")
        .when(F.isnull("next_id"), "BAD_COUNTER")
        .when(F.col("recoverable"), "RESTORE")
        .otherwise("START_FRESH")
    )
    return (
        jobs.withColumn(
            "status", F.when(status.isNull(), "PENDING").otherwise(status["value"])
        )
        .withColumn(
            "next_id",
            F.when(counter.isNull(), 0).otherwise(
                parse_counter_value(counter["value"])
            ),
        )
        .withColumn("action", action)
        .withColumn(
            "restore_version",
            F.when(F.col("action") == "RESTORE", F.col("restore_version")),
        )
        .select(
            "cluster_id", "job_id", "status", "next_id", "action", "restore_version"
        )
    )

"""Garbage collection jobs. They publish the retained data and deletion lists, but delete nothing themselves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.states import PAYLOAD_KINDS, TERMINAL_STATUSES
from holdfast.functions.times import timestamp_literal
from holdfast.operators.graphs import nearest_sources
from holdfast.operators.joins import lookup
from holdfast.operators.layout import (
    JOB_KINDS,
    unpivot_cluster_folders,
    cluster_layouts,
    parse_key_paths,
)
from holdfast.operators.manifests import orphaned_payloads
from holdfast.operators.merge import delete_keys
from holdfast.plans.storage import IN_FLIGHT_SINCE, build_dependency_edges
from holdfast.session import materialize
from holdfast.sources.inputs import read_table
from holdfast.sources.snapshots import publish_snapshot
from holdfast.sources.tables import Outputs

RETIRED_KINDS = (*JOB_KINDS, "checkpoint")


def job_retirement_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop the keys of terminated jobs and the files referenced only by those keys, and return per-job totals.

    Writes the retained `snapshot`, the retained `files` and the `deleted` list, strictly in that order.
    No step leaves a dangling reference, and rerunning the job completes an interrupted run.
    """
    out = Outputs(spark, output_dir)
    snapshot = read_table(spark, data_dir, "kv_snapshot")
    files = read_table(spark, data_dir, "stored_files")
    terminated_jobs = read_table(spark, data_dir, "job_catalog").where(
        F.col("last_status").isin(*TERMINAL_STATUSES)
    )
    folders = unpivot_cluster_folders(
        cluster_layouts(read_table(spark, data_dir, "ha_clusters")), RETIRED_KINDS
    )
    job_folders = lookup(
        terminated_jobs.select("job_id", "cluster_id"), folders, "cluster_id", "inner"
    )
    payload_path = F.when(F.col("kind").isin(*PAYLOAD_KINDS), F.col("value"))
    retired_keys = materialize(
        lookup(
            parse_key_paths(snapshot, RETIRED_KINDS),
            job_folders,
            ["job_id", "kind", "folder"],
            "left_semi",
        )
        .groupBy("job_id", "path")
        .agg(F.max(payload_path).alias("file_path"))
    )

    retained = publish_snapshot(out, delete_keys(snapshot, retired_keys, "path"))
    file_refs = retired_keys.select("job_id", "file_path").distinct()
    file_refs = lookup(
        file_refs, files.select("file_path", "size_bytes"), "file_path", "inner"
    )
    orphans = materialize(
        orphaned_payloads(
            file_refs, retained.withColumnRenamed("value", "file_path"), "file_path"
        )
    )
    out.publish("files", delete_keys(files, orphans, "file_path"))
    deleted = out.publish(
        "deleted",
        orphans.select(
            "job_id",
            F.lit("file").alias("what"),
            F.col("file_path").alias("path"),
            "size_bytes",
        ).unionByName(
            retired_keys.select("job_id", F.lit("key").alias("what"), "path"),
            allowMissingColumns=True,
        ),
    )

    totals = deleted.groupBy("job_id").agg(
        F.count_if(F.col("what") == "key").alias("keys_deleted"),
        F.count_if(F.col("what") == "file").alias("files_deleted"),
        F.sum("size_bytes").alias("bytes_freed"),
    )
    return terminated_jobs.select("job_id").join(totals, "job_id", "left").fillna(0)


def storage_mark_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    in_flight_since: str = IN_FLIGHT_SINCE,
) -> DataFrame:
    """Find all unreachable files in storage, including shared state, using mark-and-sweep.

    The roots are files that are referenced by a key or may still be in flight; `hops` is the distance from the
    nearest root. Writes `marks`, and the unmarked files to `deletion_list`.
    """
    out = Outputs(spark, output_dir)
    files = read_table(spark, data_dir, "stored_files")
    file_refs = (
        read_table(spark, data_dir, "kv_snapshot")
        .select(F.col("value").alias("file_path"))
        .distinct()
    )
    in_flight = F.col("written_at") >= timestamp_literal(in_flight_since)
    roots = files.where(in_flight).unionByName(
        files.where(~in_flight).join(file_refs, "file_path", "left_semi")
    )
    reachable = nearest_sources(
        build_dependency_edges(files),
        materialize(roots.select(F.col("file_path").alias("node"))),
    )
    marked = files.join(
        reachable.withColumnRenamed("node", "file_path"), "file_path", "left"
    )
    is_live = F.isnotnull("hops").alias("live")
    marks = out.publish(
        "marks", marked.select("file_path", "kind", "size_bytes", is_live, "hops")
    )
    out.publish("deletion_list", marks.where("NOT live").drop("live", "hops"))
    return marks

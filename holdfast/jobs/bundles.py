"""Export jobs with all the dependencies required to recover them at another site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import require_empty
from holdfast.functions.states import PAYLOAD_KINDS
from holdfast.operators.graphs import reachable
from holdfast.operators.joins import lookup
from holdfast.operators.layout import JOB_KINDS, cluster_keys, cluster_layouts
from holdfast.plans.storage import build_dependency_edges
from holdfast.session import materialize
from holdfast.sources.inputs import read_table
from holdfast.sources.tables import Outputs

JOB_KEY_COLUMNS = ["cluster_id", "job_id"]
EXPORTED_KINDS = [*JOB_KINDS, "checkpoint"]


def job_bundle_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each job that has a graph key as an all-or-nothing bundle, and report the size of its dependencies.

    Writes the deduplicated `files` first, then the job-to-file mapping `needs`, and the jobs' `keys` last. A job is
    skipped if a required file is missing or a key does not reference a readable file. `failures` records the reason.
    """
    out = Outputs(spark, output_dir)
    files = read_table(spark, data_dir, "stored_files")
    file_metadata = materialize(
        files.select(
            "file_path", "size_bytes", F.isnotnull("content").alias("readable")
        )
    )
    snapshot = read_table(spark, data_dir, "kv_snapshot")
    layouts = cluster_layouts(read_table(spark, data_dir, "ha_clusters"))
    keys = materialize(
        cluster_keys(snapshot, layouts, EXPORTED_KINDS).select(
            *JOB_KEY_COLUMNS, "kind", *snapshot.columns
        )
    )
    jobs = keys.where("kind = 'graph'").select(*JOB_KEY_COLUMNS)
    pointers = _select_pointers(lookup(keys, jobs, JOB_KEY_COLUMNS, "left_semi"))
    dependencies = materialize(
        lookup(find_required_files(pointers, files), file_metadata, "file_path")
    )

    missing = dependencies.where("size_bytes IS NULL").select(
        *JOB_KEY_COLUMNS, "file_path", F.lit("MISSING_FILE").alias("problem")
    )
    unreadable = lookup(
        pointers, file_metadata.where("readable"), "file_path", "left_anti"
    )
    failures = missing.unionByName(
        unreadable.withColumn("problem", F.lit("UNREADABLE_KEY")),
        allowMissingColumns=True,
    )
    failed_jobs = out.publish("failures", failures).select(*JOB_KEY_COLUMNS).distinct()

    exported = lookup(dependencies, failed_jobs, JOB_KEY_COLUMNS, "left_anti").select(
        *JOB_KEY_COLUMNS, "file_path"
    )
    out.publish(
        "files",
        files.join(exported.select("file_path").distinct(), "file_path", "left_semi"),
    )
    out.publish("needs", exported)
    out.publish(
        "keys",
        lookup(
            keys,
            jobs.join(failed_jobs, JOB_KEY_COLUMNS, "left_anti"),
            JOB_KEY_COLUMNS,
            "left_semi",
        ),
    )
    validate_export(out)
    report = jobs.join(
        _aggregate_file_sizes(dependencies), JOB_KEY_COLUMNS, "left"
    ).fillna(0)
    return report.join(
        failed_jobs.withColumn("exported", F.lit(False)), JOB_KEY_COLUMNS, "left"
    ).fillna({"exported": True})


def find_required_files(pointers: DataFrame, files: DataFrame) -> DataFrame:
    """Return each job's direct and transitive `file_path` dependencies, including files missing from storage."""
    start_nodes = pointers.select(
        F.struct(*JOB_KEY_COLUMNS).alias("group"), F.col("file_path").alias("node")
    ).dropna()
    return reachable(build_dependency_edges(files), start_nodes).select(
        "group.*", F.col("node").alias("file_path")
    )


def validate_export(out: Outputs) -> None:
    """Raise a `ValidationError` if a pointer or file reference targets a file missing from the export in `out`."""
    files = out.table("files").read()
    referenced = (
        _select_pointers(out.table("keys").read())
        .select("file_path")
        .union(files.select(F.explode("refs")).dropna())
    )
    require_empty(
        referenced.distinct().join(files, "file_path", "left_anti"),
        "the export lacks a file",
    )


def _select_pointers(keys: DataFrame) -> DataFrame:
    return keys.where(F.col("kind").isin(*PAYLOAD_KINDS)).select(
        *JOB_KEY_COLUMNS, "path", F.col("value").alias("file_path")
    )


def _aggregate_file_sizes(dependencies: DataFrame) -> DataFrame:
    ref_counts = dependencies.groupBy("file_path").agg(F.count("*").alias("users"))
    return (
        lookup(dependencies, ref_counts, "file_path")
        .groupBy(*JOB_KEY_COLUMNS)
        .agg(
            F.count("size_bytes").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.sum(F.when(F.col("users") > 1, F.col("size_bytes"))).alias(
                "shared_bytes"
            ),
            F.count_if(F.isnull("size_bytes")).alias("missing"),
        )
    )

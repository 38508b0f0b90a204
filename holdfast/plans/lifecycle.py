"""Queries on the job lifecycle: reported statuses, runs and restore lineage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import is_distinct_from
from holdfast.functions.states import REGISTRY_WRITES
from holdfast.functions.times import micros_between
from holdfast.operators import merge
from holdfast.operators.graphs import follow_chains
from holdfast.operators.joins import as_of, lookup
from holdfast.operators.measures import Following, Previous, RunningCount
from holdfast.operators.ranking import latest_rows
from holdfast.operators.timeline import Timeline
from holdfast.sources.inputs import read_table


def lookup_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted job's latest status from any holder, defaulting to `PENDING` if missing or cleared."""
    calls = read_table(spark, data_dir, "status_calls").where(_is_write())
    statuses = (
        latest_rows(calls, "job_id", "seq")
        .where("op != 'CLEAR'")
        .withColumnRenamed("op", "status")
    )
    jobs = read_table(spark, data_dir, "job_catalog").select("job_id", "cluster_id")
    return merge.lookup_with_default(jobs, statuses, "job_id", "status")


def status_at_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checkpoints that completed while their job's latest status was pending or done rather than running."""
    checkpoints = read_table(spark, data_dir, "completed_checkpoints").select(
        "seq", "job_id", "checkpoint_id"
    )
    calls = (
        read_table(spark, data_dir, "status_calls")
        .where(_is_write())
        .select("job_id", "seq", "op")
    )
    op = F.col("state.op")
    status = F.when(op != "CLEAR", op).otherwise("PENDING")
    return (
        as_of(checkpoints, calls, "job_id", "seq", distinct=True)
        .select(
            *checkpoints.columns,
            status.alias("status"),
            F.col("state.seq").alias("status_seq")
        )
        .where("status != 'RUNNING'")
    )


def job_run_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group status calls into runs, with start and end times, restart count and distinct leader count."""
    calls = read_table(spark, data_dir, "status_calls")
    timeline = Timeline.of(calls, "job_id", "seq")
    running_calls = timeline.scan(
        calls.where(_is_write()),
        distinct=True,
        before=Previous("op"),
        after=Following(F.struct("op", "ts")),
    ).where("op = 'RUNNING'")
    runs = (
        timeline.scan(
            running_calls,
            run_no=RunningCount(is_distinct_from(F.col("op"), F.col("before"))),
        )
        .groupBy("job_id", "run_no")
        .agg(
            F.min_by("ts", "seq").alias("started_at"),
            (F.count("*") - 1).alias("restarts"),
            F.count_distinct("holder").alias("holders"),
            F.max_by("after", "seq").alias("end"),
        )
    )
    end_cols = {"ended_by": F.col("end.op"), "ended_at": F.col("end.ts")}
    return runs.withColumns(
        {
            **end_cols,
            "duration_us": micros_between(F.col("started_at"), F.col("end.ts")),
        }
    ).drop("end")


def job_restore_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each job's restore lineage back to its root job.

    The `outcome` is `FRESH` if the root job was not restored, `UNKNOWN_SOURCE` if it references a job missing from
    the catalog, and `LOOP` if reused job ids form a cycle.
    """
    jobs = read_table(spark, data_dir, "job_catalog").select(
        "job_id", "restored_from", "cluster_id", "submitted_at"
    )
    parent_id = F.col("restored_from")
    origin = F.struct(
        "job_id",
        F.when(parent_id.isNull(), "FRESH")
        .otherwise("UNKNOWN_SOURCE")
        .alias("outcome"),
    )
    lineage = follow_chains(
        jobs,
        F.col("job_id"),
        parent_id,
        label=origin,
        near=["cluster_id", "submitted_at"],
    ).select(
        "job_id",
        F.coalesce("root.outcome", F.lit("LOOP")).alias("outcome"),
        F.col("root.job_id").alias("origin_job"),
        (F.col("length") - 1).alias("generations"),
    )
    return lookup(
        lineage,
        lineage.groupBy("origin_job").agg(F.count("*").alias("family_size")),
        "origin_job",
    )


def _is_write() -> Column:
    return F.col("op").isin(*REGISTRY_WRITES)

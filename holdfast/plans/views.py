"""Derived tables shared by several queries and jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.states import SESSION_TTL, TERMINAL_STATUSES, is_heartbeat
from holdfast.operators.joins import max_subquery, lookup
from holdfast.operators.layout import parse_checkpoint_paths
from holdfast.operators.liveness import heartbeat_sessions
from holdfast.operators.ranking import latest_rows

BEFORE_ANY_SEQ = -(2**63)


def current_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Return the latest row per job and checkpoint id, since rewriting an id overwrites its earlier content."""
    return latest_rows(checkpoints, ["job_id", "checkpoint_id"], "seq")


def counter_action() -> Column:
    """Normalize a counter call's `op` for the sequence operators. A shutdown with a terminal status is a `RESET`."""
    op = F.col("op")
    is_terminal_shutdown = (op == "SHUTDOWN") & F.col("job_status").isin(
        *TERMINAL_STATUSES
    )
    is_update = (op == "NEXT") | ((op == "SET") & F.col("set_to").isNotNull())
    return (
        F.when(is_terminal_shutdown, "RESET")
        .when(is_update, op)
        .otherwise("NONE")
        .alias("op")
    )


def counter_log(calls: DataFrame) -> DataFrame:
    """Project counter calls to the columns the sequence operators need."""
    return calls.select("seq", "job_id", counter_action(), "set_to")


def changes_after_snapshot(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the changes after the snapshot's last write, or all changes if the snapshot is empty."""
    # Apply the default inside the subquery, since only a plain comparison can be pushed down to the Parquet reader.
    last_index = snapshot.select(
        F.coalesce(F.max("modify_index"), F.lit(BEFORE_ANY_SEQ))
    ).scalar()
    return changes.where(F.col("seq") > last_index)


def changes_until_snapshot(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the log rows up to and including the snapshot's last write."""
    return changes.where(F.col("seq") <= max_subquery(snapshot, "modify_index"))


def holder_sessions(heartbeats: DataFrame) -> DataFrame:
    """Sessionize successful heartbeats by holder."""
    return heartbeat_sessions(
        heartbeats.where(is_heartbeat()), "holder", "ts", SESSION_TTL
    )


def checkpoint_keys(snapshot: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the checkpoint keys in any cluster's folder, without duplicates when clusters share a folder.

    Columns: `folder`, `job_id`, `version_id`, `path`, and the pointer as `file_path`.
    """
    parsed_paths = parse_checkpoint_paths(
        snapshot.select("path", F.col("value").alias("file_path"))
    )
    folders = layouts.select(F.col("checkpoint_folder").alias("folder")).distinct()
    return lookup(parsed_paths, folders, "folder", "left_semi")


def join_cluster_layouts(df: DataFrame, layouts: DataFrame, kind: str) -> DataFrame:
    """Inner join `df` to the layouts on `folder` = `<kind>_folder`, repeating each row per matching cluster."""
    return lookup(
        df, layouts.withColumn("folder", F.col(f"{kind}_folder")), "folder", "inner"
    )


def readable_files(files: DataFrame) -> DataFrame:
    """Return only the path and a `readable` flag for each file with non-null content."""
    return files.where("content IS NOT NULL").select(
        "file_path", F.lit(True).alias("readable")
    )


def with_job_entry(jobs: DataFrame, snapshot: DataFrame, kind: str) -> DataFrame:
    """Add `<kind>_entry`, a struct with the `value` of the job's key in `<kind>_folder`, or null if it is absent."""
    entries = snapshot.select(
        F.col("path").alias("_path"), F.struct("value").alias(f"{kind}_entry")
    )
    return (
        jobs.withColumn("_path", F.concat(f"{kind}_folder", "job_id"))
        .join(entries, "_path", "left")
        .drop("_path")
    )

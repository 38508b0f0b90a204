"""Repair a corrupted snapshot so that every job in it can restart or is reported as lost.

The store is repaired as of the snapshot time, which is also when the files were listed. Each step takes and
returns entries with a `repair` column that records the last repair applied:

    RESTORED_KEY      the log contains a write that is missing from the snapshot
    RESTORED_VALUE    the log's latest write is at least as new as the snapshot entry and differs from it
    REMOVED_LEFTOVER  the log deleted the key after the snapshot entry was written
    REPOINTED         the pointer had no usable file, but an earlier one since the key's last delete does
    DROPPED_POINTER   no such pointer is usable; a job without its graph must be resubmitted
    RESET_STATUS      the status was invalid and was derived from the catalog
    ADVANCED_COUNTER  the counter was missing, invalid or stale, and now exceeds every known id
    RELEASED_LOCK     the entry was valid but held by a dead session

A file is usable if it is readable and none of its transitive dependencies are lost.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import is_distinct_from
from holdfast.functions.states import (
    PAYLOAD_KINDS,
    REGISTRY_STATUSES,
    SESSION_TTL,
    TERMINAL_STATUSES,
    is_heartbeat,
    is_delete,
    is_held,
)
from holdfast.operators.joins import max_subquery, lookup
from holdfast.operators.layout import (
    cluster_layouts,
    parse_counter_value,
    parse_job_paths,
    parse_keys,
)
from holdfast.operators.ranking import latest_rows
from holdfast.plans.keys import find_stale_counters
from holdfast.plans.storage import find_broken_files
from holdfast.plans.views import (
    changes_until_snapshot,
    checkpoint_keys,
    join_cluster_layouts,
    readable_files,
)
from holdfast.session import materialize
from holdfast.sources.inputs import read_table
from holdfast.sources.snapshots import publish_snapshot
from holdfast.sources.tables import Outputs


def store_repair_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore missing keys from the log, repair pointers, statuses and counters, and release stale locks.

    Writes the repaired `snapshot` and the `lost_jobs`, which no longer have a graph key in it. Returns the
    `repairs`: one row per key that differs from the original snapshot.
    """
    out = Outputs(spark, output_dir)
    snapshot = read_table(spark, data_dir, "kv_snapshot")
    layouts = cluster_layouts(read_table(spark, data_dir, "ha_clusters"))
    changes = changes_until_snapshot(
        read_table(spark, data_dir, "kv_changes"), snapshot
    )
    completed = changes_until_snapshot(
        read_table(spark, data_dir, "completed_checkpoints"), snapshot
    )

    entries = materialize(
        parse_keys(materialize(restore_from_log(snapshot, changes)), layouts)
    )
    entries = materialize(
        repair_pointers(entries, changes, read_table(spark, data_dir, "stored_files"))
    )
    entries = repair_counters(entries, layouts, completed)
    entries = repair_statuses(entries, read_table(spark, data_dir, "job_catalog"))
    snapshot_ts = changes.select(F.max_by("ts", "seq")).scalar()
    entries = release_stale_locks(
        entries, read_table(spark, data_dir, "heartbeats"), snapshot_ts
    )

    entry = F.when(F.col("present"), F.struct("value", "holder"))
    entries = materialize(
        entries.withColumn("changed", is_distinct_from(entry, F.col("dumped")))
    )
    # Repairs use the snapshot's max index, which orders them after all replayed writes and before any future write.
    index = F.when(F.col("changed"), max_subquery(snapshot, "modify_index")).otherwise(
        F.col("modify_index")
    )
    repaired = entries.where("present").select(
        "path", "value", index.alias("modify_index"), "holder"
    )
    out.publish("lost_jobs", lost_jobs(entries, layouts))
    publish_snapshot(out, repaired)
    repairs = entries.where("changed").select(
        "path",
        "kind",
        "job_id",
        "repair",
        F.col("dumped.value").alias("old_value"),
        entry["value"].alias("new_value"),
        F.col("dumped.holder").alias("old_holder"),
        entry["holder"].alias("new_holder"),
    )
    return out.publish("repairs", repairs)


def restore_from_log(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each key's latest change unless the snapshot entry is newer, keeping the original entry in `dumped`."""
    logged = F.col("logged")
    latest_changes = latest_rows(changes, "path", "seq").select(
        "path",
        F.struct("seq", "value", "holder", (~is_delete()).alias("present")).alias(
            "logged"
        ),
    )
    entries = snapshot.withColumn("dumped", F.struct("value", "holder")).join(
        latest_changes, "path", "full"
    )
    entries = entries.withColumns(
        {"present": F.isnotnull("dumped"), "repair": F.lit(None).cast("string")}
    )
    repair = (
        F.when(~logged["present"], "REMOVED_LEFTOVER")
        .when(F.isnull("dumped"), "RESTORED_KEY")
        .when(
            is_distinct_from(
                F.col("dumped"), F.struct("logged.value", "logged.holder")
            ),
            "RESTORED_VALUE",
        )
    )
    should_replay = F.isnull("dumped") | (logged["seq"] >= F.col("modify_index"))
    replayed_cols = {name: logged[name] for name in ("value", "holder", "present")}
    entries = _update_where(
        entries,
        should_replay,
        repair=repair,
        modify_index=logged["seq"],
        **replayed_cols
    )
    return entries.where("present OR dumped IS NOT NULL").drop("logged")


def lost_jobs(entries: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return each cluster's jobs whose graph key a `repair` removed, with any `restore_version` to resubmit from."""
    jobs = join_cluster_layouts(
        parse_job_paths(entries.where("NOT present").select("path", "repair")),
        layouts,
        "graph",
    )
    join_keys = ["checkpoint_folder", "job_id"]
    checkpoints = checkpoint_keys(entries.where("present"), layouts).withColumnRenamed(
        "folder", "checkpoint_folder"
    )
    restore_points = checkpoints.groupBy(*join_keys).agg(
        F.max("version_id").alias("restore_version")
    )
    return jobs.join(restore_points, join_keys, "left").select(
        "cluster_id", "job_id", "repair", "restore_version"
    )


def repair_pointers(
    entries: DataFrame, changes: DataFrame, files: DataFrame
) -> DataFrame:
    """Repoint broken graph and checkpoint keys to the latest usable file since their last delete, or drop them.

    One unusable checkpoint blocks a job's recovery, so dropping its key lets the job use the others.
    """
    intact_files = readable_files(files).join(
        find_broken_files(files), "file_path", "left_anti"
    )
    usable = materialize(intact_files.withColumnRenamed("file_path", "value"))
    entries = lookup(entries, usable, "value")
    is_broken = (
        F.col("present") & F.col("kind").isin(*PAYLOAD_KINDS) & F.isnull("readable")
    )
    history = lookup(
        lookup(changes, entries.where(is_broken).select("path"), "path", "left_semi"),
        usable,
        "value",
    )
    latest_candidates = latest_rows(
        history.where(is_delete() | F.isnotnull("readable")), "path", "seq"
    )
    fallbacks = latest_candidates.where(~is_delete()).select(
        "path", F.col("value").alias("older")
    )
    entries = lookup(entries.withColumn("broken", is_broken), fallbacks, "path")
    has_fallback = F.isnotnull("older")
    repair = F.when(has_fallback, "REPOINTED").otherwise("DROPPED_POINTER")
    repaired = _update_where(
        entries,
        F.col("broken"),
        repair=repair,
        value=F.col("older"),
        present=has_fallback,
    )
    return repaired.drop("readable", "broken", "older")


def repair_counters(
    entries: DataFrame, layouts: DataFrame, completed: DataFrame
) -> DataFrame:
    """Advance each counter that is invalid, or would reuse a stored id, past all ids that its job has used."""
    present = entries.where("present")
    layouts = layouts.groupBy("checkpoint_folder", "counter_folder").agg(
        F.min("cluster_id").alias("cluster_id")
    )
    stale = lookup(
        find_stale_counters(present, layouts), layouts, "cluster_id", "inner"
    ).select(F.concat("counter_folder", "job_id").alias("path"), "job_id", "latest_id")
    invalid = present.where(
        (F.col("kind") == "counter") & parse_counter_value(F.col("value")).isNull()
    )
    max_used_ids = completed.groupBy("job_id").agg(
        F.max("checkpoint_id").alias("used_id")
    )
    next_id = F.greatest(F.max("latest_id"), F.max("used_id"), F.lit(-1)) + 1
    targets = (
        lookup(
            stale.unionByName(
                invalid.select("path", "job_id"), allowMissingColumns=True
            ),
            max_used_ids,
            "job_id",
        )
        .groupBy("path")
        .agg(
            F.max("job_id").alias("counted_job"), next_id.cast("string").alias("target")
        )
    )
    return _update_where(
        entries.join(targets, "path", "full"),
        F.isnotnull("target"),
        repair=F.lit("ADVANCED_COUNTER"),
        value=F.col("target"),
        present=F.lit(True),
        kind=F.lit("counter"),
        job_id=F.col("counted_job"),
    ).drop("counted_job", "target")


def repair_statuses(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace invalid statuses with `DONE` if the job's catalog status is terminal, or `RUNNING` otherwise."""
    is_invalid = (F.col("kind") == "status") & ~F.coalesce(
        F.col("value").isin(*REGISTRY_STATUSES), F.lit(False)
    )
    status = F.when(F.col("last_status").isin(*TERMINAL_STATUSES), "DONE").otherwise(
        "RUNNING"
    )
    entries = lookup(entries, catalog.select("job_id", "last_status"), "job_id")
    repaired = _update_where(
        entries,
        F.col("present") & is_invalid,
        repair=F.lit("RESET_STATUS"),
        value=status,
    )
    return repaired.drop("last_status")


def release_stale_locks(
    entries: DataFrame, heartbeats: DataFrame, now: Column
) -> DataFrame:
    """Release keys whose holder has no live session as of `now`. Releasing a leader lock also clears its address."""
    recent_calls = heartbeats.where(
        F.col("ok") & F.col("ts").between(now - SESSION_TTL, now)
    )
    latest_calls = latest_rows(
        recent_calls.withColumn("stopped", ~is_heartbeat()), "holder", ["ts", "stopped"]
    )
    entries = lookup(entries, latest_calls.select("holder", "stopped"), "holder")
    return _update_where(
        entries,
        is_held() & now.isNotNull() & F.coalesce("stopped", F.lit(True)),
        repair=F.coalesce("repair", F.lit("RELEASED_LOCK")),
        holder=F.lit(None),
        value=F.when(F.col("kind") == "leader", "").otherwise(F.col("value")),
    ).drop("stopped")


def _update_where(entries: DataFrame, condition: Column, **values: Column) -> DataFrame:
    """Update columns on the rows that match `condition`. All expressions are evaluated against the original row."""
    return entries.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )

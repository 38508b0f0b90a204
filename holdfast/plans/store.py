"""Queries on the key/value store's snapshot and its changelog, which covers writes before and after the snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import is_distinct_from
from holdfast.functions.paths import depth, folder_at, parent_folder
from holdfast.functions.states import is_delete
from holdfast.functions.times import epoch_hours, from_epoch_hours, timestamp_literal
from holdfast.operators import changelog, merge
from holdfast.operators.measures import Following, Previous, RunningSum
from holdfast.operators.timeline import Timeline
from holdfast.plans.views import changes_after_snapshot, changes_until_snapshot
from holdfast.session import materialize
from holdfast.sources import snapshots
from holdfast.sources.inputs import read_table, table_location


def scan_prefix(
    spark: SparkSession, data_dir: str, prefix: str = "prod/", keys_only: bool = False
) -> DataFrame:
    """Recursively list the stored keys under a prefix, with the last segment of each path."""
    return snapshots.scan_prefix(
        spark, table_location(data_dir, "kv_snapshot"), prefix, keys_only
    )


def delete_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot without the keys deleted after it was taken, even if they were later recreated."""
    snapshot = read_table(spark, data_dir, "kv_snapshot")
    deletes = changes_after_snapshot(
        read_table(spark, data_dir, "kv_changes"), snapshot
    ).where(is_delete())
    return merge.delete_keys(snapshot, deletes, "path")


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changelog to the latest value per key, excluding deleted keys."""
    changes = read_table(spark, data_dir, "kv_changes")
    return changelog.latest_state(changes, "path", "seq").select(
        "path", "value", "holder", "seq", "ts"
    )


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the changelog into a feed of additions and removals, each with the previous state."""
    return changelog.change_feed(
        read_table(spark, data_dir, "kv_changes"), "path", "seq"
    )


def state_as_of(
    spark: SparkSession, data_dir: str, time: str = "2025-03-06 00:00:00"
) -> DataFrame:
    """Reconstruct the store as of `time`, with each key's create index and write count since creation."""
    changes = read_table(spark, data_dir, "kv_changes").where(
        F.col("ts") <= timestamp_literal(time)
    )
    return changelog.current_lives(
        changes.drop("ts", "received_at"), "path", "seq"
    ).select(
        "path",
        "value",
        "holder",
        F.col("seq").alias("modify_index"),
        F.col("created").alias("create_index"),
        F.col("writes").alias("version"),
    )


def key_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each key: one row per period in which its value was unchanged."""
    return changelog.value_history(
        read_table(spark, data_dir, "kv_changes"), "path", "seq"
    )


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: str = "2025-03-05 00:00:00",
    new: str = "2025-03-07 00:00:00",
) -> DataFrame:
    """Return the net changes between two times, excluding keys that were reverted, or created and then deleted."""
    changes = read_table(spark, data_dir, "kv_changes")
    ts = F.col("ts")
    return changelog.net_changes(
        changes,
        "path",
        "seq",
        in_old=ts <= timestamp_literal(old),
        in_new=ts <= timestamp_literal(new),
    )


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the changelog up to the snapshot and return mismatched keys, to detect lost or corrupted writes."""
    snapshot = read_table(spark, data_dir, "kv_snapshot")
    replayed = changelog.latest_state(
        changes_until_snapshot(read_table(spark, data_dir, "kv_changes"), snapshot),
        "path",
        "seq",
    )
    snapshot_state = snapshot.select(
        "path", F.col("value").alias("snapshot_value"), "modify_index"
    )
    log_state = replayed.select(
        "path", F.col("value").alias("log_value"), F.col("seq").alias("log_seq")
    )
    mismatch_type = (
        F.when(F.col("log_seq").isNull(), "ONLY_IN_SNAPSHOT")
        .when(F.col("modify_index").isNull(), "ONLY_IN_LOG")
        .when(F.col("modify_index") != F.col("log_seq"), "INDEX_DIFFERS")
        .when(
            is_distinct_from(F.col("snapshot_value"), F.col("log_value")),
            "VALUE_DIFFERS",
        )
    )
    return (
        snapshot_state.join(log_state, "path", "full")
        .select(
            "path",
            mismatch_type.alias("finding"),
            "snapshot_value",
            "modify_index",
            "log_value",
            "log_seq",
        )
        .where("finding IS NOT NULL")
    )


def namespace_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up key counts, held key counts and value bytes for each folder at every depth; '' is the root."""
    folder_stats = (
        read_table(spark, data_dir, "kv_snapshot")
        .groupBy(parent_folder(F.col("path")).alias("innermost"))
        .agg(
            F.count("*").alias("keys"),
            F.count("holder").alias("held_keys"),
            F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("value_bytes"),
            F.max("modify_index").alias("last_index"),
        )
    )
    direct_parent = F.col("innermost")
    return (
        folder_stats.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), depth(direct_parent)))
        )
        .withColumn("folder", folder_at(direct_parent, F.col("depth")))
        .groupBy("folder", "depth")
        .agg(
            F.sum("keys").alias("key_count"),
            F.sum(
                F.when(F.col("folder") == direct_parent, F.col("keys")).otherwise(0)
            ).alias("direct_keys"),
            F.sum("held_keys").alias("held_keys"),
            F.sum("value_bytes").alias("value_bytes"),
            F.max("last_index").alias("last_index"),
        )
    )


def live_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count created, removed and live keys per hour to detect leaks, filling in hours with no changes."""
    changes = read_table(spark, data_dir, "kv_changes")
    transitions = Timeline.of(changes, "path", "seq").scan(
        changes, distinct=True, was_present=Previous(~is_delete())
    )
    was_present = F.coalesce("was_present", F.lit(False))
    hourly_counts = materialize(
        transitions.groupBy(epoch_hours(F.col("ts")).alias("hour")).agg(
            F.count_if(~is_delete() & ~was_present).alias("created"),
            F.count_if(is_delete() & was_present).alias("removed"),
            F.lit("all").alias("store"),
        )
    )
    hour = F.col("hour")
    totals = Timeline.of(hourly_counts, "store", "hour").scan(
        hourly_counts,
        live_keys=RunningSum(F.col("created") - F.col("removed")),
        next_busy=Following(hour),
    )
    gap_filled = totals.withColumn(
        "shown", F.explode(F.sequence(hour, F.coalesce(F.col("next_busy") - 1, hour)))
    )
    counts = [
        F.when(F.col("shown") == hour, F.col(name)).otherwise(0).alias(name)
        for name in ("created", "removed")
    ]
    return gap_filled.select(
        from_epoch_hours(F.col("shown")).alias("hour_start"), *counts, "live_keys"
    )

"""Jobs that derive a new snapshot or changelog from an existing one, without modifying the inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.states import is_delete
from holdfast.functions.times import timestamp_literal
from holdfast.operators import changelog, merge
from holdfast.operators.ranking import latest_rows
from holdfast.plans.views import changes_after_snapshot
from holdfast.session import scratch_scope
from holdfast.sources.batches import split_daily_deliveries
from holdfast.sources.inputs import read_table
from holdfast.sources.snapshots import publish_snapshot
from holdfast.sources.tables import KeyedTable, Outputs

ENTRY_COLUMNS = ["path", "value", "holder", "modify_index"]


def upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the writes made after the dump into a new `snapshot`: the last write wins, and deletes are ignored."""
    snapshot = read_table(spark, data_dir, "kv_snapshot")
    updates = changes_after_snapshot(
        read_table(spark, data_dir, "kv_changes"), snapshot
    ).where(~is_delete())
    merged = merge.upsert(
        snapshot.select(*ENTRY_COLUMNS), updates, "path", "seq", version="modify_index"
    )
    return publish_snapshot(Outputs(spark, output_dir), merged)


def upsert_if_version(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the queued conditional writes against the original snapshot, and return a verdict per request.

    Writes the new `snapshot`, and the conflicting requests to `retry`.
    """
    out = Outputs(spark, output_dir)
    snapshot = read_table(spark, data_dir, "kv_snapshot")
    requests = _read_write_requests(spark, data_dir)
    merged = merge.upsert_if_version(
        snapshot, requests, "path", "seq", "expected_index", "modify_index"
    )
    publish_snapshot(out, merged.snapshot)
    out.publish("retry", merged.verdicts.where("verdict = 'CONFLICT'"))
    return merged.verdicts.select(
        "seq", "path", F.col("found_version").alias("current_index"), "verdict"
    )


def compare_and_set_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the queued conditional writes sequentially, as the store would, and write the new `snapshot`."""
    snapshot = read_table(spark, data_dir, "kv_snapshot")
    requests = _read_write_requests(spark, data_dir)
    merged = merge.replay_compare_and_set(
        snapshot, requests, "path", "seq", "expected_index", "modify_index"
    )
    publish_snapshot(Outputs(spark, output_dir), merged.snapshot)
    found_index = F.col("found_version").alias("found_index")
    return merged.verdicts.select(
        "seq", "path", "verdict", found_index, "conflicts_before"
    )


def incremental_snapshot_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the snapshot with one merge per daily batch of changes, and return the live entries.

    The `entries` table keeps tombstones so that a late write cannot recreate a deleted key. Changes that are
    already merged are skipped, and a day with new rows is resumed.
    """
    out = Outputs(spark, output_dir)
    seed_from_snapshot(out, read_table(spark, data_dir, "kv_snapshot"))
    changes = read_table(spark, data_dir, "kv_changes")
    with scratch_scope():
        new_changes = changes_after_snapshot(changes, out.table("dump_index").read())
        for label, batch in split_daily_deliveries(
            new_changes, merged_entries_table(out).labels()
        ).items():
            merge_change_batch(out, batch, label)
    return merged_entries_table(out).read().where("NOT deleted").drop("deleted")


def merged_entries_table(out: Outputs) -> KeyedTable:
    """Return the incrementally merged snapshot table, which includes tombstones for deleted keys."""
    return out.keyed_table("entries", "path", "modify_index")


def seed_from_snapshot(out: Outputs, snapshot: DataFrame) -> None:
    """Seed the merged entries from a snapshot, only once, and record its high-water mark in the changelog."""
    out.table("dump_index").replace(
        snapshot.agg(F.max("modify_index").alias("modify_index")), "dump"
    )
    merged_entries_table(out).replace(
        snapshot.select(*ENTRY_COLUMNS, F.lit(False).alias("deleted")), "dump"
    )


def merge_change_batch(out: Outputs, batch: DataFrame, label: str) -> None:
    """Merge one batch of changes. Batches may arrive out of order and more than once."""
    latest = latest_rows(
        changes_after_snapshot(batch, out.table("dump_index").read()), "path", "seq"
    )
    entries = latest.withColumnRenamed("seq", "modify_index").select(
        *ENTRY_COLUMNS, is_delete().alias("deleted")
    )
    merged_entries_table(out).merge(entries, label)


def compact_changelog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_from: str = "2025-03-07 00:00:00",
) -> DataFrame:
    """Compact the changelog into a new `log`: full history from `keep_from`, and only live writes before it."""
    changes = read_table(spark, data_dir, "kv_changes")
    cutoff_seq = (
        changes.where(F.col("ts") >= timestamp_literal(keep_from))
        .agg(F.min("seq"))
        .first()[0]
    )
    return Outputs(spark, output_dir).publish(
        "log", changelog.compact(changes, "path", "seq", cutoff_seq)
    )


def _read_write_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read conditional writes, renaming `holder` to `writer` because they do not change the key's holder."""
    return read_table(spark, data_dir, "cas_requests").withColumnRenamed(
        "holder", "writer"
    )

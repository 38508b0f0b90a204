"""Store transfer jobs: backup and restore, range-partitioned export, and layout migration."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup
from holdfast.operators.layout import (
    DEFAULT_DIRS,
    cluster_keys,
    cluster_layouts,
    build_key_name,
)
from holdfast.operators.merge import delete_keys
from holdfast.session import materialize
from holdfast.sources.backup import read_backup, write_backup
from holdfast.sources.inputs import read_table
from holdfast.sources.snapshots import publish_snapshot, scan_prefix
from holdfast.sources.tables import Outputs


def store_backup_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the snapshot as JSON Lines, and verify the backup by restoring a table from those files alone.

    Each run adds a folder under `backups`. Writes `restored`, and malformed lines to `quarantine`.
    """
    out = Outputs(spark, output_dir)
    backup_path = out.path(f"backups/{uuid.uuid4().hex}")
    write_backup(read_table(spark, data_dir, "kv_snapshot"), backup_path)
    return out.publish(
        "restored", read_backup(spark, backup_path, out.table("quarantine"))
    )


def snapshot_range_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = "prod/",
) -> DataFrame:
    """Write a `snapshot` range-partitioned by path, so that prefix scans read only the matching ranges.

    Returns the entries under `prefix`, read from the new snapshot.
    """
    out = Outputs(spark, output_dir)
    publish_snapshot(out, read_table(spark, data_dir, "kv_snapshot"), new_ranges=True)
    return scan_prefix(spark, out.path("snapshot"), prefix)


def layout_migration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root: str = "fleet/",
) -> DataFrame:
    """Migrate each cluster's keys to the default layout in a per-cluster folder under `root`.

    An entry that matches several clusters or kinds is copied for each and marked `ambiguous`. Writes `migrated`,
    and the entries that match no layout to `quarantine`.
    """
    out = Outputs(spark, output_dir)
    snapshot = read_table(spark, data_dir, "kv_snapshot")
    keys = cluster_keys(
        snapshot.select("path", "value"),
        cluster_layouts(read_table(spark, data_dir, "ha_clusters")),
    )
    default_dir = F.coalesce(
        *[F.when(F.col("kind") == kind, name) for kind, name in DEFAULT_DIRS.items()]
    )
    new_path = F.concat(
        F.lit(root),
        F.col("cluster_id").cast("string"),
        F.lit("/"),
        default_dir,
        build_key_name(),
    )
    remapped = materialize(
        keys.select(new_path.alias("new_path"), "cluster_id", "kind", "path", "value")
    )
    out.publish("quarantine", delete_keys(snapshot, remapped, "path"))
    ambiguity = remapped.groupBy("path").agg((F.count("*") > 1).alias("ambiguous"))
    return out.publish(
        "migrated",
        lookup(remapped, ambiguity, "path", "inner").withColumnRenamed(
            "path", "old_path"
        ),
    )

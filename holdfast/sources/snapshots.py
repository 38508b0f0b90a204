"""Snapshots of the key/value store, laid out for efficient prefix scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.paths import basename
from holdfast.session import NO_SUCCESS_FILE
from holdfast.sources.inputs import SCHEMAS
from holdfast.sources.tables import Outputs, Table

ROW_GROUP_ROWS = 50_000
PAGE_ROWS = 2000


class SnapshotTable(Table):
    """A snapshot whose files are sorted by `path` and use small row groups and pages.

    Each row group and page covers a narrow path range, so readers can use its statistics to skip it for other prefixes.
    """

    write_options = NO_SUCCESS_FILE | {
        "parquet.block.row.count.limit": str(ROW_GROUP_ROWS),
        "parquet.page.row.count.limit": str(PAGE_ROWS),
    }

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the snapshot with `df` without a shuffle, preserving any existing range partitioning."""
        super().replace(df.sortWithinPartitions("path"), label)

    def replace_in_ranges(self, df: DataFrame, label: str = "") -> None:
        """Replace the snapshot with `df`, range-partitioned into files with non-overlapping path ranges."""
        self.replace(df.repartitionByRange("path"), label)


def publish_snapshot(
    outputs: Outputs, entries: DataFrame, new_ranges: bool = False
) -> DataFrame:
    """Replace the `snapshot` table and read it back. `new_ranges` repartitions it, which costs a sample and a shuffle."""
    table = SnapshotTable(outputs.spark, outputs.path("snapshot"))
    (table.replace_in_ranges if new_ranges else table.replace)(entries)
    return table.read()


def read_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Read a snapshot from a published table, falling back to plain Parquet."""
    table = Table(spark, location)
    return (
        table.read()
        if table.exists()
        else spark.read.schema(SCHEMAS["kv_snapshot"]).parquet(location)
    )


def scan_prefix(
    spark: SparkSession, location: str, prefix: str, keys_only: bool = False
) -> DataFrame:
    """Return the snapshot entries whose path starts with the literal `prefix`, each with its last path segment.

    The prefix filter is pushed down to the Parquet reader. With `keys_only`, only the `path` column is read.
    """
    value_columns = [] if keys_only else ["value", "modify_index"]
    path = F.col("path")
    entries = read_snapshot(spark, location)
    return entries.where(path.startswith(prefix)).select(
        path, basename(path).alias("leaf"), *value_columns
    )

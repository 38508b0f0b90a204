"""Queries on stored files and the pointers and refs that reference them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.paths import parent_folder
from holdfast.functions.states import PAYLOAD_KINDS
from holdfast.functions.times import timestamp_literal
from holdfast.operators import manifests
from holdfast.operators.bloom import sieve
from holdfast.operators.graphs import nearest_sources
from holdfast.operators.joins import match_prefixes
from holdfast.session import materialize
from holdfast.sources.inputs import read_table

POINTER_SCHEME = "vault://"
# Files written at or after this time may not have a pointer yet.
IN_FLIGHT_SINCE = "2025-03-07 23:00:00"
NO_CLUSTER = -1


def resolve_payloads(
    spark: SparkSession, data_dir: str, strict: bool = False, with_content: bool = False
) -> DataFrame:
    """Resolve each pointer in the store to its file, flagging dangling pointers and unreadable files.

    `with_content` includes the payload. With `strict`, an unresolved pointer is an error. A Bloom filter on the
    pointers drops unreferenced files during the scan to avoid hashing and shuffling them.
    """
    pointers = _select_file_pointers(read_table(spark, data_dir, "kv_snapshot")).where(
        F.col("file_path").startswith(POINTER_SCHEME)
    )
    content_cols = ["content"] if with_content else []
    candidates = sieve(
        read_table(spark, data_dir, "stored_files"), pointers, "file_path"
    )
    files = candidates.select(
        "file_path",
        "size_bytes",
        F.sha2("content", 256).alias("payload_sha256"),
        *content_cols
    )
    return manifests.resolve_payloads(
        pointers, files, "file_path", "payload_sha256", strict
    ).select(
        "path", "file_path", "resolved", "size_bytes", "payload_sha256", *content_cols
    )


def orphaned_payloads(
    spark: SparkSession, data_dir: str, older_than: str = IN_FLIGHT_SINCE
) -> DataFrame:
    """Find graph and checkpoint files written before `older_than` that no key references. Nothing is deleted."""
    files = read_table(spark, data_dir, "stored_files").select(
        "file_path", "kind", "written_at", "size_bytes"
    )
    pointers = _select_file_pointers(read_table(spark, data_dir, "kv_snapshot"))
    payloads = files.where(F.col("kind").isin(*PAYLOAD_KINDS))
    return manifests.orphaned_payloads(
        payloads, pointers, "file_path", timestamp_literal(older_than)
    )


def storage_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and unreferenced storage by cluster and kind, assigning files by longest storage dir prefix."""
    files = read_table(spark, data_dir, "stored_files")
    owners = find_file_owners(files, read_table(spark, data_dir, "ha_clusters"))
    pointers = _select_file_pointers(read_table(spark, data_dir, "kv_snapshot")).select(
        "file_path"
    )
    referenced_paths = (
        pointers.union(files.select(F.explode("refs")))
        .distinct()
        .withColumn("named", F.lit(True))
    )
    is_unreferenced = F.isnull("named")
    return (
        files.join(owners, "file_path", "left")
        .join(referenced_paths, "file_path", "left")
        .groupBy(
            F.coalesce("cluster_id", F.lit(NO_CLUSTER)).alias("cluster_id"), "kind"
        )
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count_if(is_unreferenced).alias("unreferenced_files"),
            F.sum(F.when(is_unreferenced, F.col("size_bytes")).otherwise(0)).alias(
                "unreferenced_bytes"
            ),
            F.min("written_at").alias("oldest_at"),
        )
    )


def find_file_owners(files: DataFrame, clusters: DataFrame) -> DataFrame:
    """Match each `file_path` to its longest `storage_dir` prefix, if any, breaking ties by lowest `cluster_id`."""
    storage_dirs = clusters.groupBy("storage_dir").agg(
        F.min("cluster_id").alias("cluster_id")
    )
    matches = match_prefixes(
        files.select("file_path"), "file_path", storage_dirs, "storage_dir"
    )
    longest_match_cols = [
        F.max_by(name, F.length("storage_dir")).alias(name)
        for name in ("cluster_id", "storage_dir")
    ]
    return matches.groupBy("file_path").agg(*longest_match_cols)


def broken_state_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that depend directly or transitively on a missing file, with the nearest missing dependency."""
    return find_broken_files(read_table(spark, data_dir, "stored_files"))


def find_broken_files(files: DataFrame) -> DataFrame:
    """Return the files whose refs lead to a missing file, with the number of `hops` to the nearest `lost_path`."""
    edges = build_dependency_edges(files)
    stored = files.select(F.col("file_path").alias("node"), "kind")
    missing = materialize(
        edges.select(F.col("dst").alias("node"))
        .distinct()
        .join(stored, "node", "left_anti")
    )
    reversed_edges = edges.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), "near"
    )
    return stored.join(nearest_sources(reversed_edges, missing), "node").select(
        F.col("node").alias("file_path"),
        "kind",
        "hops",
        F.col("source").alias("lost_path"),
    )


def build_dependency_edges(files: DataFrame) -> DataFrame:
    """Build an edge from each file to each path in its refs.

    `near` is a locality key: dependency chains tend to stay in one folder and follow write order.
    """
    locality_key = F.struct(
        parent_folder(F.col("file_path")).alias("folder"), "written_at"
    )
    edges = files.select(
        F.col("file_path").alias("src"),
        F.explode("refs").alias("dst"),
        locality_key.alias("near"),
    )
    return edges.where("dst IS NOT NULL")


def _select_file_pointers(snapshot: DataFrame) -> DataFrame:
    return snapshot.select("path", F.col("value").alias("file_path"))

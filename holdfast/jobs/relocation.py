"""Storage relocation: move each cluster's files to a new directory and update all references to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import require_empty
from holdfast.operators.joins import lookup
from holdfast.plans.storage import find_file_owners
from holdfast.session import materialize, scratch_scope
from holdfast.sources.inputs import read_table
from holdfast.sources.snapshots import publish_snapshot
from holdfast.sources.tables import Outputs


def storage_relocation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    root: str = "depot://",
) -> DataFrame:
    """Move each cluster's files to its own directory under `root`, and rewrite all pointers and refs to them.

    A file belongs to the cluster with the longest matching storage dir. Paths of unowned or missing files are
    unchanged. Writes `files` before `snapshot`, and fails if a previously valid reference is broken in either.
    A rerun on the same files does not rewrite them. Returns each file as read back, with its `pointers` count.
    """
    out = Outputs(spark, output_dir)
    files = read_table(spark, data_dir, "stored_files")
    snapshot = read_table(spark, data_dir, "kv_snapshot")
    with scratch_scope():
        plan = materialize(
            plan_relocation(files, read_table(spark, data_dir, "ha_clusters"), root)
        )
        table = out.table("files")
        label = _fingerprint_plan(plan, files)
        if table.labels()[-1:] != [f"{len(table.labels()) - 1}_{label}"]:
            source_files = files.withColumnRenamed("file_path", "old_path").drop("refs")
            relocated = source_files.join(
                plan.withColumnRenamed("new_path", "file_path"), "old_path"
            )
            table.replace(
                relocated.select(*files.columns, "old_path", "cluster_id"),
                f"{len(table.labels())}_{label}",
            )
        moved = table.read()
        entries = publish_snapshot(out, follow_moves(snapshot, "value", plan))

    original_refs = _find_file_references(
        snapshot, files.withColumn("old_path", F.col("file_path"))
    )
    require_empty(
        original_refs.subtract(_find_file_references(entries, moved)),
        "the move broke a link",
    )
    pointers = entries.groupBy(F.col("value").alias("new_path")).agg(
        F.count("*").alias("pointers")
    )
    digest = F.sha2("content", 256).alias("content_sha256")
    report = moved.select(
        "old_path", "cluster_id", F.col("file_path").alias("new_path"), "refs", digest
    )
    return report.join(pointers, "new_path", "left").select(
        *report.columns, F.zeroifnull("pointers").alias("pointers")
    )


def plan_relocation(files: DataFrame, clusters: DataFrame, root: str) -> DataFrame:
    """Return each file's `old_path`, `cluster_id`, `new_path` and rewritten `refs`, without reading its content."""
    with_owners = files.select("file_path", "refs").join(
        find_file_owners(files, clusters), "file_path", "left"
    )
    suffix = F.substr("file_path", F.length("storage_dir") + 1)
    new_path = F.coalesce(
        F.concat(F.lit(root), F.col("cluster_id").cast("string"), F.lit("/"), suffix),
        "file_path",
    )
    old_path = F.col("file_path").alias("old_path")
    moves = materialize(
        with_owners.select(old_path, "cluster_id", new_path.alias("new_path"), "refs")
    )
    refs = follow_moves(
        moves.select("old_path", F.posexplode("refs").alias("place", "ref")),
        "ref",
        moves,
    )
    new_refs = refs.groupBy("old_path").agg(
        F.sort_array(F.collect_list(F.struct("place", "ref")))["ref"].alias("list")
    )
    return (
        moves.join(new_refs, "old_path", "left")
        .withColumn("refs", F.coalesce("list", "refs"))
        .drop("list")
    )


def follow_moves(df: DataFrame, column: str, moves: DataFrame) -> DataFrame:
    """Replace each value of `column` that matches an `old_path` in `moves` with its `new_path`."""
    joined = lookup(
        df,
        moves.select(F.col("old_path").alias(column), F.col("new_path").alias("_new")),
        column,
    )
    return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")


def _fingerprint_plan(plan: DataFrame, files: DataFrame) -> str:
    """Hash the plan and file metadata to identify a relocation without reading file content."""
    dfs = plan, files.select("file_path", "kind", "written_at", "size_bytes")
    return "_".join(
        str(df.agg(F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))).first()[0])
        for df in dfs
    )


def _find_file_references(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Return the references that resolve to `files`, identified by key or by `old_path` and position in `refs`."""
    pointers = entries.select(
        F.col("path").alias("key"), F.col("value").alias("file_path")
    )
    refs = files.select("old_path", F.posexplode("refs").alias("place", "file_path"))
    all_refs = pointers.unionByName(refs, allowMissingColumns=True)
    return lookup(all_refs, files.select("file_path"), "file_path", "left_semi").drop(
        "file_path"
    )

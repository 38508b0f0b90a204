"""Convert between typed records and their key/value store paths, as defined by each cluster's layout.

A cluster's folder for a key kind is its root followed by that kind's dir. Key names within the folder are:

    status, graph, counter   JOB                      32 lower-case hex digits
    checkpoint               JOB + ID                 no separator; ID is an unpadded number of 1 to 18 digits
    leader                   ROLE + '_lock'           for cluster-level roles
                             JOB + 'job_manager_lock' for a job

Folders are literal prefixes. They may be shared, nested, or lack a trailing slash.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup
from holdfast.operators.ranking import latest_rows

# Defaults for null settings. The order of the dirs sets the precedence of kinds when a path is ambiguous.
DEFAULT_ROOT = "app/"
DEFAULT_DIRS = {
    "status": "jobstatus/",
    "graph": "jobgraphs/",
    "counter": "checkpoint-counter/",
    "checkpoint": "checkpoints/",
    "leader": "leader/",
}
DEFAULT_RETENTION = 1

# The roles that have a lock: three per cluster and one per job.
CLUSTER_ROLES = ("resource_manager", "dispatcher", "rest_server")
JOB_ROLE = "job_manager"
LOCK_SUFFIX = "_lock"

KINDS = tuple(DEFAULT_DIRS)
JOB_KINDS = ("status", "graph", "counter")
JOB_ID_LENGTH = 32
MAX_ID_DIGITS = 18


def is_job_id(text: Column) -> Column:
    """Check whether the entire string is a valid job id."""
    return text.rlike(rf"\A[0-9a-f]{{{JOB_ID_LENGTH}}}\z")


def parse_counter_value(text: Column) -> Column:
    """Parse a counter value as a bigint, returning null unless the entire string is 1 to 18 ASCII digits."""
    return F.when(
        text.rlike(rf"\A[0-9]{{1,{MAX_ID_DIGITS}}}\z"), text.try_cast("bigint")
    )


def cluster_layouts(clusters: DataFrame) -> DataFrame:
    """Return each cluster's `<kind>_folder` columns, `retention` limit and `storage_dir`, with defaults applied."""
    root = F.coalesce("root_path", F.lit(DEFAULT_ROOT))
    folders = [
        F.concat(root, F.coalesce(f"{kind}_dir", F.lit(default))).alias(
            f"{kind}_folder"
        )
        for kind, default in DEFAULT_DIRS.items()
    ]
    retention = F.coalesce("max_retained", F.lit(DEFAULT_RETENTION)).alias("retention")
    return clusters.select("cluster_id", *folders, retention, "storage_dir")


def unpivot_cluster_folders(
    layouts: DataFrame, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Unpivot the layouts to one row per `cluster_id` and `kind`, with its `folder`."""
    folder_cols = [F.col(f"{kind}_folder").alias(kind) for kind in kinds]
    return layouts.unpivot("cluster_id", folder_cols, "kind", "folder")


def build_key_name() -> Column:
    """Build the key name (the path after the folder) from `job_id`, `role` and `version_id`."""
    lock_name = F.concat("role", F.lit(LOCK_SUFFIX))
    return F.concat_ws("", "job_id", F.col("version_id").cast("string"), lock_name)


def build_keys(records: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add the `path` of each record (`cluster_id`, `kind`, `role`, `job_id`, `version_id`).

    Records whose cluster has no layout are dropped.
    """
    with_folder = lookup(
        records, unpivot_cluster_folders(layouts), ["cluster_id", "kind"], "inner"
    )
    return with_folder.select(
        *records.columns, F.concat("folder", build_key_name()).alias("path")
    )


def parse_job_paths(entries: DataFrame) -> DataFrame:
    """Return the entries whose path ends in a job id, with the parsed `folder` and `job_id`."""
    folder, job_id = _split_folder_and_job_id(F.lit(0))
    return entries.select("*", folder, job_id).where(is_job_id(F.col("job_id")))


def parse_checkpoint_paths(entries: DataFrame) -> DataFrame:
    """Return every candidate parse of each path into a `folder`, a `job_id` and a checkpoint `version_id`.

    The parts have no delimiter, so a path yields one candidate per possible checkpoint id length. Join on
    `folder` to keep the candidates that match a layout.
    """
    num_digits = F.col("_digits")
    max_digits = F.least(
        _count_trailing_hex_digits() - JOB_ID_LENGTH, F.lit(MAX_ID_DIGITS)
    )
    id_text = F.right(F.col("path"), num_digits)
    return (
        entries.withColumn("_most", max_digits)
        .withColumn(
            "_digits",
            F.explode(F.when(F.col("_most") > 0, F.sequence(F.lit(1), "_most"))),
        )
        .where(id_text.rlike(r"\A(0|[1-9][0-9]*)\z"))
        .select(
            *entries.columns,
            *_split_folder_and_job_id(num_digits),
            id_text.try_cast("bigint").alias("version_id"),
        )
    )


def parse_lock_paths(entries: DataFrame) -> DataFrame:
    """Return the entries whose path ends in a lock name, with `folder`, `role` and, for job locks, `job_id`."""
    role_pattern = "|".join([*CLUSTER_ROLES, JOB_ROLE])
    path = F.col("path")
    is_job_lock = F.col("role") == JOB_ROLE
    name_length = F.length("role") + len(LOCK_SUFFIX)
    job_folder, job_id = _split_folder_and_job_id(name_length)
    folder = F.when(is_job_lock, job_folder).otherwise(
        F.left(path, F.length(path) - name_length)
    )
    return (
        entries.where(path.endswith(LOCK_SUFFIX))
        .withColumn(
            "role", F.regexp_extract(path, rf"({role_pattern}){LOCK_SUFFIX}\z", 1)
        )
        .where(F.when(is_job_lock, is_job_id(job_id)).otherwise(F.col("role") != ""))
        .withColumns({"folder": folder, "job_id": F.when(is_job_lock, job_id)})
    )


def parse_key_paths(entries: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Return every candidate parse of each path into `kind`, `folder`, `role`, `job_id` and `version_id`."""
    return (
        parse_job_paths(entries)
        .withColumn("kind", F.explode(F.lit(list(JOB_KINDS))))
        .unionByName(
            parse_checkpoint_paths(entries).withColumn("kind", F.lit("checkpoint")),
            allowMissingColumns=True,
        )
        .unionByName(
            parse_lock_paths(entries).withColumn("kind", F.lit("leader")),
            allowMissingColumns=True,
        )
        .where(F.col("kind").isin(*kinds))
    )


def cluster_keys(
    entries: DataFrame, layouts: DataFrame, kinds: Sequence[str] = KINDS
) -> DataFrame:
    """Match entries to cluster layouts, returning one row per matching entry, cluster and key kind."""
    return lookup(
        parse_key_paths(entries, kinds),
        unpivot_cluster_folders(layouts, kinds),
        ["kind", "folder"],
        "inner",
    )


def parse_keys(entries: DataFrame, layouts: DataFrame) -> DataFrame:
    """Parse each entry's path into record columns and add a `valid` flag. Paths must be unique.

    Ambiguous paths resolve to the lowest `cluster_id`, then to the kind that comes first in `KINDS`.
    """
    owners = (
        unpivot_cluster_folders(layouts)
        .groupBy("kind", "folder")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    candidates = lookup(
        parse_key_paths(entries.select("path")), owners, ["kind", "folder"], "inner"
    )
    ranked = candidates.withColumns(
        {
            "_lower": F.bitwise_not("cluster_id"),
            "_earlier": -F.array_position(F.lit(list(KINDS)), F.col("kind")),
        }
    )
    best_matches = latest_rows(ranked, "path", ["_lower", "_earlier"])
    return entries.join(best_matches, "path", "left").select(
        *entries.columns,
        F.col("kind").isNotNull().alias("valid"),
        "cluster_id",
        "kind",
        "role",
        "job_id",
        "version_id",
    )


def _count_trailing_hex_digits() -> Column:
    reversed_suffix = F.reverse(
        F.right(F.col("path"), F.lit(JOB_ID_LENGTH + MAX_ID_DIGITS))
    )
    return F.length(F.regexp_extract(reversed_suffix, r"\A[0-9a-f]*", 0))


def _split_folder_and_job_id(suffix_length: Column) -> tuple[Column, Column]:
    """Split the path into a folder and a job id, ignoring the last `suffix_length` characters."""
    path = F.col("path")
    stem = F.left(path, F.length(path) - suffix_length)
    folder = F.left(stem, F.length(stem) - JOB_ID_LENGTH)
    return folder.alias("folder"), F.right(stem, F.lit(JOB_ID_LENGTH)).alias("job_id")

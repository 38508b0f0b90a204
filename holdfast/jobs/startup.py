"""Validation of cluster settings before startup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import require_empty
from holdfast.operators.joins import lookup
from holdfast.operators.layout import cluster_layouts
from holdfast.sources.inputs import read_table
from holdfast.sources.tables import Outputs

# Folder kinds that require a trailing '/'. The leader folder is excluded because it is a plain prefix.
CHECKED_KINDS = ("status", "graph", "counter", "checkpoint")


def cluster_startup_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Resolve each cluster's key layout and retention limit, and reject clusters with invalid settings.

    Writes `accepted` and `refused`, and returns their union. With `strict`, any invalid cluster fails the job.
    """
    out = Outputs(spark, output_dir)
    checked = check_settings(read_table(spark, data_dir, "ha_clusters"))
    invalid = out.publish("refused", checked.where("problem IS NOT NULL"))
    if strict:
        require_empty(
            invalid.select("cluster_id", "problem"), "a cluster has invalid settings"
        )
    return out.publish("accepted", checked.where("problem IS NULL")).unionByName(
        invalid
    )


def check_settings(clusters: DataFrame) -> DataFrame:
    """Return each cluster's layout with its first validation error (`problem`), if any, and a `shares_graphs` flag.

    Clusters with the same graph folder would recover each other's jobs.
    """
    layouts = cluster_layouts(clusters)
    folders_valid = F.least(
        *[F.col(f"{kind}_folder").endswith("/") for kind in CHECKED_KINDS]
    )
    error_code = (
        F.when(~folders_valid, "BAD_FOLDER")
        .when(F.col("retention") < 1, "BAD_RETENTION")
        .when(F.coalesce("storage_dir", F.lit("")) == "", "NO_STORAGE")
    )
    shared_flags = layouts.groupBy("graph_folder").agg(
        (F.count("*") > 1).alias("shares_graphs")
    )
    return lookup(
        layouts.withColumn("problem", error_code), shared_flags, "graph_folder", "inner"
    ).drop("storage_dir")

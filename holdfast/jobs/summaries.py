"""Compact daily summaries of the write log, used to estimate longer periods without rescanning it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.sources.inputs import read_table
from holdfast.sources.tables import Outputs

# A HyperLogLog sketch with 2 ** 14 registers takes at most 16 kB and has a standard error below 1%.
SKETCH_BITS = 14


def approx_active_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily, rolling three-day and cumulative counts of distinct changed keys, for sizing keyed state.

    Writes one sketch per day to `summaries` and computes the estimates from that table alone.
    """
    summaries = summarize_days(read_table(spark, data_dir, "kv_changes"))
    return estimate_active_keys(
        Outputs(spark, output_dir).publish("summaries", summaries)
    )


def summarize_days(changes: DataFrame) -> DataFrame:
    """Compute a daily row count and HLL sketch of paths. Paths are hashed first because sketches skip empty strings."""
    return changes.groupBy(F.col("ts").cast("date").alias("change_day")).agg(
        F.count("*").alias("delivered"),
        F.hll_sketch_agg(F.xxhash64("path"), SKETCH_BITS).alias("sketch"),
    )


def estimate_active_keys(summaries: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct key estimates. The unpartitioned window only holds one row per day."""
    day_window = Window.orderBy(F.unix_date("change_day"))
    frame_starts = {
        "keys_1d": 0,
        "keys_3d": -2,
        "keys_to_date": Window.unboundedPreceding,
    }
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(day_window.rangeBetween(frame_start, 0))
        ).alias(name)
        for name, frame_start in frame_starts.items()
    ]
    return summaries.select("change_day", "delivered", *estimates)

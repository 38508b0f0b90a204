"""Queries on the feeds: delivery quality, hot keys and missing writes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.states import MAX_DELAY, is_delete
from holdfast.functions.times import MICROSECOND, micros_between
from holdfast.operators.changelog import flag_out_of_order
from holdfast.operators.joins import as_of, lookup
from holdfast.operators.layout import unpivot_cluster_folders, cluster_layouts
from holdfast.operators.statistics import frequent_values
from holdfast.operators.timeline import Timeline
from holdfast.session import materialize
from holdfast.sources.inputs import read_table

# Allowed error in a hot key's estimated count, as a fraction of the hot-key threshold.
HOT_KEY_TOLERANCE = 0.4
_ANY_VALUE = "*"


def feed_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, late and out-of-order deliveries per feed and day, for tuning stream watermarks."""
    return _audit_feed(spark, data_dir, "kv_changes", "path").unionByName(
        _audit_feed(spark, data_dir, "leader_log", "resource")
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Estimate counts for keys that make up at least `share` of the change feed, including redeliveries."""
    return frequent_values(
        read_table(spark, data_dir, "kv_changes"),
        "path",
        share,
        HOT_KEY_TOLERANCE * share,
    )


def silent_write_failures(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Find checkpoint, graph and counter writes that a caller reported as successful but the store never persisted.

    A call is confirmed by a write to its key at most `within_seconds` before or after it; a counter write must also
    match the value that was set. The `finding` is `NO_LAYOUT` if the job's key cannot be resolved, else `NOT_STORED`.
    """
    tolerance = timedelta(seconds=within_seconds)
    catalog = read_table(spark, data_dir, "job_catalog").select("job_id", "cluster_id")
    folders = unpivot_cluster_folders(
        cluster_layouts(read_table(spark, data_dir, "ha_clusters"))
    )
    calls = lookup(
        lookup(_read_write_calls(spark, data_dir), catalog, "job_id"),
        folders,
        ["cluster_id", "kind"],
    )
    call_columns = [
        "kind",
        "seq",
        "job_id",
        "ts",
        F.concat("folder", "job_id", "suffix").alias("path"),
    ]
    probes = materialize(
        calls.select(*call_columns, "value", (F.col("ts") + tolerance).alias("at"))
    )

    is_number = F.col("value").rlike(r"\A-?[0-9]{1,19}\z")
    wildcard = F.lit(_ANY_VALUE)
    match_value = F.explode(
        F.when(is_number, F.array(wildcard, "value")).otherwise(F.array(wildcard))
    )
    changes = read_table(spark, data_dir, "kv_changes")
    writes = changes.where(~is_delete()).select(
        "path", match_value.alias("value"), F.col("ts").alias("at")
    )
    # An as-of join is enough: if any write falls in a call's tolerance window, the last one up to its end does.
    confirmed = F.coalesce(F.col("state.at") >= F.col("ts") - tolerance, F.lit(False))
    failures = (
        as_of(probes, writes, ["path", "value"], "at")
        .where(~confirmed)
        .drop("value", "at", "state")
        .distinct()
    )
    return failures.withColumn(
        "finding", F.when(F.isnull("path"), "NO_LAYOUT").otherwise("NOT_STORED")
    )


def _read_write_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the calls that should produce a write, with the key `suffix` after the job id and the expected `value`."""

    def read_calls(
        table: str, kind: str, condition: str, *extra_exprs: str
    ) -> DataFrame:
        filtered = read_table(spark, data_dir, table).where(condition)
        return filtered.selectExpr("seq", "job_id", "ts", *extra_exprs).withColumn(
            "kind", F.lit(kind)
        )

    graphs = read_calls("graph_calls", "graph", "op = 'PUT' AND graph IS NOT NULL")
    checkpoints = read_calls(
        "completed_checkpoints", "checkpoint", "true", "string(checkpoint_id) AS suffix"
    )
    counters = read_calls(
        "counter_calls",
        "counter",
        "op = 'SET' AND set_to IS NOT NULL",
        "string(set_to) AS value",
    )
    calls = graphs.unionByName(checkpoints, allowMissingColumns=True).unionByName(
        counters, allowMissingColumns=True
    )
    return calls.fillna({"suffix": "", "value": _ANY_VALUE})


def _audit_feed(spark: SparkSession, data_dir: str, feed: str, key: str) -> DataFrame:
    log = read_table(spark, data_dir, feed)
    day = F.col("received_at").cast("date").alias("received_day")
    distinct_stats = (
        flag_out_of_order(log, Timeline.of(log, key, "seq"))
        .withColumn("lag_us", micros_between(F.col("ts"), F.col("received_at")))
        .groupBy(day)
        .agg(
            F.count("*").alias("distinct_rows"),
            F.count_if(F.col("lag_us") > MAX_DELAY // MICROSECOND).alias("late_rows"),
            F.count_if("overtaken").alias("overtaken_rows"),
            F.max("lag_us").alias("max_lag_us"),
        )
    )
    delivery_counts = log.groupBy(day).agg(F.count("*").alias("delivered"))
    return delivery_counts.join(distinct_stats, "received_day").select(
        F.lit(feed).alias("feed"), "*"
    )

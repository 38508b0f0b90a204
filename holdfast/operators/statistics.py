"""Compute percentiles and frequent values without loading an entire group into one task's memory."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from holdfast.functions.columns import ColumnNames, names
from holdfast.operators.measures import RunningSum
from holdfast.operators.timeline import Timeline
from holdfast.session import materialize


def exact_percentiles(
    df: DataFrame, keys: ColumnNames, value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per key: the non-null value at 1-based rank `ceil(p * n / 100)`.

    `percentiles` maps output columns to integer percentages above 0. Null keys are grouped like any other. Spark's
    built-in exact percentile collects each group's values in one buffer; this scans their histogram in slices.
    """
    grouped = df.where(F.col(value).isNotNull()).groupBy(
        F.struct(*names(keys)).alias("_group"), value
    )
    histogram = materialize(grouped.agg(F.count("*").alias("_rows")))
    timeline = Timeline.of(histogram, "_group", value)
    ranked = timeline.scan(histogram, _up_to=RunningSum("_rows"))
    ranked = timeline.reversed().scan(ranked, _above=RunningSum("_rows", before=True))
    running_count = F.col("_up_to")
    total = F.col("_up_to") + F.col("_above")
    aggs = [
        F.min(F.when(100 * running_count >= p * total, F.col(value))).alias(name)
        for name, p in percentiles.items()
    ]
    return ranked.groupBy("_group").agg(*aggs).select("_group.*", *percentiles)


def frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Find heavy hitters: values that make up at least `share` of `total_rows`, each with a count `estimate`.

    Each Arrow batch emits only values whose frequency in the batch exceeds the fraction `error`, so the long tail
    is never shuffled. Estimates therefore never overcount and undercount by at most `error * total_rows`.
    Values whose true share is below `share - error` are never returned.
    """
    if not 0 < error < share <= 1:
        raise ValueError(
            f"need 0 < error < share <= 1, not error={error} and share={share}"
        )

    def count_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, counts = pc.value_counts(batch[column]).flatten()
            counts_batch = pa.record_batch({column: values, "estimate": counts})
            yield counts_batch.filter(pc.greater(counts, int(error * batch.num_rows)))

    values = df.select(column)
    schema = (
        StructType()
        .add(column, values.schema[column].dataType)
        .add("estimate", LongType())
    )
    return (
        values.mapInArrow(count_frequent, schema)
        .groupBy(column)
        .agg(F.sum("estimate").alias("estimate"))
        .withColumn("total_rows", df.select(F.count("*")).scalar())
        .where(F.col("estimate") >= (share - error) * F.col("total_rows"))
    )

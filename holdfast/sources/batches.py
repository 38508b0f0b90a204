"""Split a log into the consecutive batches in which a scheduled job or a stream would have received it."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import epoch_micros, from_epoch_micros
from holdfast.session import create_scratch_folder

EMPTY_LABEL = "empty"


class Batch(NamedTuple):
    """An inclusive range of values with a deterministic label derived from its bounds."""

    label: str
    first: Column
    last: Column

    def rows(self, log: DataFrame, column: str) -> DataFrame:
        """Return the rows whose `column` falls within the range."""
        return log.where(F.col(column).between(self.first, self.last))


def split_into_batches(
    positions: Sequence[DataFrame], count: int, after: int | None = None
) -> list[Batch]:
    """Split the values of single-column DataFrames into at most `count` equal-width ranges.

    Values must be all integers or all timestamps, which are measured in microseconds. If `after` is set, only
    greater values are included. With no values, return one empty batch so that the job still publishes its empty
    tables, or no batches when resuming from `after`.
    """
    if count < 1:
        raise ValueError(f"at least one batch is needed, not {count}")
    positions_df = reduce(DataFrame.union, positions).toDF("position")
    position = to_numeric_position(positions_df, "position")
    low, high = (
        (positions_df if after is None else positions_df.where(position > after))
        .agg(F.min(position), F.max(position))
        .first()
    )

    def to_bound(value: int) -> Column:
        return (
            from_epoch_micros(F.lit(value))
            if positions_df.dtypes[0][1] == "timestamp_ntz"
            else F.lit(value)
        )

    if low is None:
        return [Batch(EMPTY_LABEL, to_bound(0), to_bound(0))] if after is None else []
    width = (high - low) // count + 1
    ranges = [
        (first, min(first + width - 1, high)) for first in range(low, high + 1, width)
    ]
    return [
        Batch(f"{first}_{last}", to_bound(first), to_bound(last))
        for first, last in ranges
    ]


def to_numeric_position(log: DataFrame, column: str) -> Column:
    """Convert a timestamp column to epoch microseconds, or return an integer column unchanged."""
    return (
        epoch_micros(F.col(column))
        if dict(log.dtypes)[column] == "timestamp_ntz"
        else F.col(column)
    )


def get_last_position(labels: Iterable[str]) -> int | None:
    """Return the highest end position in the given batch labels, or None if there is none."""
    return max(
        (int(label.partition("_")[2]) for label in labels if "_" in label), default=None
    )


def split_daily_deliveries(
    log: DataFrame, loaded_labels: Iterable[str] = (), column: str = "received_at"
) -> dict[str, DataFrame]:
    """Split the rows not covered by `loaded_labels` into daily deliveries, keyed by label and ordered by date.

    A label encodes the date, the delivery's high-water mark and the day's row count at that time. The next delivery
    for that day contains the rows above the mark, or the whole day again if late rows have arrived at or below it.

    Parquet readers do not push down filters on `timestamp_ntz`, so pending rows are partitioned by day in a single
    pass instead of being rescanned for each day.
    """
    spark = log.sparkSession
    partition_prefix = "delivery_day="
    day = F.col(column).cast("date").cast("string")
    micros = epoch_micros(F.col(column))
    label_parts = [label.split("_") for label in loaded_labels if "_" in label]
    watermarks = {
        date: (int(max_micros), int(row_count))
        for date, max_micros, row_count in label_parts
    }

    def is_loaded() -> Column:
        watermark_by_day = F.from_json(
            F.lit(
                json.dumps(
                    {date: max_micros for date, (max_micros, _) in watermarks.items()}
                )
            ),
            "map<string, bigint>",
        )
        return F.coalesce(micros <= watermark_by_day[day], F.lit(False))

    daily_stats = sorted(
        log.groupBy(day)
        .agg(F.max(micros), F.count("*"), F.count_if(is_loaded()))
        .collect()
    )
    watermarks = {
        date: watermarks[date]
        for date, _, _, loaded_count in daily_stats
        if date in watermarks and watermarks[date][1] == loaded_count
    }
    pending_labels = {
        date: f"{date}_{max_micros}_{row_count}"
        for date, max_micros, row_count, loaded_count in daily_stats
        if date not in watermarks or row_count > loaded_count
    }
    if not pending_labels:
        return {}
    staging_path = f"{create_scratch_folder(spark)}/days"
    log.where(~is_loaded()).withColumn("delivery_day", day).write.parquet(
        staging_path, partitionBy="delivery_day"
    )
    return {
        label: spark.read.schema(log.schema).parquet(
            f"{staging_path}/{partition_prefix}{date}"
        )
        for date, label in pending_labels.items()
    }


def parse_delivery_day(label: str) -> str:
    """Extract the date from a delivery label."""
    return label.partition("_")[0]

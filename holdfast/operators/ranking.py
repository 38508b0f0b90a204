"""Select the latest rows per key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnNames, names
from holdfast.operators.measures import RunningCount
from holdfast.operators.timeline import Timeline


def newest_rows(
    rows: DataFrame, keys: ColumnNames, order: ColumnNames, n: int
) -> DataFrame:
    """Return the latest `n` rows per key by `order`, with a `recency` rank starting at 1 for the latest.

    For small `n`, Spark's window group limit applies before the shuffle, so a hot key shuffles at most `n` rows
    per input task. Above that optimization's threshold, hot keys are ranked in slices instead.
    """
    group_limit_threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= group_limit_threshold:
        return rows.withColumn("recency", _recency_rank(keys, order)).where(
            F.col("recency") <= n
        )
    ranked = (
        Timeline.of(rows, keys, order).reversed().scan(rows, recency=RunningCount())
    )
    recency = F.col("recency")
    return ranked.where(recency <= n).select(
        *rows.drop("recency").columns, recency.cast("int")
    )


def latest_rows(rows: DataFrame, keys: ColumnNames, order: ColumnNames) -> DataFrame:
    """Deduplicate to the latest row per key by `order`. Each input task shuffles only one row per key."""
    return (
        rows.withColumn("_rank", _recency_rank(keys, order))
        .where("_rank = 1")
        .drop("_rank")
    )


def _recency_rank(keys: ColumnNames, order: ColumnNames) -> Column:
    return F.row_number().over(
        Window.partitionBy(*names(keys)).orderBy(*map(F.desc, names(order)))
    )

"""Operators on changelogs, which have key columns, an ordering column, an `op` column and value columns.

A `DELETE` operation removes a key and any other operation upserts it. Rows with the same key and ordering value
are redelivered duplicates and are counted once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnNames, is_distinct_from, names
from holdfast.functions.states import is_delete
from holdfast.operators.measures import (
    Following,
    LastKnown,
    Previous,
    RunningCount,
    RunningMax,
    RunningMin,
)
from holdfast.operators.ranking import latest_rows
from holdfast.operators.timeline import Timeline


def latest_state(
    changes_df: DataFrame,
    keys: ColumnNames,
    order_col: str,
    as_of: Column | int | None = None,
) -> DataFrame:
    """Return the latest write for each non-deleted key, using only changes with `order_col <= as_of` if given."""
    if as_of is not None:
        changes_df = changes_df.where(F.col(order_col) <= as_of)
    return latest_rows(changes_df, keys, order_col).where(~is_delete())


def current_lives(
    changes_df: DataFrame, keys: ColumnNames, order_col: str
) -> DataFrame:
    """Return the same rows as `latest_state`, with a summary of each key's writes since its last delete.

    `created` is the ordering value of the first such write and `writes` is their count.
    """
    reversed_timeline = Timeline.of(changes_df, keys, order_col).reversed()
    since_delete_df = reversed_timeline.scan(
        changes_df, distinct=True, _deleted=RunningMax(is_delete())
    ).where("NOT _deleted")
    latest_write = F.max_by(
        F.struct(
            *[column for column in changes_df.columns if column not in names(keys)]
        ),
        order_col,
    )
    return (
        since_delete_df.groupBy(*names(keys))
        .agg(
            latest_write.alias("_last"),
            F.min(order_col).alias("created"),
            F.count("*").alias("writes"),
        )
        .select(*names(keys), "_last.*", "created", "writes")
    )


def change_feed(
    changes_df: DataFrame, keys: ColumnNames, order_col: str, value: str = "value"
) -> DataFrame:
    """Return one `ADDED` or `REMOVED` event per change, with an `existed` flag and the old and new values.

    Overwrites with the same value and deletes of absent keys also produce events.
    """
    new_state = F.when(~is_delete(), F.struct(value))
    with_previous_df = Timeline.of(changes_df, keys, order_col).scan(
        changes_df, distinct=True, _old=Previous(new_state)
    )
    return with_previous_df.select(
        order_col,
        *names(keys),
        F.when(is_delete(), "REMOVED").otherwise("ADDED").alias("event"),
        F.col("_old").isNotNull().alias("existed"),
        F.col("_old")[value].alias("old_value"),
        new_state[value].alias("new_value"),
    )


def distinct_until_changed(
    df: DataFrame,
    keys: ColumnNames,
    order_col: str,
    value_cols: ColumnNames,
    present: Column | None = None,
    timeline: Timeline | None = None,
) -> DataFrame:
    """Drop consecutive duplicates of `value_cols` within each key: A, A, B, A becomes A, B, A.

    Rows that do not satisfy `present` are skipped and do not reset the previous value.
    """
    timeline = timeline or Timeline.of(df, keys, order_col)
    current_values = F.struct(*names(value_cols))
    with_previous_df = timeline.scan(
        df if present is None else df.where(present),
        distinct=True,
        _seen=Previous(current_values),
    )
    return with_previous_df.where(
        is_distinct_from(current_values, F.col("_seen"))
    ).select(*df.columns)


def value_history(
    changes_df: DataFrame,
    keys: ColumnNames,
    order_col: str,
    ts: str = "ts",
    value: str = "value",
) -> DataFrame:
    """Build an SCD Type 2 history: one row per key and validity interval, with `writes` and an `ended_by` reason."""
    state = F.when(~is_delete(), F.struct(value))
    timeline = Timeline.of(changes_df, keys, order_col)
    writes_df = timeline.scan(
        changes_df,
        distinct=True,
        _before=Previous(state),
        _after=Following(F.struct(order_col, ts, state.alias("_state"))),
        _number=RunningCount(),
    ).where(~is_delete())
    interval_start = F.when(
        is_distinct_from(state, F.col("_before")), F.struct(order_col, ts, "_number")
    )
    first_write = F.col("_first")
    next_change = F.col("_after")
    return (
        timeline.scan(writes_df, _first=LastKnown(interval_start))
        .where(is_distinct_from(state, next_change["_state"]))
        .select(
            *names(keys),
            value,
            first_write[order_col].alias(f"from_{order_col}"),
            first_write[ts].alias("valid_from"),
            next_change[order_col].alias(f"to_{order_col}"),
            next_change[ts].alias("valid_to"),
            (F.col("_number") - first_write["_number"] + 1).alias("writes"),
            F.when(next_change["_state"].isNotNull(), "OVERWRITE")
            .when(next_change.isNotNull(), "DELETE")
            .alias("ended_by"),
        )
    )


def compact(
    changes_df: DataFrame, keys: ColumnNames, order_col: str, horizon: int | None
) -> DataFrame:
    """Compact the changes before `horizon` to the latest write per non-deleted key, and keep all other changes.

    Replaying the result to any point at or after the horizon gives the same state as replaying the input. If
    `horizon` is None, the entire changelog is compacted.
    """
    if horizon is None:
        return latest_state(changes_df, keys, order_col)
    is_recent = F.col(order_col) >= horizon
    snapshot_df = latest_state(changes_df.where(~is_recent), keys, order_col)
    return snapshot_df.unionByName(changes_df.where(is_recent).distinct())


def net_changes(
    changes_df: DataFrame,
    keys: ColumnNames,
    order_col: str,
    in_old: Column,
    in_new: Column,
    value: str = "value",
) -> DataFrame:
    """Diff the two snapshots built from the changes that match `in_old` and `in_new`.

    Returns one row per `ADDED`, `REMOVED` or `CHANGED` key. Both snapshots come from one pass over the changelog.
    """
    keys = names(keys)
    relevant_df = changes_df.withColumns({"_in_old": in_old, "_in_new": in_new}).where(
        "_in_old OR _in_new"
    )
    state = F.when(~is_delete(), F.struct(value))
    old_state = F.col("_old")
    new_state = F.col("_new")
    return (
        relevant_df.groupBy(*keys)
        .agg(
            F.max_by(state, F.when(F.col("_in_old"), F.col(order_col))).alias("_old"),
            F.max_by(state, F.when(F.col("_in_new"), F.col(order_col))).alias("_new"),
        )
        .where(is_distinct_from(old_state, new_state))
        .select(
            *keys,
            F.when(old_state.isNull(), "ADDED")
            .when(new_state.isNull(), "REMOVED")
            .otherwise("CHANGED")
            .alias("change"),
            old_state[value].alias("old_value"),
            new_state[value].alias("new_value"),
        )
    )


def flag_out_of_order(
    log_df: DataFrame, timeline: Timeline, received_col: str = "received_at"
) -> DataFrame:
    """Deduplicate the rows and set `overtaken` where a later row of the same key was received strictly earlier."""
    scanned_df = timeline.reversed().scan(
        log_df, distinct=True, _first_received=RunningMin(received_col)
    )
    return scanned_df.withColumn(
        "overtaken", F.col("_first_received") < F.col(received_col)
    ).drop("_first_received")

"""Assign gapless sequence numbers per key by replaying a log of counter calls.

A counter does not exist initially, and a missing counter reads as 0. `NEXT` returns its value and increments it,
`SET` stores a value, and `RESET` deletes the counter. Any other call, or a `SET` without a value, is a no-op. Rows
are deduplicated by key and order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnNames, names
from holdfast.operators.measures import LastKnown, RunningCount
from holdfast.operators.timeline import Timeline


def replay_counters(
    log: DataFrame,
    keys: ColumnNames,
    order: str,
    op: str | None = None,
    set_to: str | None = None,
    start: DataFrame | None = None,
    timeline: Timeline | None = None,
) -> DataFrame:
    """Return each distinct call with its assigned `id`, if any, the resulting `next_id` and the counter's `life`.

    Without `op`, every row is a `NEXT`. `start` provides an initial `next_id` per key; each of its rows appears
    as a call with a null order. `life` is a generation number that starts at 1 and increments on every `RESET`.
    """
    timeline = timeline or Timeline.of(log, keys, order)
    op_type = F.col(op) if op else F.lit("NEXT")
    new_value = F.when(op_type == "RESET", 0).when(
        op_type == "SET", F.col(set_to) if set_to else None
    )
    calls = log.withColumns(
        {
            "_takes": op_type == "NEXT",
            "_resets": op_type == "RESET",
            "_stores": new_value.cast("bigint"),
        }
    )
    if start is not None:
        initial_state = start.select(*names(keys), F.col("next_id").alias("_stores"))
        calls = calls.unionByName(initial_state, allowMissingColumns=True)

    # A counter's value is the running count of assigned ids plus an offset that only SET and RESET change.
    is_next = F.col("_takes")
    num_assigned = F.col("_taken")
    calls = timeline.scan(
        calls,
        distinct=True,
        _taken=RunningCount(is_next),
        _ended=RunningCount(F.col("_resets")),
    )
    calls = timeline.scan(calls, _shift=LastKnown(F.col("_stores") - num_assigned))
    next_id = num_assigned + F.coalesce("_shift", F.lit(0))
    return calls.select(
        *log.columns,
        F.when(is_next, next_id - 1).alias("id"),
        next_id.alias("next_id"),
        (F.col("_ended") + 1).alias("life"),
    )


def assign_sequence(
    log: DataFrame,
    keys: ColumnNames,
    order: str,
    op: str | None = None,
    set_to: str | None = None,
    start: DataFrame | None = None,
) -> DataFrame:
    """Return the log's `NEXT` rows, each with its assigned `id`."""
    return (
        replay_counters(log, keys, order, op, set_to, start)
        .where("id IS NOT NULL")
        .drop("next_id", "life")
    )


def next_sequence(
    log: DataFrame,
    keys: ColumnNames,
    order: str,
    op: str | None = None,
    set_to: str | None = None,
    start: DataFrame | None = None,
) -> DataFrame:
    """Return each key's `next_id` after replay, without consuming it. Pass the result as the next batch's `start`."""
    calls = replay_counters(log, keys, order, op, set_to, start)
    return calls.groupBy(*names(keys)).agg(
        F.max_by("next_id", F.struct(order)).alias("next_id")
    )

"""Streaming versions of the batch operators, for streams that deliver each key's rows in order.

These operators keep a bounded number of rows per key as state. For each micro-batch they look up its keys in a
`KeyedState`, union the state rows with the new rows, and run the batch operator on the result. They therefore
split hot keys, stay in the JVM, and match their batch versions by construction.

Within a batch, rows may arrive in any order. A row that is not newer than its key's rows in all earlier batches is a
duplicate or out of order, and is dropped. Each streaming operator returns a writer; set a trigger and start it. Its
outputs, state and checkpoint are all stored under `out`, so a later query can resume from them.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdfast.functions.columns import ColumnNames, names
from holdfast.operators.changelog import distinct_until_changed, flag_out_of_order
from holdfast.operators.joins import lookup
from holdfast.operators.measures import LastKnown, Previous, RunningCount
from holdfast.operators.ownership import fence_writes, ownership_transitions
from holdfast.operators.ranking import latest_rows, newest_rows
from holdfast.operators.retention import validate_retention_limit
from holdfast.operators.sequences import replay_counters
from holdfast.operators.timeline import Timeline
from holdfast.session import materialize
from holdfast.sources.tables import Outputs
from holdfast.streaming.memory import KeyedState


class StepResult(NamedTuple):
    """The result of one batch: rows to append, by table name, and a bounded number of state rows per key."""

    emitted: dict[str, DataFrame]
    remembered: DataFrame


class StateExpiry(NamedTuple):
    """State TTL: expire a key inactive for longer than `idle`, measured by `clock`, the arrival-order column."""

    idle: timedelta
    clock: str = "received_at"


def fold_by_key(
    stream: DataFrame,
    keys: ColumnNames,
    order: str,
    out: Outputs,
    step: Callable[[DataFrame, list[str]], StepResult],
    expiry: StateExpiry | None = None,
) -> DataStreamWriter:
    """Call `step` on each batch's new rows, flagged `fresh`, unioned with the state rows for its keys.

    The state returned by `step` must include each key's latest row, or one with the same `order` value. Outputs are
    committed before the state and tagged with the batch ID, so retrying an interrupted batch writes no duplicates.

    With an `expiry`, a key's state resets after an inactivity gap, even within a batch. The key columns passed to
    `step` then include a session ID.
    """
    keys, get_output_table = names(keys), cache(out.table)
    value_struct = F.struct(
        *[column for column in stream.columns if column not in keys]
    )
    state_type = stream.select(F.array(value_struct)).schema[0].dataType

    def process_batch(
        batch: DataFrame, known: DataFrame, batch_label: str
    ) -> DataFrame:
        session_keys = [*keys, "_spell"] if expiry else keys
        if expiry:
            batch = _number_spells(batch, known, keys, order, expiry)
            known = known.withColumn("_spell", F.lit(0))
        state_rows = known.select(
            *session_keys, F.inline("value"), F.lit(False).alias("fresh")
        )
        high_water_marks = known.select(
            *session_keys, F.array_max(F.col("value")[order]).alias("_seen")
        )
        new_rows = (
            lookup(batch, high_water_marks, session_keys)
            .where(F.isnull("_seen") | (F.col(order) > F.col("_seen")))
            .drop("_seen")
        )
        outputs, next_state_rows = step(
            materialize(
                state_rows.unionByName(new_rows.withColumn("fresh", F.lit(True)))
            ),
            session_keys,
        )
        for table_name, output_df in outputs.items():
            get_output_table(table_name).append_compacting(
                output_df.drop("fresh", "_spell"), batch_label
            )
        next_state = next_state_rows.groupBy(*session_keys).agg(
            F.collect_list(value_struct).alias("value")
        )
        if not expiry:
            return next_state
        latest_sessions = batch.groupBy(*keys).agg(
            F.max("_spell").alias("_spell"), F.max(expiry.clock).alias("active_at")
        )
        return next_state.join(latest_sessions, session_keys)

    if expiry:
        stream = stream.withColumn("active_at", F.col(expiry.clock))
    return KeyedState(out, keys, state_type, expiry and expiry.idle).writer(
        stream, process_batch
    )


def _number_spells(
    batch: DataFrame, known: DataFrame, keys: list[str], order: str, expiry: StateExpiry
) -> DataFrame:
    """Add the session ID `_spell`: the number of gaps longer than `expiry.idle` since the key's stored state."""
    df = batch.unionByName(known.select(*keys, "active_at"), allowMissingColumns=True)
    timeline = Timeline.of(df, keys, ["active_at", order])
    df = timeline.scan(df, distinct=True, _before=Previous("active_at"))
    df = timeline.scan(
        df, _pauses=RunningCount(F.col("active_at") > F.col("_before") + expiry.idle)
    )
    sessionized = df.where(F.isnotnull(order)).select(
        *batch.columns, F.col("_pauses").cast("int").alias("_spell")
    )
    return materialize(sessionized.drop("active_at"))


def stream_latest_state(
    changes: DataFrame, keys: ColumnNames, order: str, out: Outputs
) -> DataStreamWriter:
    """Upsert each key's latest change, including deletes, into the keyed table `state`. Accepts any arrival order."""
    state_table = out.keyed_table("state", keys, order)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        state_table.merge(latest_rows(batch, keys, order), f"batch-{batch_id}")

    return changes.writeStream.foreachBatch(upsert_batch).option(
        "checkpointLocation", out.path("progress")
    )


def stream_sequence(
    call_log: DataFrame,
    keys: ColumnNames,
    order: str,
    op: str,
    set_to: str,
    out: Outputs,
) -> DataStreamWriter:
    """Append the `NEXT` calls with their gapless `id` to `ids`. Each counter's state is stored as one `SET` call."""

    def step(df: DataFrame, keys: list[str]) -> StepResult:
        calls = materialize(replay_counters(df, keys, order, op, set_to).drop("life"))
        counters = compact_counter_calls(calls, keys, order, op, set_to)
        return StepResult(
            {"ids": calls.where("id IS NOT NULL").drop("next_id")}, counters
        )

    return fold_by_key(call_log, keys, order, out, step)


def compact_counter_calls(
    calls: DataFrame, keys: ColumnNames, order: str, op: str, set_to: str
) -> DataFrame:
    """Compact each key's replayed `calls` into a single equivalent `SET` call."""
    return latest_rows(calls, keys, order).withColumns(
        {op: F.lit("SET"), set_to: F.col("next_id")}
    )


def stream_retention(
    versions: DataFrame, keys: ColumnNames, order: str, n: int, out: Outputs
) -> DataStreamWriter:
    """Retain the latest `n` rows per key, and append the rest to `evictions` with the evicting row as `evictor`.

    The state store holds the list of retained rows for each key. A batch replaces only the entries of its own keys.
    """
    validate_retention_limit(n)

    def step(df: DataFrame, keys: list[str]) -> StepResult:
        timeline = Timeline.of(df, keys, order)
        with_evictor = timeline.look_ahead(
            timeline.scan(df, distinct=True), n, "evictor", F.struct(*versions.columns)
        )
        with_evictor = with_evictor.select(*versions.columns, "evictor")
        return StepResult(
            {"evictions": with_evictor.where("evictor IS NOT NULL")},
            with_evictor.where("evictor IS NULL"),
        )

    return fold_by_key(versions, keys, order, out, step)


def stream_changes(
    stream: DataFrame,
    keys: ColumnNames,
    order: str,
    value_columns: ColumnNames,
    out: Outputs,
    present: Column | None = None,
    received: str | None = None,
    expiry: StateExpiry | None = None,
) -> DataStreamWriter:
    """Append to `changes` each `present` row whose `value_columns` differ from those last emitted for its key.

    With `received`, out-of-order rows are dropped within a batch as well as across batches, so the result does
    not depend on batch boundaries. With an `expiry`, inactive keys expire to bound the state size, and a key
    that reappears after expiring emits its values again.
    """
    present = F.lit(True) if present is None else F.coalesce(present, F.lit(False))

    def step(df: DataFrame, keys: list[str]) -> StepResult:
        timeline = Timeline.of(df, keys, order)
        df = _drop_out_of_order(df, timeline, received)
        changes = distinct_until_changed(
            df, keys, order, value_columns, present, timeline
        ).where("fresh")
        latest_by_presence = latest_rows(
            df.withColumn("_present", present), [*names(keys), "_present"], order
        )
        return StepResult({"changes": Timeline.release(changes)}, latest_by_presence)

    return fold_by_key(stream, keys, order, out, step, expiry)


def stream_ownership(
    ownership: DataFrame,
    resource: ColumnNames,
    order: str,
    out: Outputs,
    received: str | None = None,
) -> DataStreamWriter:
    """Derive `ACQUIRED` and `REVOKED` events from a stream of lock states and append them to `events`."""

    def step(df: DataFrame, resource: list[str]) -> StepResult:
        timeline = Timeline.of(df, resource, order)
        events = ownership_transitions(
            _drop_out_of_order(df, timeline, received), resource, order, timeline
        ).where("fresh")
        return StepResult(
            {"events": Timeline.release(events)}, latest_rows(df, resource, order)
        )

    return fold_by_key(ownership, resource, order, out, step)


def stream_fencing(
    writes: DataFrame,
    ownership: DataFrame,
    resource: ColumnNames,
    order: str,
    out: Outputs,
) -> DataStreamWriter:
    """Append writes with the current leader's fencing token to `accepted` and all others to `quarantine`.

    The two streams must advance together in `order`.
    """
    locks = ownership.select(
        *names(resource), order, F.struct("holder", "token").alias("_lock")
    )
    is_lock = F.isnotnull("_lock")

    def step(df: DataFrame, resource: list[str]) -> StepResult:
        lock_states = df.where(is_lock).select(*names(resource), order, "_lock.*")
        fenced = materialize(
            fence_writes(
                df.where(F.col("fresh") & ~is_lock).drop("_lock"),
                lock_states,
                resource,
                order,
            )
        )
        is_accepted = F.col("verdict") == "ACCEPTED"
        latest_by_type = latest_rows(
            df.withColumn("_is_lock", is_lock), [*names(resource), "_is_lock"], order
        )
        return StepResult(
            {
                "accepted": fenced.where(is_accepted),
                "quarantine": fenced.where(~is_accepted),
            },
            latest_by_type,
        )

    return fold_by_key(
        writes.unionByName(locks, allowMissingColumns=True), resource, order, out, step
    )


def stream_stalls(
    counter_calls: DataFrame, completed_checkpoints: DataFrame, after: int, out: Outputs
) -> DataStreamWriter:
    """Append to `alerts` the call at which a job has allocated `after` IDs since its last completed checkpoint.

    The two streams must advance together in `seq`; on equal `seq` the checkpoint sorts first.
    """
    if after < 1:
        raise ValueError(f"an alert needs at least one call, not {after}")
    allocates_id = F.col("takes_id")
    calls = counter_calls.where("op = 'NEXT'").select(
        "job_id", "seq", "ts", F.lit(True).alias("takes_id")
    )
    checkpoints = completed_checkpoints.select(
        "job_id", "seq", "checkpoint_id", F.lit(False).alias("takes_id")
    )

    def step(df: DataFrame, job_keys: list[str]) -> StepResult:
        timeline = Timeline.of(df, job_keys, ["seq", "takes_id"])
        events = timeline.scan(
            df,
            distinct=True,
            turn=RunningCount(),
            took=Previous(allocates_id),
            last_checkpoint_id=LastKnown("checkpoint_id"),
        )
        is_stall_start = allocates_id & ~F.coalesce("took", F.lit(False))
        events = timeline.scan(
            events, stall=LastKnown(F.when(is_stall_start, F.struct("turn", "ts")))
        )
        should_alert = (
            F.col("fresh")
            & allocates_id
            & (F.col("turn") - F.col("stall.turn") + 1 == after)
        )
        alert = F.when(
            should_alert,
            F.struct(F.col("stall.ts").alias("stalled_since"), "last_checkpoint_id"),
        )
        # The scan has already deduplicated the rows, so selecting the state rows needs no per-task hash table.
        events = materialize(events.select(*df.columns, alert.alias("alert")))
        alerts = events.where("alert IS NOT NULL").select(
            "seq", "job_id", "ts", "alert.*"
        )
        # Keeping the last `after` calls in state is enough: a longer stall has already triggered its alert.
        return StepResult(
            {"alerts": alerts},
            newest_rows(events, [*job_keys, "takes_id"], "seq", after),
        )

    return fold_by_key(
        calls.unionByName(checkpoints, allowMissingColumns=True),
        "job_id",
        "seq",
        out,
        step,
    )


def _drop_out_of_order(
    df: DataFrame, timeline: Timeline, received: str | None
) -> DataFrame:
    return (
        flag_out_of_order(df, timeline, received)
        .where("NOT overtaken")
        .drop("overtaken")
        if received
        else df
    )

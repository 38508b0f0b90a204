"""Operators on a log of observed lock states, with resource, order, `holder`, `token` and `address` columns.

The holder is the session that owns the lock, or null when the lock is free. The token is the fencing token that
proves leadership. Rows with the same resource and order are duplicates and are counted once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnNames, is_distinct_from, names
from holdfast.functions.states import (
    UNKNOWN_ADDRESS,
    is_confirmed,
    is_held,
    lock_owner,
    published_address,
)
from holdfast.operators.joins import as_of
from holdfast.operators.measures import Following, Previous, RunningCount
from holdfast.operators.ranking import latest_rows
from holdfast.operators.timeline import Timeline


def current_owner(lock_log: DataFrame, resource: ColumnNames, order: str) -> DataFrame:
    """Return the latest state of each currently held resource, with 'unknown' for an unconfirmed address."""
    return (
        latest_rows(lock_log, resource, order)
        .where(is_held())
        .withColumn("address", published_address())
    )


def ownership_transitions(
    lock_log: DataFrame,
    resource: ColumnNames,
    order: str,
    timeline: Timeline | None = None,
) -> DataFrame:
    """Emit `event` rows for each ownership change: `REVOKED` for the previous owner, `ACQUIRED` for the new one.

    `holder` and `token` identify that owner; the other columns come from the row that triggered the event.
    """
    timeline = timeline or Timeline.of(lock_log, resource, order)
    with_prev_owner = timeline.scan(
        lock_log, distinct=True, _before=Previous(lock_owner())
    )
    events = F.stack(
        F.lit(2), F.lit("REVOKED"), F.col("_before"), F.lit("ACQUIRED"), lock_owner()
    )
    passthrough_cols = [
        name for name in lock_log.columns if name not in ("holder", "token")
    ]
    return (
        with_prev_owner.where(is_distinct_from(lock_owner(), F.col("_before")))
        .select(*passthrough_cols, events.alias("event", "_owner"))
        .where("_owner IS NOT NULL")
        .select(*passthrough_cols, "event", "_owner.*")
    )


def find_acquisitions(
    lock_log: DataFrame, resource: ColumnNames, order: str
) -> DataFrame:
    """Return the rows where a new owner acquired a resource."""
    return (
        ownership_transitions(lock_log, resource, order)
        .where("event = 'ACQUIRED'")
        .drop("event")
    )


def ownership_terms(
    lock_log: DataFrame,
    resource: ColumnNames,
    order: ColumnNames,
    ts: str = "ts",
    timeline: Timeline | None = None,
) -> DataFrame:
    """Return one row per term, a run of consecutive states with the same holder and token.

    `start_seq` is the value of the last `order` column in the term's first row. The term runs from `valid_from` to
    `valid_to`, which is null while it is open. `confirmed_at` is when it first published an address, `address` is
    the latest one published, and `moved` flags an address change. `predecessor` holds the previous term's holder,
    token and end time.
    """
    timeline = timeline or Timeline.of(lock_log, resource, order)
    held_states = timeline.scan(
        lock_log, distinct=True, _before=Previous(lock_owner()), valid_to=Following(ts)
    ).where(is_held())
    with_term_no = timeline.scan(
        held_states,
        term_no=RunningCount(is_distinct_from(lock_owner(), F.col("_before"))),
        predecessor=Previous(F.struct("holder", "token", "valid_to")),
    )
    sort_key = F.struct(*names(order))
    confirmed_sort_key = F.when(is_confirmed(), sort_key)
    confirmed_address = F.when(is_confirmed(), F.col("address"))
    return with_term_no.groupBy(*names(resource), "term_no", "holder", "token").agg(
        F.min_by(names(order)[-1], sort_key).alias("start_seq"),
        F.min_by(ts, sort_key).alias("valid_from"),
        F.max_by("valid_to", sort_key).alias("valid_to"),
        F.min_by(ts, confirmed_sort_key).alias("confirmed_at"),
        F.coalesce(
            F.max_by("address", confirmed_sort_key), F.lit(UNKNOWN_ADDRESS)
        ).alias("address"),
        F.min_by("predecessor", sort_key).alias("predecessor"),
        is_distinct_from(F.min(confirmed_address), F.max(confirmed_address)).alias(
            "moved"
        ),
    )


def fence_writes(
    writes: DataFrame, lock_log: DataFrame, resource: ColumnNames, order: str
) -> DataFrame:
    """Validate each distinct write's fencing `token` against the latest lock state at or before the write.

    The `verdict` is `NO_OWNER` if the lock was not held, `ACCEPTED` if the tokens are equal and not null, and
    `STALE_TOKEN` otherwise. `owner` is the matched state's holder and `lock_seq` is its `order` value.
    """
    states = lock_log.select(*names(resource), order, "holder", "token")
    lock = F.col("state")
    verdict = (
        F.when(lock["holder"].isNull(), "NO_OWNER")
        .when(lock["token"] == F.col("token"), "ACCEPTED")
        .otherwise("STALE_TOKEN")
    )
    return as_of(writes, states, resource, order, distinct=True).select(
        *writes.columns,
        verdict.alias("verdict"),
        lock["holder"].alias("owner"),
        lock[order].alias("lock_seq")
    )

"""Sessionize heartbeats: a key's session continues while consecutive heartbeats are at most one TTL apart."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnNames, names
from holdfast.operators.measures import Following, LastKnown, Previous
from holdfast.operators.timeline import Timeline


def validate_ttl(ttl: timedelta) -> None:
    """Raise `ValueError` if the TTL is not positive, since no session could be renewed."""
    if ttl <= timedelta(0):
        raise ValueError(f"the time to live must be positive, not {ttl}")


def heartbeats_to_spans(heartbeats: DataFrame, keys: ColumnNames, ts: str) -> DataFrame:
    """Convert each heartbeat to a zero-length span in the schema that `merge_spans` expects."""
    count = F.lit(1).cast("bigint")
    return heartbeats.select(
        *names(keys),
        F.col(ts).alias("started_at"),
        F.col(ts).alias("last_seen"),
        count.alias("beats"),
    )


def merge_spans(
    spans: DataFrame,
    keys: ColumnNames,
    ttl: timedelta,
    timeline: Timeline | None = None,
) -> DataFrame:
    """Merge heartbeat spans (`started_at`, `last_seen`, `beats`) that are at most `ttl` apart into sessions.

    A key's spans must not overlap, except for exact duplicates, which are counted once.
    """
    validate_ttl(ttl)
    timeline = timeline or Timeline.of(spans, keys, "started_at")
    start = F.col("started_at")
    prev_seen = F.col("_seen")

    def sessionize(df: DataFrame, span_timeline: Timeline) -> DataFrame:
        df = span_timeline.scan(df, distinct=True, _seen=Previous("last_seen"))
        df = span_timeline.scan(
            df,
            _opened=LastKnown(
                F.when(prev_seen.isNull() | (start > prev_seen + ttl), start)
            ),
        )
        return df.groupBy(
            *span_timeline.keys, F.col("_opened").alias("started_at")
        ).agg(
            F.max("last_seen").alias("last_seen"),
            (F.max("last_seen") + ttl).alias("expires_at"),
            F.sum("beats").alias("beats"),
        )

    return timeline.merge_runs(spans, sessionize)


def heartbeat_sessions(
    heartbeats: DataFrame, keys: ColumnNames, ts: str, ttl: timedelta
) -> DataFrame:
    """Return one row per session with its first and last heartbeat, `expires_at` and the distinct `beats` count.

    A gap of exactly `ttl` continues the session.
    """
    return merge_spans(heartbeats_to_spans(heartbeats, keys, ts), keys, ttl)


def stoppable_sessions(
    events: DataFrame,
    keys: ColumnNames,
    ts: str,
    stop_flag: str,
    ttl: timedelta,
    timeline: Timeline | None = None,
) -> DataFrame:
    """Sessionize like `heartbeat_sessions`, but end a session immediately at an event with `stop_flag` set.

    `stopped_at` is the time of the stop event, if one arrived before the session expired. When timestamps tie,
    the heartbeat is ordered before the stop.
    """
    validate_ttl(ttl)
    timeline = timeline or Timeline.of(events, keys, [ts, stop_flag])
    time, is_stop = F.col(ts), F.col(stop_flag)
    heartbeats = timeline.scan(
        events,
        distinct=True,
        _seen=Previous(F.when(~is_stop, time)),
        _stop=Following(F.when(is_stop, time)),
    ).where(~is_stop)
    prev_seen = F.col("_seen")
    next_stop = F.col("_stop")
    heartbeats = timeline.scan(
        heartbeats,
        started_at=LastKnown(
            F.when(prev_seen.isNull() | (time > prev_seen + ttl), time)
        ),
    )
    return heartbeats.groupBy(*names(keys), "started_at").agg(
        F.max(ts).alias("last_seen"),
        F.count("*").alias("beats"),
        F.max(F.when(next_stop <= time + ttl, next_stop)).alias("stopped_at"),
    )

"""Apply a batch of reads, writes or deletes to a snapshot with one row per key.

A snapshot's `version` column holds the `order` value of each key's last write. Every operator returns new DataFrames.
"""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnNames, is_distinct_from, names
from holdfast.functions.states import TERMINAL_STATUSES
from holdfast.operators.graphs import follow_chains
from holdfast.operators.joins import lookup
from holdfast.operators.measures import LastKnown, RunningCount
from holdfast.operators.ranking import latest_rows
from holdfast.operators.timeline import Timeline
from holdfast.session import materialize


class ConditionalMergeResult(NamedTuple):
    """The snapshot after conditional writes, and the deduplicated requests with their `verdict`."""

    snapshot: DataFrame
    verdicts: DataFrame


class PurgeResult(NamedTuple):
    """The rows retained and the rows removed by a purge."""

    surviving: DataFrame
    purged: DataFrame


def lookup_with_default(
    df: DataFrame,
    state: DataFrame,
    keys: ColumnNames,
    value: str,
    default: object = "PENDING",
) -> DataFrame:
    """Look up each row's `value` in `state`, using `default` for missing keys. Stored nulls are preserved."""
    joined = lookup(
        df, state.select(*names(keys), F.struct(value).alias("_entry")), keys
    )
    entry = F.col("_entry")
    return joined.withColumn(
        value, F.when(entry.isNull(), default).otherwise(entry[value])
    ).drop("_entry")


def upsert(
    snapshot: DataFrame,
    updates: DataFrame,
    keys: ColumnNames,
    order: str,
    version: str = "version",
) -> DataFrame:
    """Upsert the latest update per key, including null values; `action` is `INSERTED`, `UPDATED` or `KEPT`.

    Snapshot columns missing from the updates are unchanged for existing keys and null for new keys.

    The latest updates are materialized first to give Spark accurate size statistics. A small batch is broadcast,
    so the snapshot is scanned but never shuffled. For a large batch, bucketing the snapshot by its keys also avoids
    shuffling it. A full outer join would prevent a broadcast, so inserts are found separately using only the keys.
    """
    keys = names(keys)
    value_cols = [
        name
        for name in snapshot.columns
        if name in updates.columns and name not in [*keys, version]
    ]
    latest = latest_rows(updates, keys, order).select(
        *keys, F.struct(F.col(order).alias(version), *value_cols).alias("_new")
    )
    latest, new = materialize(latest), F.col("_new")
    existing = snapshot.join(latest, keys, "left").withColumn(
        "action", F.when(new.isNull(), "KEPT").otherwise("UPDATED")
    )
    inserted = latest.join(
        snapshot.select(*keys).join(latest, keys, "left_semi"), keys, "left_anti"
    )
    return (
        existing.unionByName(
            inserted.withColumn("action", F.lit("INSERTED")), allowMissingColumns=True
        )
        .withColumns(
            {
                name: F.when(new.isNull(), F.col(name)).otherwise(new[name])
                for name in [version, *value_cols]
            }
        )
        .select(*snapshot.drop("action").columns, "action")
    )


def delete_keys(
    snapshot: DataFrame, deletes: DataFrame, keys: ColumnNames
) -> DataFrame:
    """Return the snapshot rows whose key is not in `deletes`. Deleting a missing key is a no-op."""
    return lookup(snapshot, deletes.select(*names(keys)).distinct(), keys, "left_anti")


def purge_terminated(
    df: DataFrame,
    outcomes: DataFrame,
    keys: ColumnNames,
    terminal: Collection[str] = TERMINAL_STATUSES,
    status: str = "status",
) -> PurgeResult:
    """Split `df` by whether each row's key has a `terminal` status in `outcomes`."""
    terminated_keys = (
        outcomes.where(F.col(status).isin(list(terminal)))
        .select(*names(keys))
        .distinct()
    )
    return PurgeResult(
        lookup(df, terminated_keys, keys, "left_anti"),
        lookup(df, terminated_keys, keys, "left_semi"),
    )


def upsert_if_version(
    snapshot: DataFrame,
    requests: DataFrame,
    keys: ColumnNames,
    order: str,
    expected: str,
    version: str = "version",
) -> ConditionalMergeResult:
    """Apply the first request per key whose `expected` version matches the original snapshot.

    A missing key has version 0. Each verdict is `APPLIED` or `CONFLICT` and includes the `found_version`. As with
    `upsert`, a small batch does not shuffle the snapshot.
    """
    keys = names(keys)
    joined = _with_stored_version(
        requests.distinct(),
        _get_requested_entries(requests, snapshot, keys),
        keys,
        version,
    )
    first_matches = (
        joined.where(F.col(expected) == F.col("found_version"))
        .groupBy(*keys)
        .agg(F.min(order).alias("_first"))
    )
    verdicts = lookup(joined, first_matches, keys).withColumn(
        "verdict", _verdict(F.col(order) == F.col("_first"))
    )
    return _apply_requests(snapshot, verdicts.drop("_first"), keys, order, version)


def replay_compare_and_set(
    snapshot: DataFrame,
    requests: DataFrame,
    keys: ColumnNames,
    order: str,
    expected: str,
    version: str = "version",
) -> ConditionalMergeResult:
    """Replay each key's compare-and-set requests in order; an applied request sets the version the next must match.

    Each verdict includes the `found_version` at that point and `conflicts_before`, the number of consecutive
    conflicts immediately preceding the request.
    """
    keys = names(keys)
    entries = _get_requested_entries(requests, snapshot, keys)
    applied = _find_applied_requests(
        entries, requests, keys, order, expected, version
    ).withColumn("_applied", F.lit(True))
    attempts = _with_stored_version(
        lookup(requests, applied, [*keys, order]), entries, keys, version
    )
    timeline = Timeline.of(requests, keys, order)
    attempts = timeline.scan(
        materialize(attempts) if timeline.cuts else attempts,
        distinct=True,
        _turn=RunningCount(),
    )
    attempts = timeline.scan(
        attempts,
        _last=LastKnown(
            F.when(F.col("_applied"), F.struct(order, "_turn")), before=True
        ),
    )
    last_applied = F.col("_last")
    verdicts = attempts.select(
        *requests.columns,
        _verdict(F.col("_applied")).alias("verdict"),
        F.coalesce(last_applied[order], "found_version").alias("found_version"),
        (F.col("_turn") - F.coalesce(last_applied["_turn"], F.lit(0)) - 1).alias(
            "conflicts_before"
        ),
    )
    return _apply_requests(snapshot, verdicts, keys, order, version)


def _find_applied_requests(
    snapshot: DataFrame,
    requests: DataFrame,
    keys: list[str],
    order: str,
    expected: str,
    version: str,
) -> DataFrame:
    """Return the keys and `order` values of the requests that succeed when replayed sequentially.

    The first request that expects the stored version succeeds. After each success, so does the first later request
    that expects its `order` value. Successful requests thus form one chain per key, which can be traversed in parallel.
    """
    seq = F.col(order)
    expected_version = F.col(expected)
    first_requests = requests.groupBy(*keys, expected).agg(
        F.min(order).alias("_first"),
        F.min(F.when(seq > expected_version, seq)).alias("_first_later"),
    )
    head_seq = F.when(expected_version == F.col("found_version"), F.col("_first"))
    successor_seq = F.when(
        is_distinct_from(F.col("_first_later"), head_seq), F.col("_first_later")
    )
    candidates = (
        _with_stored_version(first_requests, snapshot, keys, version)
        .select(
            *keys,
            F.stack(
                F.lit(2), head_seq, F.lit(None), successor_seq, expected_version
            ).alias(order, "_after"),
        )
        .where(seq.isNotNull())
    )
    key_json = F.to_json(F.struct(*keys))
    chains = follow_chains(
        candidates,
        node=F.concat(key_json, seq.cast("string")),
        parent=F.concat(key_json, F.col("_after").cast("string")),
        label=F.col("_after").isNull(),
        near=[*keys, order],
    )
    return chains.where("root").select(*keys, order)


def _get_requested_entries(
    requests: DataFrame, snapshot: DataFrame, keys: list[str]
) -> DataFrame:
    """Filter the snapshot to the requested keys, materializing the keys so Spark can broadcast a small set."""
    return snapshot.join(
        materialize(requests.select(*keys).distinct()), keys, "left_semi"
    )


def _with_stored_version(
    df: DataFrame, snapshot: DataFrame, keys: list[str], version: str
) -> DataFrame:
    stored_versions = snapshot.select(*keys, F.col(version).alias("found_version"))
    return lookup_with_default(df, stored_versions, keys, "found_version", default=0)


def _verdict(is_applied: Column) -> Column:
    return F.when(is_applied, "APPLIED").otherwise("CONFLICT")


def _apply_requests(
    snapshot: DataFrame, verdicts: DataFrame, keys: list[str], order: str, version: str
) -> ConditionalMergeResult:
    """Materialize the verdicts so both outputs share one computation, then upsert the applied requests."""
    verdicts = materialize(verdicts)
    merged = upsert(
        snapshot, verdicts.where("verdict = 'APPLIED'"), keys, order, version
    )
    return ConditionalMergeResult(merged.drop("action"), verdicts)

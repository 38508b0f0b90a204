"""History tables maintained incrementally from daily deliveries, in which any row may arrive late.

For each affected key, a load reopens the periods that extend to its earliest incoming row. State before that row
comes from the stored period summary, regardless of the period's length. The archive is read only from that point
on, which yields no rows unless the data is late, and only the reopened periods are written.

The history table is committed last, under the load's label, and archived rows become visible only after that
commit. An interrupted or repeated load is therefore safe to rerun, even if more rows have arrived for its day.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.states import SESSION_TTL, is_held
from holdfast.operators.joins import max_subquery, lookup
from holdfast.operators.liveness import stoppable_sessions
from holdfast.operators.ownership import ownership_terms
from holdfast.operators.ranking import latest_rows
from holdfast.session import alongside, materialize, scratch_scope
from holdfast.sources.batches import split_daily_deliveries, parse_delivery_day
from holdfast.sources.inputs import read_table
from holdfast.sources.tables import KeyedTable, Outputs, Table

_MAX_SEQ = 2**63 - 1
_LOG_POSITION_SCHEMA = "struct<seq: bigint, ts: timestamp_ntz>"
TERM_SCHEMA = (
    f"resource string, start_seq bigint, term_no bigint, holder string, token string, valid_from {_LOG_POSITION_SCHEMA}, "
    f"valid_to {_LOG_POSITION_SCHEMA}, confirmed_at {_LOG_POSITION_SCHEMA}, address string, moved boolean, needed_until bigint, "
    "revision bigint, removed boolean"
)
SESSION_SCHEMA = (
    "holder string, started_at timestamp_ntz, last_seen timestamp_ntz, beats bigint, stopped_at timestamp_ntz, "
    "active_until date, revision bigint, removed boolean"
)


class _Revision(NamedTuple):
    """The keys of the stored periods `reopened` by a delivery, and the `rebuilt` periods that replace them."""

    reopened: DataFrame
    rebuilt: DataFrame


def leader_history_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the lock log into the leadership `terms` table in daily batches, and return the terms."""
    out = Outputs(spark, output_dir)
    log = read_table(spark, data_dir, "leader_log")
    with scratch_scope():
        for label, delivery in split_daily_deliveries(
            log, _terms_table(out).labels()
        ).items():
            load_lock_states(out, delivery, label)
    return read_terms(out)


def read_terms(out: Outputs) -> DataFrame:
    """Read the leadership terms stored under `out`."""
    timestamp_cols = [
        F.col(f"{name}.ts").alias(name)
        for name in ("valid_from", "valid_to", "confirmed_at")
    ]
    terms = _terms_table(out).read(like=TERM_SCHEMA).where("NOT removed")
    return terms.select(
        "resource",
        "start_seq",
        "term_no",
        "holder",
        "token",
        *timestamp_cols,
        "address",
    )


@scratch_scope()
def load_lock_states(out: Outputs, delivery: DataFrame, label: str) -> None:
    """Merge one delivery into the terms table. Late rows close, split or renumber the affected terms."""
    terms = _terms_table(out)
    archive = out.table("lock_states")
    if terms.has(label):
        return
    incoming = delivery.select("resource", "seq", "ts", "holder", "token", "address")
    archived = archive.read_labelled(terms.labels(), like=incoming)
    with alongside(out.spark, lambda: archive.append(incoming, label)):
        revision = _reopen_terms(terms, archived, incoming)
    _apply_revision(terms, revision, label)


def _reopen_terms(
    terms: KeyedTable, archived: DataFrame, incoming: DataFrame
) -> _Revision:
    min_seqs = materialize(
        incoming.groupBy("resource").agg(F.min("seq").alias("earliest"))
    )
    first_seq, buckets = min_seqs.select(
        F.min("earliest"), terms.touched_buckets()
    ).first()
    stored = terms.join_keys(
        min_seqs, buckets, F.col("needed_until") >= F.lit(first_seq), TERM_SCHEMA
    )
    affected = materialize(_find_affected_terms(stored.where("NOT removed"), min_seqs))
    replay_points = affected.where("later_start IS NULL")

    archived = archived.where(
        F.col("seq") >= replay_points.select(F.min("since")).scalar()
    )
    replayed = lookup(
        archived, replay_points.select("resource", "since"), "resource", "inner"
    ).where("seq >= since")
    states = (
        _reconstruct_prior_states(replay_points)
        .unionByName(replayed.drop("since"))
        .unionByName(incoming)
    )
    states = materialize(states.withColumn("at", F.struct("seq", "ts")))
    reopened = affected.where("start_seq >= since").select(
        *terms.keys, F.lit(_MAX_SEQ).alias("needed_until")
    )
    return _Revision(reopened, _rebuild_terms(states, replay_points))


class _TermsTable(KeyedTable):
    """Terms table that lets a load skip terms whose `needed_until` precedes its earliest row.

    Tombstones and each resource's latest term are always needed, so they are sorted into separate pages. Skipping a
    term may expose an older revision of it, but a later term of the resource is then also read and takes precedence.
    """

    def _file_order(self) -> list[Column]:
        return [F.col("needed_until") == _MAX_SEQ, *super()._file_order()]


def _terms_table(out: Outputs) -> KeyedTable:
    return _TermsTable(
        out.spark, out.path("terms"), ["resource", "start_seq"], "revision", "resource"
    )


def _rebuild_terms(states: DataFrame, replay_points: DataFrame) -> DataFrame:
    """Rebuild terms from the reopened `states`, continuing the stored term numbering."""
    offsets = replay_points.select("resource", (F.col("term_no") - 1).alias("earlier"))
    rows = offsets.unionByName(
        states.where(is_held()).select("resource", "seq"), allowMissingColumns=True
    )
    stats = rows.groupBy("resource").agg(
        F.zeroifnull(F.max("earlier")).alias("earlier"), F.max("seq").alias("last")
    )
    terms = lookup(
        ownership_terms(states, "resource", "seq", ts="at"), stats, "resource"
    )
    needed_until = F.when(
        F.col("valid_to.seq") <= F.col("last"), F.col("last")
    ).otherwise(_MAX_SEQ)
    numbered = terms.withColumns(
        {"term_no": F.expr("term_no + earlier"), "needed_until": needed_until}
    )
    return numbered.drop("predecessor", "earlier", "last")


def _find_affected_terms(stored: DataFrame, min_seqs: DataFrame) -> DataFrame:
    """Return the terms starting at or after each resource's earliest incoming row, plus its replay point.

    The replay point is the row with a null `later_start`. It holds the latest preceding term, if any, and the position
    to replay from in `since`. A term whose address changed is replayed in full, as its summary has no address history.
    """
    terms = stored.unionByName(min_seqs, allowMissingColumns=True)
    terms = terms.withColumn(
        "later_start", F.expr("if(start_seq >= earliest, start_seq, NULL)")
    )
    since = F.expr(
        "if(moved AND coalesce(valid_to.seq >= earliest, true), start_seq, earliest)"
    )
    return latest_rows(terms, ["resource", "later_start"], "start_seq").withColumn(
        "since", since
    )


def _reconstruct_prior_states(replay_points: DataFrame) -> DataFrame:
    """Reconstruct up to three lock states that fully describe a term before `since`: start, confirmation and end."""
    null_string = F.lit(None).cast("string")

    def build_state(position: Column, holder: Column, address: Column) -> Column:
        return F.struct(
            position.alias("at"), holder.alias("holder"), address.alias("address")
        )

    start = F.col("valid_from")
    confirmation = F.col("confirmed_at")
    holder = F.col("holder")
    states = F.array(
        build_state(
            F.when(~start.eqNullSafe(confirmation), start), holder, null_string
        ),
        build_state(confirmation, holder, F.col("address")),
        build_state(F.col("valid_to"), null_string, null_string),
    )
    exploded = replay_points.select("resource", "token", "since", F.inline(states))
    return exploded.where("at.seq < since").select(
        "resource", "at.*", "holder", "token", "address"
    )


def session_tracking_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load session calls into `sessions` in daily batches, and return the sessions. Failed calls go to `errors`."""
    out = Outputs(spark, output_dir)
    calls = read_table(spark, data_dir, "heartbeats")
    with scratch_scope():
        for label, delivery in split_daily_deliveries(
            calls, _sessions_table(out).labels()
        ).items():
            load_session_calls(out, delivery, label)
    return read_sessions(out)


def read_sessions(out: Outputs) -> DataFrame:
    """Read the sessions stored under `out`, each `DESTROYED`, `LAPSED` or `OPEN` as of the latest event time."""
    now = max_subquery(out.table("clock").read(like="ts timestamp_ntz"), "ts")
    stopped_at = F.col("stopped_at")
    expiry = F.col("last_seen") + SESSION_TTL
    reason = (
        F.when(stopped_at.isNotNull(), "DESTROYED")
        .when(expiry < now, "LAPSED")
        .otherwise("OPEN")
    )
    end_cols = [
        F.coalesce(stopped_at, expiry).alias("ended_at"),
        reason.alias("end_reason"),
    ]
    sessions = _sessions_table(out).read(like=SESSION_SCHEMA).where("NOT removed")
    return sessions.select("holder", "started_at", "last_seen", "beats", *end_cols)


@scratch_scope()
def load_session_calls(out: Outputs, delivery: DataFrame, label: str) -> None:
    """Merge one delivery into the sessions table. Late heartbeats extend or merge sessions; late stops split them."""
    sessions = _sessions_table(out)
    archive = out.table("calls")
    if sessions.has(label):
        return
    # A date column lets the Parquet reader skip data before the earliest replay point; the timestamps would not.
    day = F.col("ts").cast("date").alias("day")
    incoming = delivery.where("ok").select(
        "holder", "ts", (F.col("op") == "DESTROY").alias("stop"), day
    )
    archived = archive.read_labelled(sessions.labels(), like=incoming)
    with alongside(
        out.spark,
        lambda: archive.append(incoming, label),
        lambda: _append_failures(out.table("errors"), delivery.where("NOT ok"), label),
        lambda: out.table("clock").append_compacting(
            delivery.select(F.max("ts").alias("ts")), label
        ),
    ):
        revision = _reopen_sessions(sessions, archived, incoming)
    _apply_revision(sessions, revision, label)


def _append_failures(errors: Table, failed: DataFrame, label: str) -> None:
    day_labels = [
        other
        for other in errors.labels()
        if parse_delivery_day(other) == parse_delivery_day(label)
    ]
    errors.append(
        (
            failed.exceptAll(errors.read_labelled(day_labels, like=failed))
            if day_labels
            else failed
        ),
        label,
    )


def _reopen_sessions(
    sessions: KeyedTable, archived: DataFrame, incoming: DataFrame
) -> _Revision:
    # Look back one TTL, so that an ongoing session has a heartbeat that no incoming call can split from its history.
    bounds = materialize(
        incoming.groupBy("holder").agg((F.min("ts") - SESSION_TTL).alias("since"))
    )
    first_day, buckets = bounds.select(
        F.min("since").cast("date"), sessions.touched_buckets()
    ).first()
    stored = materialize(
        sessions.join_keys(
            bounds, buckets, F.col("active_until") >= F.lit(first_day), SESSION_SCHEMA
        )
    )
    archived = archived.where(F.col("day") >= F.lit(first_day))
    replayed = lookup(archived, bounds, "holder", "inner").where("ts >= since")
    calls = materialize(replayed.unionByName(incoming, allowMissingColumns=True))

    reopened = stored.where("last_seen >= since")
    rebuilt = _merge_earlier_heartbeats(
        stoppable_sessions(calls, "holder", "ts", "stop", SESSION_TTL), reopened, calls
    )
    # `active_until` never decreases across a session's revisions, so filtering by date never exposes a stale one.
    dates = calls.select("holder", "day").union(stored.select("holder", "active_until"))
    max_dates = dates.groupBy("holder").agg(F.max("day").alias("active_until"))
    return _Revision(
        reopened.select(*sessions.keys, "active_until"),
        lookup(rebuilt, max_dates, "holder"),
    )


def _sessions_table(out: Outputs) -> KeyedTable:
    return out.keyed_table("sessions", ["holder", "started_at"], "revision", "holder")


def _merge_earlier_heartbeats(
    rebuilt: DataFrame, reopened: DataFrame, calls: DataFrame
) -> DataFrame:
    """Restore the stored start time and earlier heartbeat count of sessions that began before the replayed calls."""
    prior = reopened.where("started_at < since").selectExpr(
        "holder", "started_at AS origin", "last_seen", "beats"
    )
    overlap = lookup(
        calls.where("since IS NOT NULL AND NOT stop"), prior, "holder", "inner"
    ).where("ts <= last_seen")
    carryover = overlap.groupBy("holder", "origin", "beats").agg(
        F.min("ts").alias("started_at"),
        (F.col("beats") - F.count_distinct("ts")).alias("unread"),
    )
    merged_cols = {
        "started_at": F.coalesce("origin", "started_at"),
        "beats": F.expr("beats + coalesce(unread, 0)"),
    }
    joined = rebuilt.join(carryover.drop("beats"), ["holder", "started_at"], "left")
    return joined.withColumns(merged_cols).select(*rebuilt.columns)


def _apply_revision(history: KeyedTable, revision: _Revision, label: str) -> None:
    """Tombstone the reopened periods and upsert the rebuilt ones at a higher revision, in a single write."""
    revision_no = F.lit(2 * len(history.labels())).cast("bigint")
    tombstones = revision.reopened.withColumns(
        {"revision": revision_no, "removed": F.lit(True)}
    )
    periods = revision.rebuilt.withColumns(
        {"revision": revision_no + 1, "removed": F.lit(False)}
    )
    history.merge(periods.unionByName(tombstones, allowMissingColumns=True), label)

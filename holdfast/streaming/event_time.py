"""Event-time streaming jobs whose rows arrive in `received_at` order and are processed by event time, `ts`.

A row is on time if the two differ by at most `max_delay`; all other rows are written to `set_aside`. Once the
stream reaches a given `received_at`, no on-time row can be more than `max_delay` older. This bound is the frontier,
a custom watermark: results that depend only on earlier event times are final. The frontier is persisted and never
decreases; out-of-order rows that fall behind it are also written to `set_aside`.

Pending rows are buffered by deadline. Each is written once, with the range of frontier values for which it is needed,
and is read only by batches whose frontier advance overlaps that range. Rows are never rewritten while they are pending,
and a write is retired without being read once its last deadline has passed.
"""

from abc import ABC, abstractmethod
from datetime import datetime, timedelta
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from holdfast.functions.columns import ColumnNames, names
from holdfast.functions.paths import namespace
from holdfast.functions.states import (
    MAX_DELAY,
    PAYLOAD_KINDS,
    SESSION_TTL,
    is_heartbeat,
    is_delete,
    is_within_max_delay,
)
from holdfast.functions.times import EPOCH, MICROSECOND, epoch_micros, from_epoch_micros
from holdfast.operators.joins import lookup
from holdfast.operators.liveness import validate_ttl, merge_spans, heartbeats_to_spans
from holdfast.operators.ownership import ownership_terms
from holdfast.operators.ranking import latest_rows
from holdfast.operators.timeline import Timeline
from holdfast.session import NO_SUCCESS_FILE, materialize, scratch_scope
from holdfast.sources.tables import Outputs, Table
from holdfast.streaming.memory import KeyedState
from holdfast.streaming.savepoints import require_last_batch_committed

MAX_TIME_MICROS = 2**62


class FrontierAdvance(NamedTuple):
    """An advance of the frontier that finalizes event times in `[start, end)`, in epoch microseconds."""

    start: int
    end: int

    def settles(self, event_time: Column) -> Column:
        """Return whether `event_time` falls within the interval that this advance finalizes."""
        return (event_time >= from_epoch_micros(F.lit(self.start))) & (
            event_time < from_epoch_micros(F.lit(self.end))
        )


def mark_pending(df: DataFrame, first_ts: Column, last_ts: Column) -> DataFrame:
    """Mark rows as needed by every frontier advance that overlaps `[first_ts, last_ts]`."""
    return df.withColumns(
        {"_first": epoch_micros(first_ts), "_last": epoch_micros(last_ts)}
    )


class PendingRows(Table):
    """A buffer of rows awaiting finalization, with one write per batch, labelled with the resulting frontier.

    Files are sorted by deadline and use small pages, so the Parquet reader can skip rows that are not due.
    """

    write_options = NO_SUCCESS_FILE | {"parquet.page.row.count.limit": "1000"}

    def frontier(self) -> int:
        """Return the current frontier in epoch microseconds."""
        return (
            _parse_frontier(self.writes()[-1].label)
            if self.exists()
            else -MAX_TIME_MICROS
        )

    def hold(self, df: DataFrame, label: str, horizon: timedelta) -> None:
        """Append the rows still pending at the frontier in `label`, and retire expired writes.

        Rows must come from `mark_pending`, with deadlines at most `horizon` past that frontier.
        """
        frontier = _parse_frontier(label)
        self.append(
            df.where(F.col("_last") >= frontier).sortWithinPartitions("_first"), label
        )
        retention_cutoff = frontier - horizon // MICROSECOND
        if expired := list(
            takewhile(
                lambda write: _parse_frontier(write.label) < retention_cutoff,
                self.writes(),
            )
        ):
            self.retire(expired[0], expired[-1])


def _parse_frontier(label: str) -> int:
    return int(label.partition("_")[2])


class FinalizedOutput(NamedTuple):
    """Finalized results, plus any summaries (tagged by `mark_pending`) that later results depend on."""

    results: DataFrame
    summaries: DataFrame | None = None


class FinalizingStream(ABC):
    """Buffers on-time rows in the `pending` table and appends to `results` as the frontier passes them.

    Unlike a Spark watermark, the frontier can be advanced to the maximum time by `close`, and each batch is a regular
    Spark job in which hot keys are split. No row may stay pending more than `max_wait` past the latest `ts` seen.
    """

    def __init__(self, out: Outputs, max_wait: timedelta, max_delay: timedelta):
        self.out = out
        self.max_delay = max_delay
        self.pending = PendingRows(out.spark, out.path("pending"))
        self.results = out.table("results")
        self.set_aside = out.table("set_aside")
        self._horizon = 2 * max_delay + max_wait

    @abstractmethod
    def admit(self, on_time_rows: DataFrame) -> DataFrame:
        """Reduce incoming rows to the data to buffer, using `mark_pending` to record when it is needed."""

    @abstractmethod
    def settle(self, due_rows: DataFrame, advance: FrontierAdvance) -> FinalizedOutput:
        """Compute the results that `advance` finalizes from the pending rows that are due."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer that runs this job on `stream`. The caller sets the trigger and starts it."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            on_time_rows, label = self._receive(batch, f"batch-{batch_id}")
            self._advance(self.admit(on_time_rows), label)

        return stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", self.out.path("progress")
        )

    def pass_time(self, quiet_until: datetime) -> None:
        """Advance the frontier without closing the stream, given that no more rows were received up to `quiet_until`.

        Otherwise only incoming rows advance the frontier, so a fleet that stops sending would never be reported.
        Call this between query runs with a naive UTC datetime. It is a no-op if the stream has reached that time.
        """
        require_last_batch_committed(self.out)
        frontier = (
            quiet_until - self.max_delay - datetime.fromisoformat(EPOCH)
        ) // MICROSECOND
        if frontier > self.pending.frontier():
            self._advance(self.pending.read().limit(0), f"quiet_{frontier}")

    def close(self) -> DataFrame:
        """Close the stream permanently, finalize all pending rows, and return all results."""
        self._advance(self.pending.read().limit(0), f"closed_{MAX_TIME_MICROS}")
        return self.snapshot()

    @scratch_scope()
    def snapshot(self) -> DataFrame:
        """Return all results as if the input ended now. Non-final results overwrite the `provisional` table."""
        provisional = self._settle_until(self.pending.read(), MAX_TIME_MICROS)
        return self.results.read().unionByName(
            self.out.publish("provisional", provisional.results)
        )

    def _receive(self, batch: DataFrame, batch_name: str) -> tuple[DataFrame, str]:
        """Write rejected rows to `set_aside`. Return the on-time rows and a label that encodes the new frontier."""
        frontier = self.pending.frontier()
        if frontier == MAX_TIME_MICROS:
            raise RuntimeError(
                f"the stream at {self.out.location} was closed and takes no more rows"
            )
        latest = batch.agg(epoch_micros(F.max("received_at"))).first()[0]
        label = f"{batch_name}_{frontier if latest is None else max(frontier, latest - self.max_delay // MICROSECOND)}"
        # A batch retried after advancing the frontier must accept the same rows as its first attempt.
        previous_labels = [
            other for other in self.pending.labels() if other and other != label
        ]
        is_on_time = is_within_max_delay(self.max_delay)
        if previous_labels:
            is_on_time &= F.col("ts") >= from_epoch_micros(
                F.lit(_parse_frontier(previous_labels[-1]))
            )
        self.set_aside.append_compacting(batch.where(~is_on_time), label)
        return batch.where(is_on_time), label

    @scratch_scope()
    def _advance(self, new_rows: DataFrame, label: str) -> None:
        if self.pending.has(label):
            return
        # Materialize to avoid decoding all columns and re-evaluating the time filters on every pass over the batch.
        new_rows = materialize(new_rows)
        pending_rows = new_rows.unionByName(self.pending.read(like=new_rows))
        results, summaries = self._settle_until(pending_rows, _parse_frontier(label))
        self.results.append_compacting(results, label)
        self.pending.hold(
            new_rows if summaries is None else new_rows.unionByName(summaries),
            label,
            self._horizon,
        )

    def _settle_until(self, pending_rows: DataFrame, frontier: int) -> FinalizedOutput:
        advance = FrontierAdvance(self.pending.frontier(), frontier)
        due_rows = pending_rows.where(
            (F.col("_first") < advance.end) & (F.col("_last") >= advance.start)
        )
        return self.settle(due_rows.drop("_first", "_last"), advance)


class LapsedSessions(FinalizingStream):
    """Sessionizes heartbeats by key and emits each session once no heartbeat can extend it.

    A heartbeat is buffered until the frontier passes it, since duplicates may still arrive. It is then merged into
    the summary of its open session, which stays pending until its expiry time. A batch therefore writes its own
    heartbeats, the sessions they extend, and the sessions that expire.
    """

    def __init__(
        self,
        out: Outputs,
        keys: ColumnNames = "holder",
        ttl: timedelta = SESSION_TTL,
        max_delay: timedelta = MAX_DELAY,
    ):
        super().__init__(out, ttl, max_delay)
        validate_ttl(ttl)
        self.keys = names(keys)
        self.ttl = ttl

    def admit(self, on_time_rows):
        heartbeat_spans = heartbeats_to_spans(
            on_time_rows.where(is_heartbeat()), self.keys, "ts"
        )
        return mark_pending(heartbeat_spans, F.col("last_seen"), F.col("last_seen"))

    def settle(self, due_rows, advance):
        # Superseded summaries may not have expired yet. A key has only one open session, so keep its latest summary.
        is_new = advance.settles(F.col("last_seen"))
        spans = latest_rows(
            due_rows.where(~is_new), self.keys, "last_seen"
        ).unionByName(due_rows.where(is_new))
        sessions = materialize(
            merge_spans(
                spans,
                self.keys,
                self.ttl,
                Timeline.of(due_rows, self.keys, "started_at"),
            )
        )
        extended = mark_pending(
            sessions.where(is_new), F.col("last_seen"), F.col("expires_at")
        ).drop("expires_at")
        return FinalizedOutput(
            sessions.where(advance.settles(F.col("expires_at"))), extended
        )

    def alive(self) -> DataFrame:
        """Return the open sessions and their heartbeat counts as of the frontier, without reading expired sessions."""
        frontier = self.pending.frontier()
        summaries = self.pending.read().where(
            (F.col("_first") < frontier) & (F.col("_last") >= frontier)
        )
        latest = latest_rows(summaries, self.keys, "last_seen").withColumn(
            "expires_at", F.col("last_seen") + self.ttl
        )
        return latest.select(
            *self.keys, "started_at", "last_seen", "expires_at", "beats"
        )


class UnconfirmedLeaders(FinalizingStream):
    """Alerts on leader terms in a stream of lock states that neither publish an address nor end within `grace`.

    Whether a lock state starts a term depends on the previous state, regardless of its age. A `KeyedState` therefore
    stores each resource's latest state, which is buffered again when new states arrive for that resource.
    """

    _STATE = ("ts", "seq", "holder", "token", "address")

    def __init__(
        self,
        out: Outputs,
        grace: timedelta = timedelta(seconds=10),
        max_delay: timedelta = MAX_DELAY,
    ):
        super().__init__(out, grace, max_delay)
        self.grace = grace

    def writer(self, stream):
        def process_batch(
            batch: DataFrame, prior_state: DataFrame, batch_name: str
        ) -> DataFrame:
            on_time_rows, label = self._receive(batch, batch_name)
            states = on_time_rows.select("resource", *self._STATE).unionByName(
                prior_state.select("resource", "value.*")
            )
            self._advance(self.admit(states), label)
            return latest_rows(states, "resource", ["ts", "seq"]).withColumn(
                "value", F.struct(*self._STATE)
            )

        return KeyedState(
            self.out, "resource", stream.select(*self._STATE).schema
        ).writer(stream, process_batch)

    def admit(self, on_time_rows):
        latest = on_time_rows.groupBy("resource").agg(F.max("ts").alias("latest"))
        return mark_pending(
            lookup(on_time_rows, latest, "resource"),
            F.col("ts"),
            F.col("latest") + self.grace,
        ).drop("latest")

    def settle(self, due_rows, advance):
        deadline = F.col("valid_from") + self.grace
        is_resolved = F.coalesce(
            F.least("confirmed_at", "valid_to") <= deadline, F.lit(False)
        )
        alerts = ownership_terms(due_rows, "resource", ["ts", "seq"]).where(
            advance.settles(deadline) & ~is_resolved
        )
        return FinalizedOutput(
            alerts.select("resource", "start_seq", "holder", deadline.alias("deadline"))
        )


class UnpublishedFiles(FinalizingStream):
    """Reports payload files with no pointer written up to `within` before or after the file's write time."""

    def __init__(
        self,
        out: Outputs,
        within: timedelta = timedelta(seconds=60),
        max_delay: timedelta = MAX_DELAY,
    ):
        super().__init__(out, 2 * within, max_delay)
        self.within = within

    @staticmethod
    def combine(files: DataFrame, changes: DataFrame) -> DataFrame:
        """Union the streams of new files and store changes. The two must advance together in time."""
        written_at = F.col("written_at")
        files = files.select(
            "file_path",
            written_at.alias("ts"),
            written_at.alias("received_at"),
            "kind",
            "size_bytes",
        )
        changes = changes.select(
            F.col("value").alias("file_path"), "ts", "received_at", "seq", "op"
        )
        return files.unionByName(changes, allowMissingColumns=True)

    def admit(self, on_time_rows):
        # A file's deadline is `ts + within`. A pointer stays pending for the deadlines of all files it could match.
        ts = F.col("ts")
        is_payload = F.col("kind").isin(*PAYLOAD_KINDS)
        is_pointer = F.isnull("kind") & ~is_delete() & F.isnotnull("file_path")
        events = on_time_rows.where(is_payload | is_pointer).select(
            "file_path", "kind", "ts", "size_bytes"
        )
        margin = F.when(is_payload, timedelta(0)).otherwise(self.within)
        return mark_pending(
            events, ts + self.within - margin, ts + self.within + margin
        )

    def settle(self, due_rows, advance):
        ts, is_file = F.col("ts"), F.isnotnull("kind")
        files = due_rows.where(is_file).withColumnRenamed("ts", "written_at")
        pointers = due_rows.where(~is_file)
        matches = lookup(
            pointers, files.select("file_path", "written_at"), "file_path", "inner"
        )
        published = matches.where(
            F.col("written_at").between(ts - self.within, ts + self.within)
        ).select("file_path")
        return FinalizedOutput(
            files.join(published.distinct(), "file_path", "left_anti")
        )


class WriteRates(FinalizingStream):
    """Counts deduplicated store changes per tumbling window and namespace, emitting each window once it is final."""

    def __init__(
        self,
        out: Outputs,
        window: timedelta = timedelta(minutes=5),
        max_delay: timedelta = MAX_DELAY,
    ):
        super().__init__(out, window, max_delay)
        self.window = window

    def admit(self, on_time_rows):
        ts_micros = epoch_micros(F.col("ts"))
        changes = on_time_rows.select(
            "seq",
            from_epoch_micros(
                ts_micros - F.pmod(ts_micros, F.lit(self.window // MICROSECOND))
            ).alias("window_start"),
            namespace(F.col("path")).alias("namespace"),
            is_delete().alias("is_delete"),
            F.coalesce(F.when(~is_delete(), F.octet_length("value")), F.lit(0)).alias(
                "bytes"
            ),
        )
        window_max_ts = F.col("window_start") + (self.window - MICROSECOND)
        return mark_pending(changes, window_max_ts, window_max_ts)

    def settle(self, due_rows, advance):
        windows = due_rows.distinct().groupBy("window_start", "namespace")
        rates = windows.agg(
            F.count_if(~F.col("is_delete")).alias("writes"),
            F.count_if("is_delete").alias("deletes"),
            F.sum("bytes").alias("value_bytes"),
        )
        return FinalizedOutput(rates)

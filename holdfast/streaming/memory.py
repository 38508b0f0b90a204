"""Per-key streaming state, stored in Spark's state store and read by key lookup.

Spark's stateful operators send all rows for a key to one task, so a hot key becomes a bottleneck. Here the state store
is used only for storage. A streaming aggregation looks up each batch's keys, with one probe per key and input task.
The batch function receives that state alongside the rows. It runs as a regular Spark job and can split hot keys.

State updates returned by that function are written to a *journal*, which is a second source of the same query. The next
batch applies them to the state store while looking up its own keys. Entries that have not been applied yet, such as
after a restart, are read directly. A batch's cost therefore depends on its own keys, not on the total state size.

    state = KeyedState(out, "job_id", LongType())
    query = state.writer(calls, count_calls).start()

Sessions from `build_session` keep the state in RocksDB. All triggers give the same results, but `availableNow` does
not pick up journal entries written during its own run, so its later batches read them directly. Prefer
`run_until_caught_up` for a large backlog.
"""

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DataType, StructType

from holdfast.functions.columns import ColumnNames, names
from holdfast.functions.times import MICROSECOND, epoch_micros
from holdfast.operators.ranking import latest_rows
from holdfast.session import NO_SUCCESS_FILE, materialize, scratch_scope
from holdfast.sources.folders import Folder, OwnFolder
from holdfast.sources.tables import Outputs

COMPLETE, ABSORBED = "_COMPLETE", "_ABSORBED"

BatchFunction = Callable[[DataFrame, DataFrame, str], DataFrame]


class JournalEntry(NamedTuple):
    """One attempt by a batch to write its state updates. Later attempts have a higher `version`."""

    version: int
    batch_id: int

    @property
    def name(self) -> str:
        """The name of the entry's folder."""
        return f"{self.version:010d}-{self.batch_id}"


class Journal:
    """A write-ahead log of state updates: one folder per entry, with marker files once it is complete and applied.

    Entries written by this instance are deleted once a finished batch has applied them, keeping the journal small.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._root = Folder(spark, location)
        entries = self._entries()
        self._version = entries[-1].version if entries else 0
        self._own: dict[JournalEntry, OwnFolder] = {}
        self._absorbed_by: dict[JournalEntry, int] = {}
        self.waiting: list[JournalEntry] = []
        for entry in reversed(entries):
            if self._is_marked(entry, ABSORBED):
                break
            if self._is_marked(entry, COMPLETE):
                self.waiting.insert(0, entry)

    def read_waiting(self, schema: StructType) -> DataFrame:
        """Read the complete entries that have not been applied to the state store yet."""
        return self.spark.read.schema(schema).parquet(
            *[f"{self.location}/{entry.name}" for entry in self.waiting]
        )

    def mark_absorbed(self, version: int, batch_id: int) -> None:
        """Mark all complete entries up to `version` as applied, after a batch found that version in the state store."""
        while self.waiting and self.waiting[0].version <= version:
            entry = self.waiting.pop(0)
            self._root.touch(f"{entry.name}/{ABSORBED}")
            if entry in self._own:
                self._absorbed_by[entry] = batch_id

    def append(self, updates: DataFrame, batch_id: int) -> None:
        """Write a batch's state updates. The entry is committed only once it is marked complete."""
        self._version += 1
        entry = JournalEntry(self._version, batch_id)
        folder = self._own[entry] = OwnFolder(
            self.spark, f"{self.location}/{entry.name}"
        )
        versioned = updates.withColumn("_version", F.lit(entry.version).cast("bigint"))
        versioned.write.options(**NO_SUCCESS_FILE).parquet(
            folder.location, mode="append"
        )
        folder.touch(COMPLETE)
        self.waiting.append(entry)
        for obsolete in [
            applied
            for applied, applied_by in self._absorbed_by.items()
            if applied_by < batch_id
        ]:
            del self._absorbed_by[obsolete]
            self._own.pop(obsolete).discard()

    def folders_after(self, version: int) -> list[str]:
        """Return the folders of complete entries newer than `version`, whether or not they have been applied."""
        newer_entries = [entry for entry in self._entries() if entry.version > version]
        return [
            f"{self.location}/{entry.name}"
            for entry in newer_entries
            if self._is_marked(entry, COMPLETE)
        ]

    def unused_folders(self) -> list[str]:
        """Return obsolete folders from earlier runs. They can be deleted once the stream has caught up and stopped."""
        entries = self._entries()
        last_applied = max(
            (entry for entry in entries if self._is_marked(entry, ABSORBED)),
            default=JournalEntry(0, 0),
        )
        return [
            f"{self.location}/{entry.name}" for entry in entries if entry < last_applied
        ]

    def _entries(self) -> list[JournalEntry]:
        return [
            JournalEntry(*map(int, name.split("-", 1)))
            for name in self._root.names()
            if name[0].isdigit()
        ]

    def _is_marked(self, entry: JournalEntry, marker: str) -> bool:
        return self._root.has(f"{entry.name}/{marker}")


class KeyedState:
    """Stores one `value` of type `kind` per stream key, persisted with the stream's checkpoint under `out`.

    Keys never expire unless a TTL is set with `forget_after`. In that case, rows and values must have an `active_at`
    timestamp, and rows must arrive in `active_at` order. A value is retained for at least `forget_after` past its
    timestamp, and is evicted from the state store once the stream has advanced by three times the TTL.
    """

    def __init__(
        self,
        out: Outputs,
        keys: ColumnNames,
        kind: DataType,
        forget_after: timedelta | None = None,
    ):
        if forget_after is not None and forget_after < timedelta(seconds=1):
            raise ValueError(
                f"a key must be remembered for at least a second, not {forget_after}"
            )
        self.out = out
        self.keys = names(keys)
        self.kind = kind
        self.forget_after = forget_after
        self._times = ["active_at"] if forget_after else []

    def writer(
        self, stream: DataFrame, process_batch: BatchFunction
    ) -> DataStreamWriter:
        """Return a writer that calls `process_batch(rows, prior_state, label)` for each batch.

        The caller sets the trigger and starts the writer. `prior_state` holds the key columns and `value` for each
        key in the batch that has state. The function returns the key columns and `value` to upsert, one row per key.
        An interrupted batch is retried with the same `label` and must return the same updates.
        """
        probes = stream.select(*self.keys, *self._times)
        schema = (
            StructType(probes.schema.fields[:])
            .add("value", self.kind)
            .add("_version", "long")
            .toNullable()
        )
        journal = Journal(self.out.spark, self.out.path("memory"))
        journal_stream = stream.sparkSession.readStream.schema(schema).parquet(
            f"{journal.location}/*"
        )
        stored_state = self._look_up(
            journal_stream.unionByName(probes, allowMissingColumns=True)
        )
        combined = stored_state.unionByName(
            stream.select(F.struct("*").alias("_row")), allowMissingColumns=True
        )

        @scratch_scope()
        def run_batch(batch: DataFrame, batch_id: int) -> None:
            # Evaluating the batch commits the state store, so do it exactly once, even if the rest is skipped.
            metrics = Observation()
            observed = batch.observe(
                metrics,
                F.count("_row").alias("rows"),
                F.max("_version").alias("version"),
            )
            # This session is private to the query. Concurrent writers let Spark partition the output without a sort.
            batch.sparkSession.conf.set("spark.sql.maxConcurrentOutputFileWriters", "3")
            row_type = F.when(F.isnull("_row"), "found").otherwise("row")
            batch = materialize(
                observed.withColumn("kind_of_entry", row_type),
                self.out.spark,
                split_by="kind_of_entry",
            )
            journal.mark_absorbed(metrics.get["version"] or 0, batch_id)
            is_processed = any(entry.batch_id == batch_id for entry in journal.waiting)
            if not is_processed and (metrics.get["rows"] or batch_id == 0):
                rows = batch.where("kind_of_entry = 'row'").select("_row.*")
                prior_state = materialize(
                    self._known(
                        rows, batch.where("kind_of_entry = 'found'"), journal, schema
                    )
                )
                updates = process_batch(rows, prior_state, f"batch-{batch_id}")
                journal.append(
                    updates.select(*self.keys, *self._times, "value"), batch_id
                )

        writer = combined.writeStream.outputMode("update").foreachBatch(run_batch)
        return writer.option("checkpointLocation", self.out.path("progress"))

    def _look_up(self, requests: DataFrame) -> DataFrame:
        """Return the latest value for each probed or updated key. This aggregation owns the state store."""
        group_cols = list(self.keys)
        if self.forget_after:
            # Timestamps at most one TTL apart share a sliding window, and Spark evicts windows behind the watermark.
            ttl, window_size = (
                f"{factor * self.forget_after // MICROSECOND} microseconds"
                for factor in (1, 2)
            )
            event_time = F.timestamp_micros(epoch_micros(F.col("active_at")))
            requests = requests.withColumn("_time", event_time).withWatermark(
                "_time", ttl
            )
            group_cols.append(F.window("_time", window_size, ttl))
        latest_values = [
            F.max_by(name, "_version").alias(name) for name in ("value", *self._times)
        ]
        return (
            requests.groupBy(*group_cols)
            .agg(*latest_values, F.max("_version").alias("_version"))
            .drop("window")
        )

    def _known(
        self,
        rows: DataFrame,
        stored_state: DataFrame,
        journal: Journal,
        schema: StructType,
    ) -> DataFrame:
        """Return the latest value for each key in `rows`, from the state store or an unapplied journal entry."""
        values = stored_state.where("_version IS NOT NULL").select(*schema.names)
        if journal.waiting:
            values = values.unionByName(journal.read_waiting(schema))
        values = values.join(rows.select(*self.keys).distinct(), self.keys, "left_semi")
        if journal.waiting or self.forget_after:
            values = latest_rows(values, self.keys, "_version")
        return values.drop("_version")


def run_until_caught_up(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query, process all available input and its own journal entries, and return the stopped query."""
    query = writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query

"""Backfill a stream from stored tables, with a batch size that is independent of the table size."""

import math
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from holdfast.operators.timeline import MIN_TASKS
from holdfast.session import NO_SUCCESS_FILE, STATE_STORE, clone_session
from holdfast.sources.batches import to_numeric_position
from holdfast.sources.folders import Folder, ScratchFolder
from holdfast.sources.inputs import read_table, table_location
from holdfast.sources.tables import Outputs
from holdfast.streaming.memory import run_until_caught_up

DELIVERIES = 3
BATCH_BYTES = 4 << 30
FILES_PER_BATCH = 64
MIN_FILE_BYTES = 16 << 10
# Smaller inputs do not justify the overhead of a separate task.
MIN_TASK_BYTES = 256 << 10


class Feed(NamedTuple):
    """An input table to stream, ordered by the `order` column and excluding the `unread` columns."""

    table: str
    order: str
    unread: Sequence[str] = ()
    where: str = "true"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the rows to stream, applying the `where` filter and dropping the `unread` columns."""
        return (
            read_table(spark, data_dir, self.table).where(self.where).drop(*self.unread)
        )


class Inbox:
    """A file source directory whose Parquet files hold consecutive ranges of `_position`.

    Spark's file source reads files in order of modification time. Files are therefore moved in fully written and in
    order, with modification times one second apart. At any batch boundary, all earlier rows have been read.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, location)
        self.files = [name for name in self.folder.names() if name[0].isdigit()]

    def read(self) -> DataFrame:
        """Read all rows delivered so far."""
        return self.spark.read.schema(self.schema).parquet(self.folder.location)

    def stream(self, spark: SparkSession, batch_bytes: int) -> DataFrame:
        """Stream the rows in the given session, in batches of at most `batch_bytes` or a single larger file."""
        reader = spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(self.folder.location)

    def lacking(self, df: DataFrame) -> tuple[DataFrame, float]:
        """Return the rows of `df` that have not been delivered yet, and their fraction of the total.

        Row counts detect late rows at or below the high-water mark. Full rows are compared only if there are any.
        """
        position = F.col("_position")
        high_water_mark, delivered_count = (
            self.read().agg(F.max(position), F.count("*")).first()
            if self.files
            else (None, 0)
        )
        if high_water_mark is None:
            return df, 1.0
        old_count, new_count = df.agg(
            F.count_if(position <= high_water_mark),
            F.count_if(position > high_water_mark),
        ).first()
        pending_df = df.where(position > high_water_mark)
        if old_count > delivered_count:
            pending_df = pending_df.unionByName(
                df.where(position <= high_water_mark).exceptAll(self.read())
            )
        return pending_df, (new_count + max(old_count - delivered_count, 0)) / max(
            old_count + new_count, 1
        )

    def deliver(self, df: DataFrame, num_files: int, deliveries: int) -> Iterator[None]:
        """Stage `df` as about `num_files` files and move them in as `deliveries` groups, yielding after each."""
        staging = ScratchFolder(self.spark, f"{self.folder.location}_staging")
        try:
            writer = df.repartitionByRange(
                max(num_files, deliveries), "_position"
            ).write
            writer.options(maxRecordsPerFile=0, **NO_SUCCESS_FILE).parquet(
                staging.location, mode="append"
            )
            part_files = [name for name in staging.names() if name.startswith("part-")]
            part_files.sort(key=lambda name: int(name.split("-")[1]))
            base_mtime = max(
                int(time.time()),
                self.folder.modified(self.files[-1]) if self.files else 0,
            )
            for file_number, part_file in enumerate(part_files, start=1):
                name = f"{len(self.files):010d}.parquet"
                self.folder.adopt(staging, part_file, name, base_mtime + file_number)
                self.files.append(name)
                if file_number * deliveries // len(part_files) > (
                    file_number - 1
                ) * deliveries // len(part_files):
                    yield
        finally:
            staging.discard()


def replay(
    data_dir: str,
    out: Outputs,
    feeds: Sequence[Feed],
    build_writer: Callable[..., DataStreamWriter],
    deliveries: int = DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
    settings: dict[str, str] | None = None,
) -> None:
    """Copy input tables into the `inbox` directory in order, and consume them with a streaming query.

    The feeds share the inbox, so they advance together and rows with the same position arrive in the same batch.
    `build_writer` receives one stream per feed, with the table's declared schema. Its query restarts from its
    checkpoint for each of the `deliveries` and stops once caught up, like a scheduled run. It reads at most
    `batch_bytes` per batch, regardless of the delivery size. `settings` apply only to that query.

    A later replay is incremental: it delivers only the rows missing from the inbox, including late rows.
    """
    if deliveries < 1 or batch_bytes < 1:
        raise ValueError(
            f"deliveries and batch_bytes must be at least one, not {deliveries} and {batch_bytes}"
        )
    tables = [feed.read(out.spark, data_dir) for feed in feeds]
    tagged_tables = [
        table.withColumns(
            {
                "_feed": F.lit(feed.table),
                "_position": to_numeric_position(table, feed.order),
            }
        )
        for feed, table in zip(feeds, tables)
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_tables,
    )
    inbox = Inbox(out.spark, out.path("inbox"), combined_df.schema)
    streaming_session = clone_session(out.spark, STATE_STORE | (settings or {}))

    def consume_inbox() -> None:
        stream = inbox.stream(streaming_session, batch_bytes)
        feed_streams = [
            stream.where(F.col("_feed") == feed.table)[table.columns]
            for feed, table in zip(feeds, tables)
        ]
        run_until_caught_up(build_writer(*feed_streams))

    pending_df, pending_fraction = inbox.lacking(combined_df)
    if not pending_fraction:
        consume_inbox()
        return
    pending_bytes = pending_fraction * sum(
        Folder(out.spark, table_location(data_dir, feed.table)).size() for feed in feeds
    )
    num_files = _compute_file_count(out.spark, pending_bytes, deliveries, batch_bytes)
    with closing(inbox.deliver(pending_df, num_files, deliveries)) as delivery_iter:
        for _ in delivery_iter:
            consume_inbox()


def _compute_file_count(
    spark: SparkSession, total_bytes: float, deliveries: int, batch_bytes: int
) -> int:
    """Return a file count that splits `total_bytes` into evenly sized batches, each with a file for every core.

    A file with a single row group is written and read by one task, as is every copy that a batch makes of it.
    """
    num_batches = max(deliveries, math.ceil(total_bytes / batch_bytes))
    tasks_per_batch = min(
        max(spark.sparkContext.defaultParallelism, MIN_TASKS),
        int(total_bytes / num_batches / MIN_TASK_BYTES),
    )
    return max(
        num_batches * tasks_per_batch,
        math.ceil(total_bytes / max(batch_bytes / FILES_PER_BATCH, MIN_FILE_BYTES)),
    )

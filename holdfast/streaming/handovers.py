"""Streams bootstrapped from a batch job or another stream, and export of streaming state.

The predecessor processes the first half of the log's `seq` range, and the stream processes the rest. The cutover point
is persisted in the `handover` table, so rerunning after the log has grown only resumes the stream; rows that arrive
late, at or before the cutover point, are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.retention import validate_retention_limit
from holdfast.operators.sequences import replay_counters
from holdfast.plans.views import counter_log
from holdfast.session import scratch_scope
from holdfast.sources.tables import Outputs
from holdfast.streaming import ordered
from holdfast.streaming.monitors import CALLS_BY_SEQ, CHECKPOINTS_BY_SEQ
from holdfast.streaming.replay import BATCH_BYTES, Feed, replay
from holdfast.streaming.savepoints import (
    has_state,
    read_state_rows,
    create_savepoint,
    bootstrap_state,
    bootstrap_state_from_rows,
)

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def stream_sequence_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 1,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Backfill ids for historical counter calls in one batch job, then continue the gapless sequence in a stream.

    The backfill writes to `history` and the stream writes to `ids`. Returns the ids from both.
    """
    out = Outputs(spark, output_dir)
    historical_feed, live_feed = _split_feed(data_dir, out, CALLS_BY_SEQ)
    history = out.table("history")
    if not has_state(out):
        with scratch_scope():
            calls = counter_log(historical_feed.read(spark, data_dir))
            history.replace(
                replay_counters(calls, "job_id", "seq", "op", "set_to"), "backfill"
            )
            counters = ordered.compact_counter_calls(
                history.read(), "job_id", "seq", "op", "set_to"
            )
            bootstrap_state_from_rows(out, counters.select(*calls.columns), "job_id")

    def build_writer(calls):
        return ordered.stream_sequence(
            counter_log(calls), "job_id", "seq", "op", "set_to", out
        )

    replay(data_dir, out, [live_feed], build_writer, deliveries, batch_bytes)
    assigned_ids = (
        history.read()
        .where("id IS NOT NULL")
        .unionByName(out.table("ids").read(), allowMissingColumns=True)
    )
    return assigned_ids.select("seq", "job_id", "id")


def stream_retention_rescale(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 1,
    limit: int = 3,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Rescale a running checkpoint store to more state partitions, and report each job's retained checkpoints.

    The first stream runs in the `before` folder with half of the session's shuffle partitions. The second starts
    from its savepoint with the full partition count. Returns, per job, the ids retained in the state store (oldest
    first), the latest id, and the number of checkpoints evicted across both streams.
    """
    validate_retention_limit(limit)
    out = Outputs(spark, output_dir)
    previous_out = Outputs(spark, out.path("before"))
    historical_feed, live_feed = _split_feed(data_dir, out, CHECKPOINTS_BY_SEQ)

    def run_retention_stream(
        feed: Feed, stream_out: Outputs, num_partitions: int
    ) -> None:
        def build_writer(checkpoints):
            additions = checkpoints.select("job_id", "seq", "checkpoint_id", "ts")
            return ordered.stream_retention(
                additions, "job_id", "seq", limit, stream_out
            )

        replay(
            data_dir,
            stream_out,
            [feed],
            build_writer,
            deliveries,
            batch_bytes,
            {_SHUFFLE_PARTITIONS_SETTING: str(num_partitions)},
        )

    num_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    if not has_state(out):
        run_retention_stream(historical_feed, previous_out, max(num_partitions // 2, 1))
        with scratch_scope():
            bootstrap_state(out, create_savepoint(previous_out))
    run_retention_stream(live_feed, out, num_partitions)

    evictions = (
        previous_out.table("evictions")
        .read()
        .unionByName(out.table("evictions").read())
    )
    retained = (
        read_state_rows(out)
        .groupBy("job_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("seq", "checkpoint_id")))[
                "checkpoint_id"
            ].alias("retained_ids"),
            F.max_by("checkpoint_id", "seq").alias("latest_id"),
        )
    )
    summary = retained.join(
        evictions.groupBy("job_id").agg(F.count("*").alias("evicted")), "job_id", "left"
    )
    return summary.fillna(0, "evicted")


def export_stream_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a keyed stream's state, one row per key. `data_dir` is the output folder of that stream."""
    return create_savepoint(Outputs(spark, data_dir))


def _split_feed(data_dir: str, out: Outputs, feed: Feed) -> tuple[Feed, Feed]:
    """Split `feed` at the cutover into historical and live feeds. If the log was initially empty, all rows are live."""
    order_col = F.col(feed.order)
    handover = out.table("handover")
    midpoint = F.shiftright(F.min(order_col), 1) + F.shiftright(F.max(order_col), 1)
    handover.replace(
        feed.read(out.spark, data_dir).select(midpoint.alias(feed.order)), "first"
    )
    [cutover] = handover.read().first()
    is_historical = "false" if cutover is None else f"{feed.order} <= {cutover}"
    return feed._replace(where=is_historical), feed._replace(
        where=f"NOT ({is_historical})"
    )

"""Job graph store that persists each submitted job's plan and emits a notification for every change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.ranking import latest_rows
from holdfast.session import materialize, scratch_scope
from holdfast.sources.batches import split_into_batches
from holdfast.sources.inputs import read_table
from holdfast.sources.payloads import PayloadStore
from holdfast.sources.tables import Outputs


def job_graph_store_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Apply all calls to the store in batches, and report each job's notification counts and stored graph.

    Writes the `store`, one `ADDED` or `REMOVED` row per call to `notices`, and PUTs without a graph to `refused`.
    """
    out = Outputs(spark, output_dir)
    calls = read_table(spark, data_dir, "graph_calls")
    out.publish(
        "refused", calls.where("op = 'PUT' AND graph IS NULL").drop("graph").distinct()
    )
    for batch in split_into_batches([calls.select("seq")], runs):
        apply_graph_calls(out, batch.rows(calls, "seq"))

    event_counts = [
        F.count_if(F.col("event") == event.upper()).alias(event)
        for event in ("added", "removed")
    ]
    stored = PayloadStore(spark, out.path("store")).read()
    graphs = stored.select(
        "job_id",
        F.col("seq").alias("put_seq"),
        F.length("graph").cast("bigint").alias("graph_bytes"),
        F.sha2("graph", 256).alias("graph_sha256"),
    )
    jobs = (
        out.table("notices")
        .read()
        .groupBy("job_id")
        .agg(*event_counts)
        .join(graphs, "job_id", "left")
    )
    return jobs.select(
        "job_id",
        "added",
        "removed",
        F.isnotnull("put_seq").alias("is_stored"),
        *graphs.columns[1:]
    )


@scratch_scope()
def apply_graph_calls(out: Outputs, calls: DataFrame) -> None:
    """Apply PUT and REMOVE calls to the store in `out`, then append any notifications not yet published.

    Each PUT has its own payload, so removing a job never affects another with an identical graph. Notifications
    are written last, so listeners only see committed changes and an interrupted run is safe to retry.
    """
    store = PayloadStore(out.spark, out.path("store"))
    notifications = out.table("notices")
    event = F.when(F.expr("op = 'PUT' AND graph IS NOT NULL"), "ADDED").when(
        F.col("op") == "REMOVE", "REMOVED"
    )
    incoming = calls.select("seq", "job_id", event.alias("event")).where(
        "event IS NOT NULL"
    )
    # Only notifications at or after the batch's minimum `seq` can supersede an incoming call.
    published = notifications.read(like=incoming).where(
        F.col("seq") >= calls.select(F.min("seq")).scalar()
    )
    stored = store.manifest.read(like=incoming).select("seq", "job_id", F.lit("ADDED"))

    payload_id = F.concat_ws("/", "job_id", "seq").alias("payload_id")
    active = latest_rows(
        incoming.union(published).union(stored), "job_id", "seq"
    ).where("event = 'ADDED'")
    store.publish(
        materialize(active.select("job_id", "seq", payload_id)),
        calls.select(payload_id, "graph"),
    )
    notifications.append_new(incoming.distinct(), "seq")

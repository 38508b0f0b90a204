"""Checkpoint ID counters, persisted between runs so that another instance can resume the sequence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup
from holdfast.operators.sequences import replay_counters
from holdfast.operators.timeline import Timeline
from holdfast.plans.views import counter_log
from holdfast.session import materialize, scratch_scope
from holdfast.sources.batches import split_into_batches
from holdfast.sources.inputs import read_table
from holdfast.sources.tables import KeyedTable, Outputs

COUNTER_SCHEMA = "job_id string, seq bigint, next_id bigint, present boolean, issued bigint, last_id bigint"


def checkpoint_counter_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Replay each job's counter calls in consecutive batches, and return the final counter state.

    Each batch updates `counters` and appends the issued IDs to `ids`.
    """
    out = Outputs(spark, output_dir)
    calls = read_table(spark, data_dir, "counter_calls")
    for batch in split_into_batches([calls.select("seq")], runs):
        advance_counters(out, batch.rows(calls, "seq"))
    return counter_table(out).read().drop("seq")


def counter_table(out: Outputs) -> KeyedTable:
    """Return the counter state table, where `seq` identifies the last call processed for each job."""
    return out.keyed_table("counters", "job_id", "seq")


@scratch_scope()
def advance_counters(out: Outputs, calls: DataFrame) -> None:
    """Apply unprocessed calls to the stored counters.

    IDs are published before the counters. If a run fails between the two writes, a retry derives the same IDs
    from the same counter state and does not append duplicates.
    """
    counters = counter_table(out)
    stored = counters.read_keys(calls, like=COUNTER_SCHEMA)
    log = lookup(
        counter_log(calls),
        stored.select("job_id", F.col("seq").alias("seen")),
        "job_id",
    )
    pending = log.where("seen IS NULL OR seq > seen").drop("seen")
    replayed = replay_counters(
        pending,
        "job_id",
        "seq",
        "op",
        "set_to",
        stored,
        Timeline.of(calls, "job_id", "seq"),
    )
    replayed = materialize(
        replayed.where("seq IS NOT NULL").select("job_id", "seq", "op", "id", "next_id")
    )
    out.table("ids").append_new(
        replayed.where("id IS NOT NULL").select("seq", "job_id", "id"), "seq"
    )
    counters.merge(_compute_updated_counters(stored, replayed))


def _compute_updated_counters(stored: DataFrame, replayed: DataFrame) -> DataFrame:
    op = F.col("op")
    updates = replayed.select(
        "job_id",
        "seq",
        "next_id",
        F.when(op != "NONE", op != "RESET").alias("present"),
        F.isnotnull("id").cast("bigint").alias("issued"),
        F.col("id").alias("last_id"),
    )
    last_non_null = {
        name: F.max_by(name, F.when(F.isnotnull(name), F.col("seq")))
        for name in ("present", "last_id")
    }
    return (
        stored.unionByName(updates)
        .groupBy("job_id")
        .agg(
            F.max("seq").alias("seq"),
            F.max_by("next_id", "seq").alias("next_id"),
            F.coalesce(last_non_null["present"], F.lit(False)).alias("present"),
            F.sum("issued").alias("issued"),
            last_non_null["last_id"].alias("last_id"),
        )
    )

"""Queries on the calls to the jobs' checkpoint id counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import sequences
from holdfast.operators.joins import lookup, points_within
from holdfast.operators.measures import RunningCount
from holdfast.operators.timeline import Timeline
from holdfast.plans.views import counter_log
from holdfast.session import materialize
from holdfast.sources.inputs import read_table


def assign_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each id request a gapless sequence number within its job, applying set and reset operations."""
    log = counter_log(read_table(spark, data_dir, "counter_calls"))
    return sequences.assign_sequence(log, "job_id", "seq", "op", "set_to").select(
        "seq", "job_id", "id"
    )


def next_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next id that each job's counter would issue, or 0 if the counter does not exist."""
    log = counter_log(read_table(spark, data_dir, "counter_calls"))
    return sequences.next_sequence(log, "job_id", "seq", "op", "set_to")


def reissued_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids issued more than once between resets (one `life`) because the counter was set to a lower value."""
    log = counter_log(read_table(spark, data_dir, "counter_calls"))
    return (
        sequences.replay_counters(log, "job_id", "seq", "op", "set_to")
        .where("id IS NOT NULL")
        .groupBy("job_id", "life", "id")
        .agg(
            F.count("*").alias("times"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where("times > 1")
    )


def split_brain_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find token pairs that requested ids from one counter in overlapping intervals, with call counts per overlap."""
    calls = read_table(spark, data_dir, "counter_calls").where(
        "op = 'NEXT' AND token IS NOT NULL"
    )
    ranges = materialize(
        calls.groupBy("job_id", "token").agg(
            F.min("seq").alias("start"), F.max("seq").alias("end")
        )
    )
    # Two ranges overlap if and only if the later one starts within the earlier one.
    earlier = ranges.toDF("job_id", "first_token", "first_start", "first_end")
    later = ranges.toDF("job_id", "second_token", "from_seq", "second_end")
    overlap = F.struct(
        "first_token",
        "second_token",
        "from_seq",
        F.least("first_end", "second_end").alias("to_seq"),
    )
    pairs = points_within(
        earlier, later, "job_id", "first_start", "first_end", "from_seq"
    )
    pairs = materialize(
        pairs.where("first_token != second_token").select(
            "job_id", overlap.alias("overlap")
        )
    )

    # A token's call count in the overlap is its running count just after the end minus that just before the start.
    probes = pairs.withColumn(
        "token", F.explode(F.array("overlap.first_token", "overlap.second_token"))
    ).select(
        "*",
        F.expr("stack(2, overlap.from_seq, -1, overlap.to_seq, 1)").alias(
            "seq", "side"
        ),
    )
    side = F.col("side")
    caller_keys = ["job_id", "token"]
    events = probes.unionByName(
        calls.select(*caller_keys, "seq", F.lit(0).alias("side")),
        allowMissingColumns=True,
    )
    timeline = Timeline.of(events, caller_keys, ["seq", "side", "overlap"])
    events = lookup(
        events, probes.select(*caller_keys).distinct(), caller_keys, "left_semi"
    )
    probe_counts = timeline.scan(
        events, distinct=True, calls=RunningCount(side == 0)
    ).where(side != 0)
    call_counts = [
        F.sum(
            F.when(
                F.col("token") == F.col(f"overlap.{nth}_token"), side * F.col("calls")
            )
        ).alias(f"{nth}_calls")
        for nth in ("first", "second")
    ]
    overlaps = probe_counts.groupBy("job_id", "overlap").agg(*call_counts)
    return overlaps.select("job_id", "overlap.*", "first_calls", "second_calls")

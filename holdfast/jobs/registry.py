"""The job registry, which stores each job's status with the session that wrote it.

An instance resumes from the `registry` table, whose latest label records the last processed call position. Each
reply is written to `replies` before that position advances, so an interrupted run is safe to retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.states import REGISTRY_WRITES
from holdfast.operators.claims import replay_claims
from holdfast.operators.joins import lookup
from holdfast.operators.measures import LastKnown
from holdfast.operators.ranking import latest_rows
from holdfast.operators.timeline import Timeline
from holdfast.plans.views import BEFORE_ANY_SEQ, holder_sessions
from holdfast.session import materialize, scratch_scope
from holdfast.sources.batches import split_into_batches, get_last_position
from holdfast.sources.inputs import read_table
from holdfast.sources.tables import KeyedTable, Outputs

REGISTRY_SCHEMA = "job_id string, status string, owner string"


def job_registry_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 1
) -> DataFrame:
    """Apply status writes unless another live session holds the job's key, then return every known job's status.

    Writes the jobs with a stored status to `registry`, and the blocked calls with the `owner` that blocked them
    to `refused`. A job without a stored status is `PENDING`.
    """
    out = Outputs(spark, output_dir)
    calls = read_table(spark, data_dir, "status_calls")
    process_calls(out, calls, read_table(spark, data_dir, "heartbeats"), runs)
    refused = out.publish(
        "refused",
        reply_table(out)
        .read()
        .where("reply = 'REFUSED'")
        .select(*calls.columns, "owner"),
    )
    jobs = (
        read_table(spark, data_dir, "job_catalog")
        .select("job_id")
        .union(calls.select("job_id"))
        .distinct()
    )
    refusal_counts = refused.groupBy("job_id").agg(F.count("*").alias("refused"))
    statuses = jobs.join(out.table("registry").read(), "job_id", "left").join(
        refusal_counts, "job_id", "left"
    )
    return statuses.fillna({"status": "PENDING", "refused": 0})


def job_registry_handover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Process all calls, including reads, across consecutive registry instances, and return each call's reply.

    The `reply` is `STORED`, `REFUSED`, `CLEARED`, `READ` or `IGNORED`, with the job's resulting status and owner.
    """
    out = Outputs(spark, output_dir)
    process_calls(
        out,
        read_table(spark, data_dir, "status_calls"),
        read_table(spark, data_dir, "heartbeats"),
        runs,
    )
    return reply_table(out).read().select("seq", "job_id", "reply", "status", "owner")


def reply_table(out: Outputs) -> KeyedTable:
    """Return the replies table, which keeps one reply per call even if the call is reprocessed after a restart."""
    return out.keyed_table("replies", "seq", "attempt")


def process_calls(
    out: Outputs, calls: DataFrame, heartbeats: DataFrame, runs: int
) -> None:
    """Process any late calls, then the calls after the stored position in `runs` consecutive batches."""
    last_position = get_last_position(out.table("registry").labels())
    if last_position is not None:
        _process_late_calls(out, calls.where(F.col("seq") <= last_position), heartbeats)
    for batch in split_into_batches([calls.select("seq")], runs, last_position):
        with scratch_scope():
            stored = out.table("registry").read(like=REGISTRY_SCHEMA)
            replies = materialize(
                compute_replies(stored, batch.rows(calls, "seq"), heartbeats)
            )
            _upsert_replies(out, replies)
            out.table("registry").replace(
                _compute_updated_registry(stored, replies), batch.label
            )


def compute_replies(
    stored: DataFrame, calls: DataFrame, heartbeats: DataFrame
) -> DataFrame:
    """Return each distinct call with its `reply` and the resulting `status` and `owner`, starting from `stored`."""
    job_states = (
        calls.groupBy("job_id").agg(F.min("ts").alias("ts")).join(stored, "job_id")
    )
    seeds = job_states.withColumnsRenamed(
        {"status": "op", "owner": "holder"}
    ).withColumn("seq", F.lit(BEFORE_ANY_SEQ))
    op, holder = F.col("op"), F.col("holder")
    is_write = op.isin(*REGISTRY_WRITES)
    is_clear = op == "CLEAR"
    # A clear always succeeds and releases the key. A write without a session always succeeds and does not claim it.
    is_claim = is_clear | (is_write & holder.isNotNull())
    log = calls.unionByName(seeds)

    def get_sessions(holders: DataFrame) -> DataFrame:
        holder_heartbeats = lookup(
            heartbeats.select("holder", "ts", "op", "ok"),
            holders,
            "holder",
            "left_semi",
        )
        return holder_sessions(materialize(holder_heartbeats))

    claims = materialize(
        log.where(is_claim).withColumn("holder", F.when(~is_clear, holder))
    )
    resolved_claims = replay_claims(claims, get_sessions, "job_id", "seq")
    is_refused = F.coalesce(holder != F.col("owner"), F.lit(False))
    reply = (
        F.when(is_clear, "CLEARED")
        .when(is_refused, "REFUSED")
        .when(is_write, "STORED")
        .when(op == "GET", "READ")
    )
    processed = Timeline.of(calls, "job_id", "seq").scan(
        resolved_claims.unionByName(log.where(~is_claim), allowMissingColumns=True),
        distinct=True,
        written=LastKnown(F.when(is_write & ~is_refused, op)),
        claimed=LastKnown(F.when(is_claim, F.struct("owner"))),
    )
    status = F.when(F.col("written") != "CLEAR", F.col("written")).otherwise("PENDING")
    reply_cols = [
        reply.otherwise("IGNORED").alias("reply"),
        status.alias("status"),
        "claimed.owner",
    ]
    return processed.where(F.col("seq") > BEFORE_ANY_SEQ).select(
        *calls.columns, *reply_cols
    )


@scratch_scope()
def _process_late_calls(out: Outputs, passed: DataFrame, heartbeats: DataFrame) -> None:
    """Reprocess, from their first call, only the jobs with a late call at or before the stored position.

    Replies are written last here, because late calls are detected by their missing replies.
    """
    late_calls = passed.join(
        out.table("replies").read().select("seq"), "seq", "left_anti"
    )
    jobs = materialize(late_calls.select("job_id").distinct())
    if not jobs.isEmpty():
        stored = out.table("registry").read()
        replies = materialize(
            compute_replies(
                stored.limit(0), lookup(passed, jobs, "job_id", "left_semi"), heartbeats
            )
        )
        out.table("registry").replace(_compute_updated_registry(stored, replies))
        _upsert_replies(out, replies)


def _upsert_replies(out: Outputs, replies: DataFrame) -> None:
    table = reply_table(out)
    table.merge(replies.withColumn("attempt", F.lit(len(table.labels()))))


def _compute_updated_registry(stored: DataFrame, replies: DataFrame) -> DataFrame:
    latest = latest_rows(replies, "job_id", "seq").select(*stored.columns)
    return stored.join(latest, "job_id", "left_anti").unionByName(
        latest.where("status != 'PENDING'")
    )

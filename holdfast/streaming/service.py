"""A long-running stream that maintains the ID counters and checkpoint stores of all jobs across job restarts.

A `life` is one run of a job. It ends with a `SHUTDOWN`, which removes the job's checkpoints and, if terminal, resets
its counter to zero. Any later row starts the next run. A batch reads and writes only the data of its own jobs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from holdfast.jobs.checkpoint_store import (
    PAYLOAD_COLUMNS,
    checkpoint_payload_id,
    apply_retention_limits,
)
from holdfast.operators.joins import lookup
from holdfast.operators.layout import DEFAULT_RETENTION
from holdfast.operators.measures import RunningSum
from holdfast.operators.merge import lookup_with_default
from holdfast.operators.ranking import latest_rows
from holdfast.operators.sequences import replay_counters
from holdfast.operators.timeline import Timeline
from holdfast.plans.views import counter_action
from holdfast.session import materialize
from holdfast.sources.payloads import POINTER_COLUMNS, PayloadTable
from holdfast.sources.tables import Outputs
from holdfast.streaming.memory import KeyedState

# On equal `seq`, the checkpoint sorts before the call.
_POSITION_COLUMNS = ["seq", "is_call"]
_LIFE_KEY_COLUMNS = ["job_id", "life"]
_RETAINED_COLUMNS = ["checkpoint_id", "seq", "state_bytes", *POINTER_COLUMNS]
_JOB_STATE_SCHEMA = (
    "position struct<seq: bigint, is_call: boolean>, life bigint, next_id bigint, pointers array<struct<"
    "checkpoint_id: bigint, seq: bigint, state_bytes: bigint, payload_id: string, data_file: string, checksum: bigint>>"
)


class CheckpointService:
    """Maintains three tables under `out`: `payloads`, `lives` (job runs, with pointers for active ones) and `refused`.

    `limits` sets each job's `retention`; unlisted jobs retain one checkpoint, and jobs with a limit below 1 are
    rejected. A batch stores new payloads, upserts the runs that it changed, and only then evicts unreferenced
    payloads. Each of these writes is idempotent, so an interrupted batch can be retried safely.
    """

    def __init__(self, out: Outputs, limits: DataFrame):
        self.out = out
        self.limits = limits
        self.payloads = PayloadTable(out.spark, out.path("payloads"))
        self.lives = out.keyed_table(
            "lives", _LIFE_KEY_COLUMNS, "position", lookup_keys="job_id"
        )
        self.refused = out.table("refused")

    def writer(
        self, calls: DataFrame, completed_checkpoints: DataFrame
    ) -> DataStreamWriter:
        """Return a writer that feeds both streams into the service. They must advance together in `seq`."""
        is_shutdown = (F.col("op") == "SHUTDOWN").alias("ends_life")
        calls = calls.select(
            "job_id",
            "seq",
            F.lit(True).alias("is_call"),
            counter_action(),
            "set_to",
            is_shutdown,
        )
        checkpoints = completed_checkpoints.select(
            "job_id",
            "seq",
            F.lit(False).alias("is_call"),
            "checkpoint_id",
            *PAYLOAD_COLUMNS
        )
        state = KeyedState(self.out, "job_id", StructType.fromDDL(_JOB_STATE_SCHEMA))
        return state.writer(
            calls.unionByName(checkpoints, allowMissingColumns=True), self._process
        )

    def checkpoints_of(self, jobs: DataFrame) -> DataFrame:
        """Return the retained checkpoints of `jobs`, each with either its verified payload or a `problem`."""
        pointers = self.lives.read_keys(jobs).select("job_id", F.inline("pointers"))
        return self.payloads.resolve(pointers.drop("state_bytes"))

    def retire_payloads(self) -> list[str]:
        """Retire and list the payload folders that no job references. This scans the pointers of all jobs."""
        self.payloads.retire_dead(self.lives.read().select(F.inline("pointers")))
        return self.payloads.unused_folders()

    def _process(
        self, batch: DataFrame, state_df: DataFrame, batch_label: str
    ) -> DataFrame:
        job_states = state_df.select("job_id", "value.*")
        position = F.struct(*_POSITION_COLUMNS)
        df = lookup(
            batch.drop("operator_states"),
            job_states.select("job_id", "position", "life"),
            "job_id",
        )
        df = df.where(F.isnull("position") | (position > F.col("position"))).drop(
            "position"
        )
        new_rows = materialize(
            lookup_with_default(
                df, self.limits, "job_id", "retention", DEFAULT_RETENTION
            )
        )
        rejected_positions = materialize(
            new_rows.where("retention < 1").select(*_POSITION_COLUMNS)
        )
        self.refused.append_compacting(
            batch.join(rejected_positions, _POSITION_COLUMNS, "left_semi").distinct(),
            batch_label,
        )

        events = materialize(
            _replay_events(new_rows.where("retention >= 1"), job_states)
        )
        summaries = materialize(_summarize_events(events))
        job_runs = summaries.drop("retention")
        limits = summaries.select("job_id", "retention").distinct()
        previously_retained = job_states.join(limits, "job_id").select(
            *_LIFE_KEY_COLUMNS, F.inline("pointers")
        )
        candidates = events.where("NOT is_call").withColumn(
            "payload_id", checkpoint_payload_id()
        )
        candidates = previously_retained.unionByName(
            candidates, allowMissingColumns=True
        ).select(*_LIFE_KEY_COLUMNS, *_RETAINED_COLUMNS)
        retained = apply_retention_limits(candidates, _LIFE_KEY_COLUMNS, limits)
        retained = materialize(
            retained.join(
                job_runs.select(*_LIFE_KEY_COLUMNS, F.isnull("end_seq").alias("stays")),
                _LIFE_KEY_COLUMNS,
            )
        )

        job_runs = materialize(
            _with_retained_checkpoints(
                job_runs, self._with_payloads_stored(retained, batch, batch_label)
            )
        )
        self.lives.merge(job_runs, batch_label)
        self.payloads.evict(
            previously_retained.join(
                retained.where("stays"), "payload_id", "left_anti"
            ),
            batch_label,
        )
        return _build_job_states(new_rows, job_states, job_runs)

    def _with_payloads_stored(
        self, retained: DataFrame, batch: DataFrame, batch_label: str
    ) -> DataFrame:
        """Store new payloads and fill in their pointers. Skip checkpoints added and evicted within the same batch."""
        is_new = F.col("stays") & F.isnull("data_file")
        batch_payloads = batch.where("NOT is_call").select(
            checkpoint_payload_id(), *PAYLOAD_COLUMNS
        )
        new_payloads = batch_payloads.join(
            retained.where(is_new), "payload_id", "left_semi"
        ).dropDuplicates(["payload_id"])
        stored = (
            retained.where(is_new)
            .drop("data_file", "checksum")
            .join(self.payloads.store(new_payloads, batch_label), "payload_id")
        )
        return retained.where(~is_new).unionByName(stored)


def _replay_events(events: DataFrame, job_states: DataFrame) -> DataFrame:
    """Deduplicate events and add the run number (`life`) and the counter's `next_id` after each event."""
    timeline = Timeline.of(events, "job_id", _POSITION_COLUMNS)
    events = events.withColumn("first_life", F.coalesce("life", F.lit(1))).drop("life")
    replayed = replay_counters(
        events, "job_id", "seq", "op", "set_to", job_states, timeline
    ).where("seq IS NOT NULL")
    with_shutdown_count = timeline.scan(
        replayed, ended=RunningSum(F.col("ends_life").cast("int"), before=True)
    )
    return Timeline.release(with_shutdown_count).withColumn(
        "life", F.col("first_life") + F.col("ended")
    )


def _summarize_events(events: DataFrame) -> DataFrame:
    position = F.struct(*_POSITION_COLUMNS)
    return events.groupBy(*_LIFE_KEY_COLUMNS).agg(
        F.max(position).alias("position"),
        F.max(F.when(F.col("ends_life"), F.col("seq"))).alias("end_seq"),
        F.max_by("next_id", position).alias("next_id"),
        F.max("retention").alias("retention"),
    )


def _with_retained_checkpoints(job_runs: DataFrame, retained: DataFrame) -> DataFrame:
    """Add the IDs and total size of each run's retained checkpoints (now or at shutdown), plus `pointers` if active."""
    retained_by_run = retained.groupBy(*_LIFE_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("checkpoint_id")).alias("held_ids"),
        F.sum("state_bytes").alias("held_bytes"),
        F.sort_array(
            F.collect_list(F.when(F.col("stays"), F.struct(*_RETAINED_COLUMNS)))
        ).alias("pointers"),
    )
    array_defaults = {
        name: F.coalesce(name, F.array()) for name in ("held_ids", "pointers")
    }
    return (
        job_runs.join(retained_by_run, _LIFE_KEY_COLUMNS, "left")
        .withColumns(array_defaults)
        .fillna(0, ["held_bytes"])
    )


def _build_job_states(
    new_rows: DataFrame, job_states: DataFrame, job_runs: DataFrame
) -> DataFrame:
    """Build the updated state of each job with new rows. For a rejected job, only the position advances."""
    state_updates = job_runs.withColumn(
        "life", F.col("life") + F.isnotnull("end_seq").cast("int")
    ).select(*job_states.columns)
    latest_states = latest_rows(
        job_states.unionByName(state_updates), "job_id", "position"
    ).drop("position")
    skipped_positions = new_rows.where("retention < 1 OR retention IS NULL").select(
        "job_id", F.struct(*_POSITION_COLUMNS)
    )
    positions = job_runs.select("job_id", "position").union(skipped_positions)
    high_water_marks = positions.groupBy("job_id").agg(
        F.max("position").alias("position")
    )
    return high_water_marks.join(latest_states, "job_id", "left").withColumn(
        "value", F.struct(*job_states.columns[1:])
    )

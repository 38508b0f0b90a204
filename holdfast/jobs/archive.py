"""Jobs that archive checkpoints, verify archive integrity, and repair missing or corrupt payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import require_empty
from holdfast.jobs.checkpoint_store import CHECKPOINT_KEY_COLUMNS, PAYLOAD_COLUMNS
from holdfast.operators.joins import lookup
from holdfast.plans.views import current_checkpoints
from holdfast.session import materialize, scratch_scope
from holdfast.sources import payloads
from holdfast.sources.inputs import read_table
from holdfast.sources.payloads import BAD_CHECKSUM, POINTER_COLUMNS, PayloadStore
from holdfast.sources.tables import Outputs


def write_with_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all checkpoints as payloads with a lightweight manifest, then read back and return the `archive`."""
    completed = read_table(spark, data_dir, "completed_checkpoints")
    archive = archive_checkpoints(
        completed, Outputs(spark, output_dir).path("archive")
    ).read()
    return archive.select(
        *CHECKPOINT_KEY_COLUMNS,
        "state_bytes",
        F.array_size("operator_states").alias("operators")
    )


@scratch_scope()
def archive_checkpoints(completed: DataFrame, location: str) -> PayloadStore:
    """Archive the latest version of each checkpoint, excluding the few superseded rows with an anti join on `seq`."""
    keys = completed.select(*CHECKPOINT_KEY_COLUMNS)
    superseded = materialize(
        keys.select("seq").subtract(current_checkpoints(keys).select("seq"))
    )
    latest = lookup(
        completed.select(*CHECKPOINT_KEY_COLUMNS, *PAYLOAD_COLUMNS),
        superseded,
        "seq",
        "left_anti",
    )
    return payloads.write_with_manifest(
        latest, ["job_id", "checkpoint_id"], PAYLOAD_COLUMNS, location
    )


def scrub_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Verify the checksum of every archived payload. The input directory is the archive itself.

    Returns one row per job with the `intact` payload count, the IDs of unreadable and corrupt checkpoints, and the
    checkpoint to restore (null if any payload is invalid). Pointers to invalid payloads are written to `quarantine`
    with their `problem`. If `strict` is set, any invalid payload then raises a `ValidationError`.
    """
    out = Outputs(spark, output_dir)
    problem = F.col("problem")
    checked = materialize(
        PayloadStore(spark, data_dir)
        .read()
        .select(*CHECKPOINT_KEY_COLUMNS, *POINTER_COLUMNS, "state_bytes", problem)
    )
    quarantined = out.publish(
        "quarantine", checked.where(problem.isNotNull()).drop("state_bytes")
    )
    if strict:
        require_empty(quarantined, "an archived payload is lost or damaged")
    all_intact = F.count(problem) == 0
    return checked.groupBy("job_id").agg(
        F.count_if(problem.isNull()).alias("intact"),
        _collect_checkpoint_ids(problem != BAD_CHECKSUM).alias("missing_ids"),
        _collect_checkpoint_ids(problem == BAD_CHECKSUM).alias("corrupt_ids"),
        F.when(all_intact, F.max("checkpoint_id")).alias("restore_version"),
        F.when(all_intact, F.max_by("state_bytes", "checkpoint_id")).alias(
            "restore_bytes"
        ),
    )


def heal_archive(
    spark: SparkSession, data_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Repair the `archive` in the output directory using the payloads still available in the checkpoint log.

    Returns the report from `repair_checkpoints`. If `strict` is set, any unrecoverable payload raises a
    `ValidationError` after the others have been repaired.
    """
    archive = PayloadStore(spark, Outputs(spark, output_dir).path("archive"))
    report = repair_checkpoints(
        archive, read_table(spark, data_dir, "completed_checkpoints")
    )
    if strict:
        require_empty(
            report.where("size(lost_ids) > 0").select("job_id", "lost_ids"),
            "a payload has no true copy",
        )
    return report


def repair_checkpoints(archive: PayloadStore, completed: DataFrame) -> DataFrame:
    """Restore missing and corrupt payloads from the `completed` checkpoints, then read them back to verify them.

    Returns one row per affected job with the `healed_ids` and their `healed_bytes`, the `lost_ids` that have no valid
    copy, and whether the job is `recoverable` again.
    """
    affected_ids = archive.heal(completed, "seq").select("payload_id")
    checked = archive.payloads.resolve(
        materialize(
            lookup(archive.manifest.read(), affected_ids, "payload_id", "left_semi")
        )
    )
    return checked.groupBy("job_id").agg(
        _collect_checkpoint_ids(F.isnull("problem")).alias("healed_ids"),
        F.sum("state_bytes").alias("healed_bytes"),
        _collect_checkpoint_ids(F.isnotnull("problem")).alias("lost_ids"),
        (F.count("problem") == 0).alias("recoverable"),
    )


def _collect_checkpoint_ids(condition: Column) -> Column:
    return F.sort_array(F.collect_list(F.when(condition, F.col("checkpoint_id"))))

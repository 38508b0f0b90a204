"""Checkpoint store that retains each job's most recently added checkpoints."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnNames, names
from holdfast.functions.states import TERMINAL_STATUSES
from holdfast.functions.times import timestamp_literal
from holdfast.operators.joins import lookup
from holdfast.operators.layout import DEFAULT_RETENTION, cluster_layouts
from holdfast.operators.merge import lookup_with_default
from holdfast.operators.ranking import latest_rows, newest_rows
from holdfast.session import materialize, scratch_scope
from holdfast.sources.batches import split_into_batches
from holdfast.sources.inputs import read_table
from holdfast.sources.payloads import POINTER_COLUMNS, PayloadStore
from holdfast.sources.tables import Outputs, Table

CHECKPOINT_KEY_COLUMNS = ["job_id", "checkpoint_id", "seq"]
PAYLOAD_COLUMNS = ["state_bytes", "operator_states"]


def checkpoint_store_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Load all completed checkpoints into the store in batches, and return the retained checkpoints.

    Writes the `store`. Checkpoints of jobs whose cluster has a retention limit below 1 are written to `refused`.
    """
    out = Outputs(spark, output_dir)
    completed = read_table(spark, data_dir, "completed_checkpoints")
    catalog = read_table(spark, data_dir, "job_catalog")
    clusters = read_table(spark, data_dir, "ha_clusters")
    limits = materialize(get_retention_limits(catalog, clusters))
    out.publish(
        "refused", lookup(completed, limits.where("retention < 1"), "job_id", "inner")
    )
    for batch in split_into_batches([completed.select("seq")], runs):
        add_checkpoints(
            PayloadStore(spark, out.path("store")), batch.rows(completed, "seq"), limits
        )
    stored = PayloadStore(spark, out.path("store")).read()
    return stored.select(
        "job_id", "checkpoint_id", "recency", "seq", "payload_id", "state_bytes"
    )


def checkpoint_store_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    handover: str = "2025-03-08 00:00:00",
) -> DataFrame:
    """Load checkpoints from before `handover`, recover from the store, load the rest, and remove terminated jobs.

    Writes the `store`, the `refused` checkpoints, the `recovery` results, the pointers that were `unreadable` during
    recovery, and the `retired` checkpoints. Returns a per-job summary of recovered, retired and retained checkpoints.

    The `added` table tracks processed rows. After an interruption or new input, a rerun processes only the remaining
    rows and returns the same result as a single run over the full input.
    """
    out = Outputs(spark, output_dir)
    completed = read_table(spark, data_dir, "completed_checkpoints")
    catalog = read_table(spark, data_dir, "job_catalog")
    clusters = read_table(spark, data_dir, "ha_clusters")
    limits = materialize(get_retention_limits(catalog, clusters))
    rejected_jobs = limits.where("retention < 1")
    before_handover = F.col("ts") < timestamp_literal(handover)
    processed = out.table("added")
    out.publish("refused", lookup(completed, rejected_jobs, "job_id", "inner"))

    if not processed.exists():
        add_checkpoints(
            PayloadStore(spark, out.path("store")),
            completed.where(before_handover),
            limits,
        )
        processed.append(completed.where(before_handover).select("seq"))

    store = PayloadStore(spark, out.path("store"))
    recovery = out.table("recovery")
    retired = out.table("retired")
    if not recovery.exists():
        recovery.replace(recover_store(store, out.table("unreadable")))
    unrecoverable = store.manifest.read().join(
        recovery.read().where("NOT recoverable"), "seq", "left_semi"
    )
    if not unrecoverable.isEmpty():
        store.withdraw(unrecoverable)

    pending = materialize(
        completed.select(*CHECKPOINT_KEY_COLUMNS, "ts", "state_bytes").join(
            processed.read(), "seq", "left_anti"
        )
    )
    if not pending.where(before_handover).isEmpty():
        recovery.replace(
            _include_late_rows(
                recovery.read(), pending.where(before_handover).drop("ts"), limits
            )
        )
    if not pending.isEmpty():
        add_checkpoints(store, completed, limits, only=pending)
        processed.append_compacting(pending.select("seq"))

    terminated_jobs = catalog.where(F.col("last_status").isin(*TERMINAL_STATUSES))
    to_retire = (
        store.manifest.read()
        .join(terminated_jobs, "job_id", "left_semi")
        .select(*CHECKPOINT_KEY_COLUMNS)
    )
    retired.replace(
        apply_retention_limits(
            retired.read(like=to_retire).unionByName(to_retire), "job_id", limits
        ).select(*CHECKPOINT_KEY_COLUMNS)
    )
    store.withdraw(to_retire.select(checkpoint_payload_id()))

    jobs = (
        completed.select("job_id").distinct().join(rejected_jobs, "job_id", "left_anti")
    )
    return _build_lifecycle_reports(
        jobs,
        recovery.read().where("recoverable"),
        retired.read(),
        store.manifest.read(),
    )


def _include_late_rows(
    recovery: DataFrame, late_rows: DataFrame, limits: DataFrame
) -> DataFrame:
    """Merge late-arriving rows into the recovery results as if they had been loaded before the handover."""
    retained = apply_retention_limits(
        recovery.drop("recoverable").unionByName(late_rows), "job_id", limits
    )
    recovery_status = recovery.select("job_id", "recoverable").distinct()
    return lookup_with_default(
        retained, recovery_status, "job_id", "recoverable", True
    ).select(*recovery.columns)


def _build_lifecycle_reports(
    jobs: DataFrame, recovered: DataFrame, retired: DataFrame, retained: DataFrame
) -> DataFrame:
    recovery_stats = recovered.groupBy("job_id").agg(
        F.count("*").alias("recovered"),
        F.max("checkpoint_id").alias("restore_version"),
        F.max_by("state_bytes", "checkpoint_id").alias("restore_bytes"),
    )
    retired_counts = retired.groupBy("job_id").agg(F.count("*").alias("retired"))
    retained_ids = retained.groupBy("job_id").agg(
        F.sort_array(F.collect_list("checkpoint_id")).alias("kept_ids")
    )
    jobs = (
        jobs.join(recovery_stats, "job_id", "left")
        .join(retired_counts, "job_id", "left")
        .join(retained_ids, "job_id", "left")
    )
    return jobs.fillna(0, ["recovered", "retired"]).withColumn(
        "kept_ids", F.coalesce("kept_ids", F.array())
    )


def recover_store(store: PayloadStore, unreadable: Table) -> DataFrame:
    """Return the stored checkpoints with their payloads' `state_bytes` and a `recoverable` flag.

    One missing or corrupt payload makes all of a job's checkpoints unrecoverable. The `unreadable` table is
    overwritten with the pointers to missing or corrupt payloads.
    """
    checkpoints = materialize(
        store.read().select(
            *CHECKPOINT_KEY_COLUMNS, *POINTER_COLUMNS, "state_bytes", "problem"
        )
    )
    unreadable.replace(checkpoints.where("problem IS NOT NULL").drop("state_bytes"))
    unrecoverable_jobs = (
        unreadable.read().select("job_id", F.lit(False).alias("recoverable")).distinct()
    )
    return lookup_with_default(
        checkpoints.select(*CHECKPOINT_KEY_COLUMNS, "state_bytes"),
        unrecoverable_jobs,
        "job_id",
        "recoverable",
        True,
    )


def get_retention_limits(catalog: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the `retention` limit for each job with a known cluster."""
    return lookup(catalog, cluster_layouts(clusters), "cluster_id", "inner").select(
        "job_id", "retention"
    )


def checkpoint_payload_id() -> Column:
    """Build a checkpoint's payload ID. It includes `seq`, so rewriting a checkpoint produces a new payload ID."""
    return F.concat_ws("/", *CHECKPOINT_KEY_COLUMNS).alias("payload_id")


def apply_retention_limits(
    checkpoints: DataFrame, group_columns: ColumnNames, limits: DataFrame
) -> DataFrame:
    """Keep each group's most recently added checkpoints, up to the job's retention limit, ranked by `recency`."""
    latest = latest_rows(checkpoints, [*names(group_columns), "checkpoint_id"], "seq")
    max_retention = limits.agg(
        F.greatest(F.max("retention"), F.lit(DEFAULT_RETENTION))
    ).first()[0]
    ranked = newest_rows(latest, group_columns, "seq", max_retention)
    return lookup_with_default(
        ranked, limits, "job_id", "retention", DEFAULT_RETENTION
    ).where("recency <= retention")


@scratch_scope()
def add_checkpoints(
    store: PayloadStore,
    completed: DataFrame,
    limits: DataFrame,
    only: DataFrame | None = None,
) -> None:
    """Upsert checkpoints (or the subset in `only`) into the store, and evict those beyond each job's retention limit.

    Eviction uses only the lightweight manifest, so a checkpoint added and evicted in the same run is never
    written. The result is independent of how checkpoints are batched and of batch order.
    """
    incoming = (completed if only is None else only).select(*CHECKPOINT_KEY_COLUMNS)
    retained = apply_retention_limits(
        store.manifest.read(like=incoming)
        .select(*CHECKPOINT_KEY_COLUMNS)
        .union(incoming),
        "job_id",
        limits,
    )
    manifest = materialize(
        retained.select(*CHECKPOINT_KEY_COLUMNS, "recency", checkpoint_payload_id())
    )
    store.publish(manifest, completed.select(checkpoint_payload_id(), *PAYLOAD_COLUMNS))

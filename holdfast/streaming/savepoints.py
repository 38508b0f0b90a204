"""Export a keyed stream's state from its state store, and bootstrap another stream with it.

Spark ties a state store to one query and to its initial partition count and schema. A *savepoint* holds the same
state as an ordinary DataFrame. It can be queried, stored, or used as the initial state of a new stream, which may have
a different partition count, additional columns or a different source. A batch job can also produce one, which avoids
replaying a long history through the stream.

    bootstrap_state(Outputs(spark, "/data/ids_wider"), create_savepoint(Outputs(spark, "/data/ids")))

Each state partition is read by a separate task, and no state is collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from holdfast.errors import ValidationError
from holdfast.functions.columns import ColumnNames, names
from holdfast.operators.ranking import latest_rows
from holdfast.session import materialize, materialize_and_clean_up
from holdfast.sources.folders import Folder
from holdfast.sources.tables import Outputs
from holdfast.streaming.memory import Journal

_BEFORE_FIRST_BATCH = -1


def create_savepoint(out: Outputs) -> DataFrame:
    """Return the state of the stream under `out`: its keys and `value`, plus `active_at` if it has a state expiry.

    The result is a snapshot, unaffected by later batches. A stream that was stopped mid-batch is rejected: it may have
    committed output that its state does not reflect, which a stream restored from the savepoint would duplicate.
    """
    return materialize_and_clean_up(
        _read_state_after_batch, out, require_last_batch_committed(out)
    )


def require_last_batch_committed(out: Outputs) -> int:
    """Return the last batch ID of the stream under `out`. Raise `ValidationError` unless that batch is committed."""
    last_started, last_committed = (
        _get_last_batch_id(out, log_name) for log_name in ("offsets", "commits")
    )
    if last_committed is None or last_started != last_committed:
        raise ValidationError(
            f"the stream at {out.location} has not finished its last batch; let it catch up first"
        )
    return last_committed


def bootstrap_state(out: Outputs, initial_state: DataFrame) -> None:
    """Initialize the stream that will run under `out` with `initial_state`, in the format of `create_savepoint`.

    Fields added by the new stream are read as null. This is a no-op if `has_state` is true, so it is safe to call
    on every restart.
    """
    if not has_state(out):
        _open_journal(out).append(initial_state, _BEFORE_FIRST_BATCH)


def has_state(out: Outputs) -> bool:
    """Return whether the stream under `out` has been bootstrapped or has saved state for a batch."""
    return bool(_open_journal(out).folders_after(0))


def read_state_rows(out: Outputs) -> DataFrame:
    """Return the savepoint of an `ordered` stream exploded into state rows, such as each key's retained versions."""
    savepoint = create_savepoint(out)
    return savepoint.select(
        *savepoint.drop("value", "active_at").columns, F.inline("value")
    )


def bootstrap_state_from_rows(
    out: Outputs, df: DataFrame, keys: ColumnNames, time_column: str | None = None
) -> None:
    """Initialize an `ordered` stream with the state rows in `df`, which must have only a few rows per key.

    The stream drops rows that are not newer than a key's latest row, so its source may overlap with `df`. For a stream
    with an expiry, pass the expiry's `clock` as `time_column`.
    """
    state_value = F.collect_list(F.struct(*df.drop(*names(keys)).columns)).alias(
        "value"
    )
    bootstrap_state(
        out,
        df.groupBy(*names(keys)).agg(
            state_value,
            *([F.max(time_column).alias("active_at")] if time_column else []),
        ),
    )


def _read_state_after_batch(out: Outputs, batch_id: int) -> DataFrame:
    raw_state = (
        out.spark.read.format("statestore")
        .option("batchId", batch_id)
        .load(out.path("progress"))
    )
    grouping_columns = raw_state.schema["key"].dataType.names
    keys = [name for name in grouping_columns if name != "window"]
    value_columns = (
        ["value", "active_at"] if "window" in grouping_columns else ["value"]
    )
    # The aggregation buffer holds each column with its version, followed by the maximum version. Its field names
    # are not unique, so rename them by position with a cast before selecting any.
    field_names = [
        *(name for column in value_columns for name in (column, f"_{column}_version")),
        "_version",
    ]
    buffer_fields = zip(field_names, raw_state.schema["value"].dataType, strict=True)
    renamed_buffer = F.col("value").cast(
        StructType([StructField(name, field.dataType) for name, field in buffer_fields])
    )
    flattened_df = (
        raw_state.withColumn("value", renamed_buffer)
        .select("key.*", "value.*")
        .where("_version IS NOT NULL")
    )
    state_df = materialize(flattened_df.select(*keys, *value_columns, "_version"))
    newer_folders = _open_journal(out).folders_after(
        state_df.agg(F.max("_version")).first()[0] or 0
    )
    if newer_folders:
        state_df = state_df.unionByName(
            out.spark.read.schema(state_df.schema).parquet(*newer_folders)
        )
    return (
        latest_rows(state_df, keys, "_version")
        if newer_folders or "window" in grouping_columns
        else state_df
    ).drop("_version")


def _get_last_batch_id(out: Outputs, log_name: str) -> int | None:
    file_names = Folder(out.spark, out.path(f"progress/{log_name}")).names()
    return max((int(name) for name in file_names if name.isdigit()), default=None)


def _open_journal(out: Outputs) -> Journal:
    return Journal(out.spark, out.path("memory"))

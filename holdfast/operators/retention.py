"""Version retention: keep the latest `n` versions of each key.

All operators expect one row per key and version, and sort versions numerically, so 9 comes
before 10.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnNames, names
from holdfast.operators.manifests import resolve_payloads
from holdfast.operators.ranking import newest_rows
from holdfast.operators.timeline import Timeline


def validate_retention_limit(n: int) -> None:
    """Raise `ValueError` if the limit is below 1, which would leave no version to restore."""
    if n < 1:
        raise ValueError(f"at least one version must be retained, not {n}")


def retain_last_n(
    versions: DataFrame, keys: ColumnNames, version: str, n: int
) -> DataFrame:
    """Return the `n` highest versions per key, with `recency` 1 for the highest."""
    validate_retention_limit(n)
    return newest_rows(versions, keys, version, n)


def expired_versions(
    versions: DataFrame,
    keys: ColumnNames,
    version: str,
    n: int,
    timeline: Timeline | None = None,
) -> DataFrame:
    """Return the versions that `retain_last_n` drops, with `evicted_by` set to the version `n` rows later."""
    validate_retention_limit(n)
    timeline = timeline or Timeline.of(versions, keys, version)
    with_evicted_by = timeline.look_ahead(versions, n, "evicted_by", F.col(version))
    return with_evicted_by.where("evicted_by IS NOT NULL").select(
        *versions.columns, "evicted_by"
    )


def version_summary(
    versions: DataFrame, keys: ColumnNames, version: str, n: int
) -> DataFrame:
    """Return each key's `retained` count, retention limit, `latest` version and ascending version `history`."""
    return (
        retain_last_n(versions, keys, version, n)
        .groupBy(*names(keys))
        .agg(
            F.count("*").cast("int").alias("retained"),
            F.lit(n).alias("max_retained"),
            F.max(version).alias("latest"),
            F.sort_array(F.collect_list(version)).alias("history"),
        )
    )


def summarize_recovery(
    versions: DataFrame, keys: ColumnNames, version: str
) -> DataFrame:
    """Use each version's `resolved` flag to determine whether its key is recoverable and which version to restore.

    Recovery is all or nothing: if any version is unreadable, the key's `restore_version` is null.
    """
    is_recoverable = F.bool_and("resolved")
    return versions.groupBy(*names(keys)).agg(
        F.count("*").alias("expected"),
        F.count_if("resolved").alias("found"),
        is_recoverable.alias("recoverable"),
        F.when(is_recoverable, F.max(version)).alias("restore_version"),
    )


def recovery_points(
    versions: DataFrame,
    payloads: DataFrame,
    keys: ColumnNames,
    version: str,
    n: int,
    pointer: str = "payload_id",
    content: str = "payload",
) -> DataFrame:
    """Report whether each key's `n` retained versions are all readable and, if so, which one to restore."""
    retained = retain_last_n(versions, keys, version, n)
    readable_flags = payloads.select(
        pointer, F.when(F.col(content).isNotNull(), True).alias(content)
    )
    return summarize_recovery(
        resolve_payloads(retained, readable_flags, pointer, content), keys, version
    )

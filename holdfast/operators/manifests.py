"""Referential integrity checks between a manifest of small pointers and the large payloads they reference."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import require_empty
from holdfast.operators.joins import lookup


def resolve_payloads(
    manifest: DataFrame,
    payloads: DataFrame,
    pointer: str = "payload_id",
    content: str = "payload",
    strict: bool = False,
) -> DataFrame:
    """Join the payload columns to the manifest and flag a pointer as `resolved` if its `content` is not null.

    With `strict`, validate eagerly and raise a `ValidationError` if any pointer is unresolved.
    """
    if strict:
        readable_ids = payloads.where(F.col(content).isNotNull()).select(pointer)
        require_empty(
            lookup(manifest, readable_ids, pointer, "left_anti"),
            "a pointer cannot be resolved",
        )
    return lookup(manifest, payloads, pointer).withColumn(
        "resolved", F.col(content).isNotNull()
    )


def orphaned_payloads(
    payloads: DataFrame,
    manifest: DataFrame,
    pointer: str = "payload_id",
    older_than: Column | None = None,
) -> DataFrame:
    """Return the payloads that the manifest does not reference.

    A payload is written before its pointer, so pass `older_than` to exclude those with a recent `written_at`.
    """
    if older_than is not None:
        payloads = payloads.where(F.col("written_at") < older_than)
    return lookup(payloads, manifest.select(pointer).distinct(), pointer, "left_anti")

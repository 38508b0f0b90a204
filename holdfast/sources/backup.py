"""Portable backups of a key/value snapshot as JSON Lines, with Base64-encoded values.

A backup is a folder with the records under `entries/` and their count and checksum under `summary/`, which is
written last. A restore relies only on these files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import ValidationError
from holdfast.session import materialize
from holdfast.sources.folders import Folder
from holdfast.sources.tables import Table

ENTRY_SCHEMA = "path string, modify_index bigint, holder string, value_base64 string"
SUMMARY_SCHEMA = "entries bigint, checksum bigint"


def write_backup(snapshot: DataFrame, location: str) -> None:
    """Export a snapshot to a new folder. An existing backup is never overwritten."""
    encoded = F.replace(F.base64(F.col("value").cast("binary")), F.lit("\r\n"))
    entries = snapshot.select(
        "path", "modify_index", "holder", encoded.alias("value_base64")
    )
    entries.write.json(f"{location}/entries", ignoreNullFields=False)
    _summarize_entries(entries).write.json(f"{location}/summary")


def read_backup(spark: SparkSession, location: str, quarantine: Table) -> DataFrame:
    """Restore a backup's entries with their decoded `value`.

    Lines that cannot be parsed or decoded are written to `quarantine`. Raises `ValidationError` if the backup is
    unfinished or the valid entries do not match the exported count and checksum.
    """
    if not {"entries", "summary"} <= set(Folder(spark, location).names()):
        raise ValidationError(f"the backup at {location} was never finished")
    lines = materialize(_parse_lines(spark.read.text(f"{location}/entries")))
    quarantine.replace(lines.where("problem IS NOT NULL").select("line", "problem"))
    entries = lines.where("problem IS NULL").drop("line", "problem")
    expected = spark.read.schema(SUMMARY_SCHEMA).json(f"{location}/summary").first()
    actual = _summarize_entries(entries).first()
    if actual != expected:
        raise ValidationError(
            f"the backup at {location} is incomplete: exported {expected}, readable {actual}"
        )
    return entries


def _parse_lines(lines: DataFrame) -> DataFrame:
    entry = F.from_json(
        "value",
        f"{ENTRY_SCHEMA}, _corrupt string",
        {"columnNameOfCorruptRecord": "_corrupt"},
    )
    decoded = F.try_validate_utf8(
        F.try_to_binary("value_base64", F.lit("base64")).cast("string")
    )
    error_code = F.when(
        F.expr("_corrupt IS NOT NULL OR path IS NULL OR modify_index IS NULL"),
        "UNPARSABLE",
    ).when(F.expr("value_base64 IS NOT NULL AND value IS NULL"), "UNDECODABLE")
    return (
        lines.select(F.col("value").alias("line"), F.inline(F.array(entry)))
        .withColumn("value", decoded)
        .withColumn("problem", error_code)
        .withColumn("line", F.when(F.col("problem").isNotNull(), F.col("line")))
        .select(
            "path", "value", "value_base64", "modify_index", "holder", "line", "problem"
        )
    )


def _summarize_entries(entries: DataFrame) -> DataFrame:
    row_hash = F.xxhash64(
        "path", "modify_index", "holder", F.isnull("holder"), "value_base64"
    )
    return entries.agg(
        F.count("*").alias("entries"),
        F.coalesce(F.bit_xor(row_hash), F.lit(0)).alias("checksum"),
    )

"""A sink that stores large payloads separately from their pointers, with corruption-tolerant reads.

A pointer contains the payload's id, data file and content checksum. Reads scan only the referenced files and verify
every payload, so a missing or corrupt file affects only the pointers that reference it.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.errors import require_empty
from holdfast.functions.columns import ColumnNames, is_distinct_from, names
from holdfast.operators.joins import lookup
from holdfast.operators.ranking import latest_rows
from holdfast.session import materialize, scratch_scope
from holdfast.sources.folders import Folder
from holdfast.sources.tables import Commit, Table

POINTER_COLUMNS = ["payload_id", "data_file", "checksum"]
# Reasons a pointer fails to resolve: missing file, payload not readable from the file, or checksum mismatch.
MISSING_FILE = "MISSING_FILE"
MISSING_PAYLOAD = "MISSING_PAYLOAD"
BAD_CHECKSUM = "BAD_CHECKSUM"

_LOCATION_COLUMNS = ["payload_id", "data_file"]
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}
# Corrupt pages are never decoded. The reader skips the rest of that file and continues with the others.
_SKIP_CORRUPT_OPTIONS = {
    "ignoreCorruptFiles": True,
    "ignoreMissingFiles": True,
    "parquet.page.verify-checksum.enabled": True,
}


def compute_checksum(columns: Sequence[str]) -> Column:
    """Compute a 64-bit checksum of the columns that is session-independent and distinguishes null from empty."""
    return F.xxhash64(F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS))


class PayloadTable(Table):
    """Payloads stored in immutable files. Evicting a payload does not rewrite the others.

    Evictions are recorded as tombstones in the `evictions` table. The schema is stored in the empty `shape` table,
    so an unreadable payload file never prevents reading the others.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.evictions = Table(spark, f"{location}/evictions")
        self._shape = Table(spark, f"{location}/shape")

    def store(self, payloads: DataFrame, label: str = "") -> DataFrame:
        """Write payloads, each with a unique `payload_id`, and return their pointers as read back from storage."""
        content_columns = [
            column for column in payloads.columns if column not in POINTER_COLUMNS
        ]
        checksum = (
            F.col("checksum")
            if "checksum" in payloads.columns
            else compute_checksum(content_columns)
        )
        df = payloads.select("payload_id", checksum.alias("checksum"), *content_columns)
        self._shape.replace(df.limit(0), "shape")
        self.append(df, label)
        return self._rows_of(
            [commit for commit in self.writes() if commit.label == label][-1:]
        ).select(*POINTER_COLUMNS)

    def read(self, like: DataFrame | str | None = None) -> DataFrame:
        """Return all readable, non-evicted payloads with their pointers, without verifying content checksums."""
        if not self.exists():
            return super()._rows_of([], like)
        return self._rows_of(self.writes()).join(
            self._marks(), _LOCATION_COLUMNS, "left_anti"
        )

    def content_columns(self) -> list[str]:
        """Return the payload column names, excluding the pointer columns."""
        return self._shape.read().drop(*POINTER_COLUMNS).columns

    def resolve(self, pointers: DataFrame) -> DataFrame:
        """Join each pointer to its verified content. On failure, the content is null and `problem` gives the reason.

        Only referenced files are read; as with any file listing, the driver holds one name per file.
        Checksums are computed in the scan, so content that the caller does not select is never shuffled.
        """
        referenced_files = {
            name
            for (name,) in pointers.select("data_file").dropna().distinct().collect()
        }
        folders = {name.partition("/")[0] for name in referenced_files}
        existing_files = {
            f"{folder}/{name}"
            for folder in folders
            for name in Folder(self.spark, self._data(folder)).names()
        }
        payloads = self._scan(sorted(referenced_files & existing_files))
        content_columns = [
            column for column in payloads.columns if column not in POINTER_COLUMNS
        ]
        joined = lookup(
            pointers,
            payloads.select(
                *_LOCATION_COLUMNS,
                compute_checksum(content_columns).alias("_found"),
                *content_columns,
            ),
            _LOCATION_COLUMNS,
        )
        problem = (
            F.when(
                F.isnull("data_file")
                | F.col("data_file").isin(sorted(referenced_files - existing_files)),
                MISSING_FILE,
            )
            .when(F.isnull("_found"), MISSING_PAYLOAD)
            .when(is_distinct_from(F.col("_found"), F.col("checksum")), BAD_CHECKSUM)
        )
        verified_columns = [
            F.when(problem.isNull(), F.col(column)).alias(column)
            for column in content_columns
        ]
        return joined.select(
            *pointers.columns, *verified_columns, problem.alias("problem")
        )

    def evict(self, pointers: DataFrame, label: str = "") -> None:
        """Write tombstones for the referenced payloads without reading or rewriting any payload files."""
        self.evictions.append_compacting(pointers.select(*_LOCATION_COLUMNS), label)

    def usage(self, pointers: DataFrame) -> dict[Commit, tuple[int, int]]:
        """Return the live pointer count and evicted payload count per commit, given all current `pointers`."""
        live_counts, evicted_counts = (
            dict(df.groupBy(_data_file_folder()).count().collect())
            for df in (pointers, self._marks())
        )
        return {
            commit: (
                live_counts.get(commit.folder, 0),
                evicted_counts.get(commit.folder, 0),
            )
            for commit in self.writes()
        }

    def retire_dead(self, pointers: DataFrame) -> None:
        """Retire commits that have evictions and no remaining `pointers`; `unused_folders` then lists their folders."""
        for commit, (live_count, evicted_count) in self.usage(pointers).items():
            if evicted_count and not live_count:
                self.retire(commit)

    def _marks(self) -> DataFrame:
        return self.evictions.read(like="payload_id string, data_file string").where(
            _data_file_folder().isin(self.folders())
        )

    def _rows_of(
        self, commits: Sequence[Commit], like: DataFrame | str | None = None
    ) -> DataFrame:
        data_folder = Folder(self.spark, f"{self.location}/data")
        return self._scan(
            [commit.folder for commit in commits if data_folder.has(commit.folder)]
        )

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema_df = self._shape.read()
        if not paths:
            return schema_df.limit(0).withColumn(
                "data_file", F.lit(None).cast("string")
            )
        df = (
            self.spark.read.schema(schema_df.schema)
            .options(**_SKIP_CORRUPT_OPTIONS)
            .parquet(*map(self._data, paths))
        )
        return df.withColumn(
            "data_file", F.substring_index("_metadata.file_path", "/", -2)
        )


class PayloadStore:
    """A `manifest` table with one pointer per row and a `payloads` table, stored under one location.

    A payload is written before its pointer is published and evicted only after its pointer is removed. An
    interrupted job can therefore leave orphaned payloads, but never dangling pointers.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.manifest = Table(spark, f"{location}/manifest")
        self.payloads = PayloadTable(spark, f"{location}/payloads")

    @scratch_scope()
    def publish(
        self,
        manifest: DataFrame,
        candidates: DataFrame,
        candidate_ids: DataFrame | None = None,
    ) -> None:
        """Replace the store's manifest with `manifest`, first writing any missing payloads from `candidates`.

        Payloads to write are selected by id alone; pass `candidate_ids`, one per candidate row, if the ids are cheaper
        to read elsewhere. The manifest is read twice, so materialize it if it is expensive to compute.
        """
        had_payloads = self.payloads.exists()
        missing_ids = manifest.select("payload_id").distinct()
        pointer_sources = (
            [self.manifest.read().select(*POINTER_COLUMNS)]
            if self.manifest.exists()
            else []
        )
        if had_payloads:
            pointer_sources.append(self.payloads.read().select(*POINTER_COLUMNS))
            missing_ids = missing_ids.join(
                pointer_sources[-1], "payload_id", "left_anti"
            )
        new_payloads = _deduplicate_payloads(
            candidates,
            candidates if candidate_ids is None else candidate_ids,
            missing_ids,
        )
        pointer_sources.append(self.payloads.store(new_payloads))
        self.manifest.replace(_update_pointers(manifest, pointer_sources))
        if had_payloads:
            self._sweep()

    def withdraw(self, pointers: DataFrame) -> None:
        """Remove the pointers from the manifest, then evict their payloads."""
        manifest = self.manifest.read()
        self.manifest.replace(
            lookup(
                manifest,
                pointers.select("payload_id").distinct(),
                "payload_id",
                "left_anti",
            )
        )
        self._sweep()

    def read(self, where: Column | str = "true", strict: bool = False) -> DataFrame:
        """Return the manifest rows matching `where`, each with its verified content or a `problem` code.

        With `strict`, any problem raises a `ValidationError`.
        """
        resolved = self.payloads.resolve(self.manifest.read().where(where))
        if strict:
            require_empty(
                resolved.where("problem IS NOT NULL").select(
                    *_LOCATION_COLUMNS, "problem"
                ),
                "a payload is lost or damaged",
            )
        return resolved

    def heal(self, backups: DataFrame, keys: ColumnNames = "payload_id") -> DataFrame:
        """Restore missing and corrupt payloads from valid copies in `backups` and update their pointers.

        `backups` contains the content columns and the manifest's join `keys`, for example from a replica or an archive.
        It can be untrusted, since a copy is used only if its checksum matches the pointer's. Only backups of damaged
        payloads are hashed. Returns the affected manifest rows with their old pointer, its `problem` and a `healed`
        flag. Safe to retry after an interruption.
        """
        manifest = self.manifest.read()
        content_columns = self.payloads.content_columns()
        keys = names(keys)
        damaged = materialize(
            self.payloads.resolve(manifest)
            .where("problem IS NOT NULL")
            .drop(*content_columns)
        )
        restored = damaged.select(*POINTER_COLUMNS).limit(0)
        if not damaged.isEmpty():
            expected = damaged.select(
                *keys, F.struct("payload_id", "checksum").alias("_wanted")
            ).distinct()
            candidates = lookup(
                backups.select(*keys, *content_columns), expected, keys, "inner"
            ).select("_wanted.*", *content_columns)
            # Compare with XOR: Spark would turn a direct equality into a join key and hash every backup row.
            valid_copies = candidates.where(
                compute_checksum(content_columns).bitwiseXOR(F.col("checksum")) == 0
            )
            restored = self.payloads.store(valid_copies.dropDuplicates(["payload_id"]))
            self.manifest.replace(
                _update_pointers(
                    manifest, [manifest.select(*POINTER_COLUMNS), restored]
                )
            )
        if self.payloads.exists():
            self._sweep()
        outcomes = lookup(
            damaged,
            restored.select("payload_id", F.lit(True).alias("healed")),
            "payload_id",
        )
        return outcomes.fillna(False, "healed")

    def _sweep(self) -> None:
        """Evict unreferenced payloads and compact folders in which most payloads have been evicted."""
        manifest = self.manifest.read()
        self.payloads.evict(
            self.payloads.read().join(manifest, _LOCATION_COLUMNS, "left_anti")
        )
        sparse_folders = {
            commit.folder: live_count
            for commit, (live_count, evicted_count) in self.payloads.usage(
                manifest
            ).items()
            if evicted_count > live_count
        }
        if any(sparse_folders.values()):
            old_pointers = (
                manifest.where(_data_file_folder().isin(list(sparse_folders)))
                .select(*POINTER_COLUMNS)
                .distinct()
            )
            new_pointers = self.payloads.store(
                self.payloads.resolve(old_pointers)
                .where("problem IS NULL")
                .drop("problem")
            )
            self.manifest.replace(
                _update_pointers(
                    manifest, [manifest.select(*POINTER_COLUMNS), new_pointers]
                )
            )
        if sparse_folders:
            self.payloads.retire_dead(self.manifest.read())


@scratch_scope()
def write_with_manifest(
    rows: DataFrame, keys: ColumnNames, payload_columns: Sequence[str], location: str
) -> PayloadStore:
    """Split a wide table into payloads and a manifest of its other columns, and store both.

    A payload's id is a digest of its keys and content, so duplicate rows are stored once and calls are idempotent. The
    input is read twice: once for the manifest and once for the payloads, which are written directly to their files.
    """
    digest = F.sha2(
        F.to_json(F.struct(*names(keys), "checksum"), _LOSSLESS_JSON_OPTIONS), 256
    )
    rows_with_ids = rows.withColumn(
        "checksum", compute_checksum(payload_columns)
    ).withColumn("payload_id", digest)
    manifest = materialize(rows_with_ids.drop(*payload_columns, "checksum"))
    store = PayloadStore(rows.sparkSession, location)
    store.publish(
        manifest.distinct(),
        rows_with_ids.select("payload_id", "checksum", *payload_columns),
        manifest,
    )
    return store


def _data_file_folder() -> Column:
    return F.substring_index("data_file", "/", 1)


def _update_pointers(
    manifest: DataFrame, pointer_sources: Sequence[DataFrame]
) -> DataFrame:
    """Update each manifest row's pointer by `payload_id`. Later `pointer_sources` take precedence."""
    ranked = [
        pointers.withColumn("_choice", F.lit(priority))
        for priority, pointers in enumerate(pointer_sources)
    ]
    latest_pointers = latest_rows(
        reduce(DataFrame.unionByName, ranked), "payload_id", ["_choice", "data_file"]
    )
    return lookup(
        manifest.drop("data_file", "checksum"),
        latest_pointers.drop("_choice"),
        "payload_id",
    )


def _deduplicate_payloads(
    candidates: DataFrame, candidate_ids: DataFrame, required_ids: DataFrame
) -> DataFrame:
    """Return one candidate row for each id in `required_ids`.

    Candidates are semi-joined to the required ids that occur once or anti-joined to all other ids, whichever set is
    smaller. Spark broadcasts that set if its size allows, in which case only duplicate payloads are shuffled.
    """
    id_counts = candidate_ids.groupBy("payload_id").count()
    id_counts = materialize(
        id_counts.join(
            required_ids.withColumn("wanted", F.lit(True)), "payload_id", "left"
        )
    )
    is_unique, is_duplicate = (
        F.isnotnull("wanted") & condition
        for condition in (F.col("count") == 1, F.col("count") > 1)
    )
    unique_count, duplicate_count, total_count = id_counts.agg(
        F.count_if(is_unique), F.count_if(is_duplicate), F.count("*")
    ).first()

    def filter_candidates(condition: Column, how: str) -> DataFrame:
        return lookup(
            candidates,
            materialize(id_counts.where(condition).select("payload_id")),
            "payload_id",
            how,
        )

    if unique_count == total_count:
        return candidates
    unique_payloads = (
        filter_candidates(is_unique, "left_semi")
        if 2 * unique_count <= total_count
        else filter_candidates(~is_unique, "left_anti")
    )
    return (
        unique_payloads.unionByName(
            filter_candidates(is_duplicate, "left_semi").dropDuplicates(["payload_id"])
        )
        if duplicate_count
        else unique_payloads
    )

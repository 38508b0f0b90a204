"""Output tables with atomic writes on plain Parquet.

Each write goes to a new folder under `data/` and is then committed by creating an empty marker file under
`commits/`. A job interrupted in between leaves an uncommitted folder and an unchanged table. Files are never
overwritten or deleted, so a job can read a table while writing its next version. Each table supports only one
writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Container, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnNames, names
from holdfast.operators.joins import lookup
from holdfast.operators.ranking import latest_rows
from holdfast.session import NO_SUCCESS_FILE, create_scratch_folder
from holdfast.sources.folders import Folder

APPEND, REPLACE = "append", "replace"
NO_FOLDER = "none"
MERGES_PER_COMPACTION = 8
BUCKETS = 1024


class Commit(NamedTuple):
    """A committed write. Its marker file name consists of these fields joined by dots.

    `mode` is `APPEND`, `REPLACE`, or the range `first-last` of the commit numbers that this commit supersedes.
    """

    number: str
    mode: str
    label: str
    folder: str

    def replaces(self, earlier: "Commit") -> bool:
        """Return whether this commit supersedes the `earlier` commit."""
        first, _, last = self.mode.partition("-")
        return self.mode == REPLACE or first <= earlier.number <= last


class Table:
    """A snapshot of a table as of when it was opened, plus any writes made through this instance.

    A write can have a label, such as the date being loaded. Labelled writes are idempotent, so an interrupted
    job can safely be rerun.
    """

    write_options = NO_SUCCESS_FILE

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._markers = Folder(spark, f"{location}/commits")
        self._commits = []
        self._current = []
        self._schema = None
        for name in self._markers.names():
            if name[0].isdigit():
                self._note(Commit(*name.split(".")))

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits)

    def labels(self) -> list[str]:
        """Return the labels of all commits, in commit order."""
        return [commit.label for commit in self._commits]

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return label in self.labels()

    def writes(self) -> list[Commit]:
        """Return the commits that contain the current rows, in commit order."""
        return list(self._current)

    def folders(self) -> list[str]:
        """Return the names of the folders under `data/` that contain the current rows."""
        return [commit.folder for commit in self._current]

    def read(self, like: DataFrame | str | None = None) -> DataFrame:
        """Read the current rows. Before the first write, return an empty DataFrame with the schema given by `like`."""
        return self._rows_of(self._current, like)

    def read_labelled(self, labels: Container[str], like: DataFrame | str) -> DataFrame:
        """Read the rows that were appended with any of the given labels."""
        return self._rows_of(
            [commit for commit in self._current if commit.label in labels], like
        )

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows to the table."""
        self._publish(df, APPEND, label)

    def append_compacting(self, df: DataFrame, label: str = "") -> None:
        """Append rows, periodically compacting recent small commits into the same write to limit the folder count."""
        self._publish(*self._with_tail(df), label)

    def append_new(self, df: DataFrame, order: str) -> None:
        """Append log rows whose unique `order` value is not yet stored, reading only the table's tail to deduplicate."""
        tail = self.read(like=df).where(
            F.col(order) >= df.select(F.min(order)).scalar()
        )
        self.append(df.join(tail, order, "left_anti").select(*df.columns))

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the entire contents of the table with `df`."""
        self._publish(df, REPLACE, label)

    def retire(self, first: Commit, last: Commit | None = None) -> None:
        """Remove the rows of commits `first` through `last` from the table in a metadata-only operation."""
        self._commit(f"{first.number}-{(last or first).number}", "", NO_FOLDER)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted data folders. They can be deleted once no job is reading or writing them."""
        active_folders = set(self.folders())
        all_folders = Folder(self.spark, f"{self.location}/data").names()
        return [self._data(name) for name in all_folders if name not in active_folders]

    def _data(self, folder: str) -> str:
        return f"{self.location}/data/{folder}"

    def _commit(self, mode: str, label: str, folder: str) -> None:
        commit = Commit(f"{len(self._commits):010d}", mode, label, folder)
        self._markers.touch(".".join(commit))
        self._note(commit)

    def _note(self, commit: Commit) -> None:
        self._commits.append(commit)
        if commit.mode != APPEND:
            self._current = [
                earlier for earlier in self._current if not commit.replaces(earlier)
            ]
        if commit.folder != NO_FOLDER:
            self._current.append(commit)

    def _rows_of(
        self, commits: Sequence[Commit], like: DataFrame | str | None = None
    ) -> DataFrame:
        if not commits:
            if like is None:
                raise FileNotFoundError(f"no table was published at {self.location}")
            return self.spark.createDataFrame(
                [], like if isinstance(like, str) else like.schema
            ).limit(0)
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*[self._data(commit.folder) for commit in commits])
        self._schema = df.schema
        return df

    def _with_tail(
        self, df: DataFrame, compact_fn: Callable = lambda df: df
    ) -> tuple[DataFrame, str]:
        """Return the DataFrame and commit mode to write, combining `df` with recent commits if compaction is due.

        A commit is compacted only once later commits total at least half its size. Each row is therefore rewritten a
        logarithmic number of times, and small writes never trigger a large rewrite.
        """
        active_commits = self._current
        tail = []
        tail_bytes = 0
        for commit in reversed(
            active_commits if len(active_commits) >= MERGES_PER_COMPACTION else []
        ):
            commit_bytes = Folder(self.spark, self._data(commit.folder)).size()
            if tail and commit_bytes > 2 * tail_bytes:
                break
            tail = [commit, *tail]
            tail_bytes = tail_bytes + commit_bytes
        if len(tail) < MERGES_PER_COMPACTION:
            return df, APPEND
        return (
            compact_fn(self._rows_of(tail).unionByName(df)),
            f"{tail[0].number}-{tail[-1].number}",
        )

    def _publish(self, df: DataFrame, mode: str, label: str) -> None:
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        if label and self.has(label):
            return
        folder = uuid.uuid4().hex
        df.write.options(**self.write_options).parquet(self._data(folder))
        self._commit(mode, label, folder)
        self._schema = df.schema


class KeyedTable(Table):
    """A table that supports upserts by key. The row with the highest `version` is current for each key.

    A merge writes only the changed keys. Files are sorted by a hash bucket of the `lookup_keys` (all keys by
    default) and use small pages, so the Parquet reader can skip the buckets that a lookup does not need.
    """

    write_options = NO_SUCCESS_FILE | {"parquet.page.row.count.limit": "2000"}

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: ColumnNames,
        version: str,
        lookup_keys: ColumnNames | None = None,
    ):
        super().__init__(spark, location)
        self.keys = names(keys)
        self.version = version
        self.lookup_keys = names(lookup_keys or keys)

    def read(self, like: DataFrame | str | None = None) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(super().read(like).drop("_bucket"))

    def read_keys(
        self, lookup_df: DataFrame, like: DataFrame | str | None = None
    ) -> DataFrame:
        """Return the latest rows for the lookup keys in `lookup_df`."""
        if not self.exists():
            return super().read(like)
        keys = lookup_df.select(*self.lookup_keys)
        versions = self._versions_in(keys.select(self.touched_buckets()).first()[0])
        return self._latest(
            versions.join(keys.distinct(), self.lookup_keys, "left_semi")
        )

    def touched_buckets(self) -> Column:
        """Return an aggregate expression that collects the distinct buckets of the lookup keys, at most `BUCKETS`."""
        return F.collect_set(self._bucket())

    def join_keys(
        self,
        lookup_df: DataFrame,
        buckets: Sequence[int],
        where: Column,
        like: DataFrame | str,
    ) -> DataFrame:
        """Like `read_keys`, but use precomputed `buckets` and add the columns of `lookup_df` (one row per lookup key).

        The `where` filter is pushed down to the reader, so a matching version must never be followed by a non-matching one.
        """
        versions = self._versions_in(buckets) if self.exists() else super().read(like)
        return self._latest(
            lookup(versions.where(where), lookup_df, self.lookup_keys, "inner")
        )

    def merge(self, df: DataFrame, label: str = "") -> None:
        """Upsert `df`. Each row replaces the existing row for its key unless the existing version is higher."""
        self._publish(
            *self._with_tail(df.withColumn("_bucket", self._bucket()), self._latest),
            label,
        )

    def _versions_in(self, buckets: Sequence[int]) -> DataFrame:
        return (
            super()
            .read()
            .where(f"_bucket IN ({', '.join(map(str, buckets or [-1]))})")
            .drop("_bucket")
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.lookup_keys), F.lit(BUCKETS)).cast("int")

    def _file_order(self) -> list[Column]:
        return [F.col("_bucket")]

    def _latest(self, versions: DataFrame) -> DataFrame:
        return latest_rows(versions, self.keys, self.version)

    def _publish(self, df: DataFrame, mode: str, label: str) -> None:
        bucketed = df.withColumn("_bucket", self._bucket())
        super()._publish(
            bucketed.sortWithinPartitions(*self._file_order()), mode, label
        )


class Outputs:
    """The output folder for a job's tables. Defaults to a scratch folder scoped to this application."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or create_scratch_folder(spark)

    def path(self, name: str) -> str:
        """Return the path of the output `name`."""
        return f"{self.location}/{name}"

    def table(self, name: str) -> Table:
        """Open the table `name`."""
        return Table(self.spark, self.path(name))

    def keyed_table(
        self,
        name: str,
        keys: ColumnNames,
        version: str,
        lookup_keys: ColumnNames | None = None,
    ) -> KeyedTable:
        """Open the table `name` for upserts by key."""
        return KeyedTable(self.spark, self.path(name), keys, version, lookup_keys)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the contents of the table `name` with `df` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

"""Skew-resistant window functions that stay parallel when one key holds most of the rows.

`Window.partitionBy(key)` sends all rows of a key to one task. A `Timeline` samples the input and range-partitions
each hot key into slices of consecutive rows. Windows then run per slice, and cross-slice state, such as the
previous row or the running sum, is joined in from a carry-over table with one row per slice.
That table is materialized once, from the hot keys only, so chained scans do not branch the query plan.
Results are exact regardless of the slice boundaries. Without hot keys, the plan is an ordinary window.

    timeline = Timeline.of(log, "path", "seq")
    timeline.scan(log, old_value=Previous("value"), writes=RunningCount())
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.columns import ColumnNames, is_distinct_from, names
from holdfast.operators.measures import Measure
from holdfast.session import materialize

# Target rows per slice, applied to every key. Overrides the default sizing based on cluster parallelism.
SLICE_ROWS_SETTING = "spark.holdfast.sliceRows"
# A key is hot if it exceeds the average rows per task (over at least MIN_TASKS) and reaches MIN_LARGE_KEY_ROWS.
MIN_TASKS = 8
MIN_LARGE_KEY_ROWS = 250_000
SLICES_PER_TASK = 4
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 32

_SLICE_COLUMNS = ["_hot", "_slice"]


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries that split hot keys into slices.

    `table` has one row per hot key with its sorted boundaries, at most `MAX_SLICES` in total. `most` is the maximum
    boundary count for any key. `piled` is true if the duplicates of a single row span more than one slice.
    """

    table: DataFrame
    most: int
    piled: bool


@dataclass(frozen=True)
class Timeline:
    """Partition keys, ordering columns and the slice boundaries for hot keys.

    Results may include the helper columns `_hot` and `_slice`, which let the next `scan` on the same timeline
    avoid a shuffle. Drop them with a select or `release` before using another timeline.
    """

    keys: list[str]
    order: list[str]
    cuts: SliceBoundaries | None = None
    descending: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: ColumnNames, order: ColumnNames) -> "Timeline":
        """Build a timeline from `df`. Triggers a count and, for a large input, a sampled scan.

        The boundaries also apply to anything filtered or derived from `df`, so pass a table that is cheap to
        read rather than the result of an expensive computation.
        """
        unsliced = cls(names(keys), names(order))
        return replace(
            unsliced,
            cuts=_find_slice_boundaries(df, unsliced.keys, unsliced._position()),
        )

    def reversed(self) -> "Timeline":
        """Return a copy of this timeline with the sort direction reversed."""
        return replace(self, descending=not self.descending)

    def scan(
        self, df: DataFrame, distinct: bool = False, **measures: Measure
    ) -> DataFrame:
        """Add one column per measure. With `distinct`, deduplicate on the key and ordering columns."""
        if distinct and self.cuts and self.cuts.piled:
            df = df.dropDuplicates(self.keys + self.order)
            distinct = False
        sliced, window = self._slice(df), self._window()
        columns = {
            name: m.within(window) if self.cuts else m.alone(window)
            for name, m in measures.items()
        }
        if not distinct:
            scanned = sliced.withColumns(columns)
        elif any(
            measure.counts_copies or measure.looks_ahead
            for measure in measures.values()
        ):
            scanned = self._first_copies(sliced).withColumns(columns)
        else:
            scanned = self._first_copies(sliced, **columns)
        if not self.cuts or not measures:
            return scanned

        needs_dedup = distinct and any(
            measure.counts_copies for measure in measures.values()
        )
        carry_over = materialize(
            self._carry(self._first_copies(sliced) if needs_dedup else sliced, measures)
        )
        combined = {
            name: m.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, m in measures.items()
        }
        return (
            scanned.join(carry_over, self._partition(), "left")
            .withColumns(combined)
            .select(*scanned.columns)
        )

    def look_ahead(
        self, df: DataFrame, offset: int, name: str, value: Column
    ) -> DataFrame:
        """Add column `name` with the non-null `value` from `offset` rows ahead, or null if there is no such row."""
        window = self._window()
        with_lead = self._slice(df).withColumn(name, F.lead(value, offset).over(window))
        if not self.cuts:
            return with_lead

        # A slice's last rows need values from the first rows of later slices. Shuffle only those boundary rows.
        crosses_boundary = F.col("_hot") & F.col(name).isNull()
        key_window = Window.partitionBy(*self.keys).orderBy(*self._sorted(self.order))
        boundary_rows = (
            with_lead.where("_hot")
            .withColumns(
                {
                    "_head": F.row_number().over(window) <= offset,
                    "_tail": crosses_boundary,
                }
            )
            .where("_head OR _tail")
            .withColumn(name, F.lead(value, offset).over(key_window))
            .where("_tail")
            .drop("_head", "_tail")
        )
        return with_lead.where(~crosses_boundary).unionByName(boundary_rows)

    def merge_runs(
        self, df: DataFrame, merge: Callable[[DataFrame, "Timeline"], DataFrame]
    ) -> DataFrame:
        """Merge each run of nearby rows into one row, in a single pass over `df`.

        `merge` aggregates runs over the unsliced timeline it receives, ignoring duplicates. It must return that
        timeline's key and ordering columns with each run, and must be able to merge its own output again.
        """
        if not self.cuts:
            return merge(df, self)
        if self.cuts.piled:
            df = df.dropDuplicates(self.keys + self.order)
        slice_timeline = replace(self, keys=self._partition(), cuts=None)
        window = self._window()
        runs = merge(self._slice(df), slice_timeline)

        # Only a slice's first and last runs can cross a boundary. Move those to a dedicated slice to merge them.
        is_interior = (
            F.lag("_slice").over(window).isNotNull()
            & F.lead("_slice").over(window).isNotNull()
        )
        runs = runs.withColumn(
            "_slice", F.when(is_interior, F.col("_slice")).otherwise(-1)
        )
        return self.release(merge(runs, slice_timeline))

    @staticmethod
    def release(df: DataFrame) -> DataFrame:
        """Drop the helper columns."""
        return df.drop(*_SLICE_COLUMNS)

    def _position(self) -> Column:
        return F.struct(*self.order)

    def _partition(self) -> list[str]:
        return self.keys + _SLICE_COLUMNS if self.cuts else self.keys

    def _sorted(self, columns: list[str]) -> list[Column]:
        return [
            F.desc(column) if self.descending else F.asc(column) for column in columns
        ]

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._partition()).orderBy(*self._sorted(self.order))

    def _slice(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice index by binary search over its key's boundaries, one projection per step."""
        if not self.cuts or "_slice" in df.columns:
            return df
        boundaries = F.col("_cuts")
        slice_index = F.col("_slice")
        sort_key = self._position()
        df = df.join(F.broadcast(self.cuts.table), self.keys, "left")
        df = df.withColumns({"_hot": boundaries.isNotNull(), "_slice": F.lit(0)})
        for power in reversed(range(self.cuts.most.bit_length())):
            boundary_reached = (
                F.get(boundaries, slice_index + (2**power - 1)) <= sort_key
            )
            df = df.withColumn(
                "_slice", slice_index + F.when(boundary_reached, 2**power).otherwise(0)
            )
        return df.drop("_cuts")

    def _first_copies(self, sliced: DataFrame, **columns: Column) -> DataFrame:
        """Deduplicate on key and order. `columns` are computed in the same pass, before duplicates are dropped."""
        sort_key = self._position()
        is_first = is_distinct_from(sort_key, F.lag(sort_key).over(self._window()))
        return (
            sliced.withColumns({**columns, "_first_copy": is_first})
            .where("_first_copy")
            .drop("_first_copy")
        )

    def _carry(self, sliced: DataFrame, measures: dict[str, Measure]) -> DataFrame:
        """Return one row per hot-key slice with each measure's carry-over state from the other slices."""
        sort_key = self._position()
        summaries = [
            measure.summarize(sort_key, self.descending).alias(name)
            for name, measure in measures.items()
        ]
        window = Window.partitionBy(*self.keys).orderBy(*self._sorted(["_slice"]))
        carried = [
            measure.carry(F.col(name), window).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ]
        return (
            sliced.where("_hot")
            .groupBy(*self._partition())
            .agg(*summaries)
            .select(*self._partition(), *carried)
        )


def _compute_slice_sizes(spark: SparkSession, row_count: int) -> tuple[int, int]:
    """Return the target rows per slice and the hot-key threshold, based on the average rows per task."""
    min_slice_rows = max(math.ceil(2 * row_count / MAX_SLICES), 1)
    if configured_rows := spark.conf.get(SLICE_ROWS_SETTING, None):
        return (max(int(configured_rows), min_slice_rows),) * 2
    tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
        MIN_TASKS,
    )
    hot_key_threshold = max(row_count // tasks, MIN_LARGE_KEY_ROWS, min_slice_rows)
    return max(hot_key_threshold // SLICES_PER_TASK, min_slice_rows), hot_key_threshold


def _find_slice_boundaries(
    df: DataFrame, keys: list[str], sort_key: Column
) -> SliceBoundaries | None:
    """Sample `SAMPLES_PER_SLICE` rows per slice and use evenly spaced samples as each hot key's boundaries."""
    spark = df.sparkSession
    row_count = df.count()
    slice_rows, hot_key_threshold = _compute_slice_sizes(spark, row_count)
    if row_count <= hot_key_threshold:
        return None
    stride = min(SAMPLES_PER_SLICE, slice_rows)
    boundaries = (
        df.select(*keys, sort_key.alias("_cut"))
        .sample(stride / slice_rows, seed=0)
        .withColumn(
            "_place", F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        .where(F.col("_place") % stride == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        .where(F.size("_cuts") >= hot_key_threshold // slice_rows)
        .withColumn("_piled", F.size(F.array_distinct("_cuts")) < F.size("_cuts"))
    )
    arrow_table = boundaries.toArrow()
    if arrow_table.num_rows == 0:
        return None
    boundary_counts = pc.list_value_length(arrow_table["_cuts"])
    if pc.sum(boundary_counts).as_py() > MAX_SLICES:
        raise RuntimeError("the input grew while its slices were being planned")
    table = spark.createDataFrame(arrow_table, boundaries.schema).drop("_piled")
    return SliceBoundaries(
        table,
        most=pc.max(boundary_counts).as_py(),
        piled=pc.any(arrow_table["_piled"]).as_py(),
    )

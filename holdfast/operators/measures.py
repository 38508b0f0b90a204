"""Window measures that a `Timeline` computes over each key's ordered rows."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class Measure(ABC):
    """A window function that can be computed per slice and then combined across slices."""

    counts_copies = False
    looks_ahead = False

    def __init__(self, value: Column | str):
        self.value = F.col(value) if isinstance(value, str) else value

    def alone(self, window: WindowSpec) -> Column:
        """Compute the final result when one window partition contains all of a key's rows."""
        return self.within(window)

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Compute a row's partial result within its own slice."""

    @abstractmethod
    def summarize(self, sort_key: Column, descending: bool) -> Column:
        """Aggregate a slice into the summary that other slices need."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from the summaries of the key's other slices."""

    @abstractmethod
    def combine(self, local: Column, carried: Column) -> Column:
        """Combine the results of `within` and `carry`. The latter is null if there is nothing to carry over."""


class Previous(Measure):
    """The previous row's value (lag); null for a key's first row.

    Values are wrapped in a struct to distinguish a null value from a missing row.
    """

    offset = 1

    def alone(self, window):
        return F.lag(self.value, self.offset).over(window)

    def within(self, window):
        return F.lag(self._wrapped(), self.offset).over(window)

    def summarize(self, sort_key, descending):
        boundary_agg = F.max_by if (self.offset > 0) != descending else F.min_by
        return boundary_agg(self._wrapped(), sort_key)

    def carry(self, summary, slice_window):
        return F.lag(summary, self.offset).over(slice_window)

    def combine(self, local, carried):
        return F.coalesce(local, carried)["value"]

    def _wrapped(self):
        return F.struct(self.value.alias("value"))


class Following(Previous):
    """The next row's value (lead); null for a key's last row."""

    offset = -1
    looks_ahead = True


class Running(Measure):
    """A cumulative measure over a key's rows. The frame includes the current row unless `before` is set."""

    def __init__(self, value: Column | str, before: bool = False):
        super().__init__(value)
        self.before = before

    def _so_far(self, window: WindowSpec) -> WindowSpec:
        return (
            _preceding_rows_window(window)
            if self.before
            else window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )


class LastKnown(Running):
    """The most recent non-null value (forward fill)."""

    def within(self, window):
        return F.last(self.value, ignorenulls=True).over(self._so_far(window))

    def summarize(self, sort_key, descending):
        last_agg = F.min_by if descending else F.max_by
        return last_agg(self.value, F.when(self.value.isNotNull(), sort_key))

    def carry(self, summary, slice_window):
        return F.last(summary, ignorenulls=True).over(
            _preceding_rows_window(slice_window)
        )

    def combine(self, local, carried):
        return F.coalesce(local, carried)


class RunningSum(Running):
    """The cumulative sum, treating nulls as 0."""

    counts_copies = True

    def within(self, window):
        return F.coalesce(F.sum(self.value).over(self._so_far(window)), F.lit(0))

    def summarize(self, sort_key, descending):
        return F.sum(self.value)

    def carry(self, summary, slice_window):
        return F.sum(summary).over(_preceding_rows_window(slice_window))

    def combine(self, local, carried):
        return local + F.coalesce(carried, F.lit(0))


class RunningCount(RunningSum):
    """The cumulative row count, optionally restricted to rows that match `condition`."""

    def __init__(self, condition: Column | None = None):
        super().__init__(F.lit(1) if condition is None else condition.cast("int"))


class RunningMax(Running):
    """The cumulative maximum, ignoring nulls."""

    def within(self, window):
        return F.max(self.value).over(self._so_far(window))

    def summarize(self, sort_key, descending):
        return F.max(self.value)

    def carry(self, summary, slice_window):
        return F.max(summary).over(_preceding_rows_window(slice_window))

    def combine(self, local, carried):
        return F.greatest(local, carried)


class RunningMin(Running):
    """The cumulative minimum, ignoring nulls."""

    def within(self, window):
        return F.min(self.value).over(self._so_far(window))

    def summarize(self, sort_key, descending):
        return F.min(self.value)

    def carry(self, summary, slice_window):
        return F.min(summary).over(_preceding_rows_window(slice_window))

    def combine(self, local, carried):
        return F.least(local, carried)

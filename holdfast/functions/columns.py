"""Small helpers for naming and comparing columns."""

from collections.abc import Sequence

from pyspark.sql import Column

ColumnNames = str | Sequence[str]


def names(columns: ColumnNames) -> list[str]:
    """Normalize a column name or sequence of names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, equivalent to SQL `IS DISTINCT FROM`."""
    return ~left.eqNullSafe(right)

"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.catalog import Query, get_equivalent_sql
from holdfast.sources.inputs import SCHEMAS, table_location


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(table_location(data_dir, table_name)).create_view(
                table_name
            )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: Query, data_dir: str) -> int:
    """Assert that `df` has the schema and rows of the query's SQL, ignoring row order. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(get_equivalent_sql(query), data_dir)
    assert actual.column_names == expected.column_names
    assert [_type_name(field.type) for field in actual.schema] == [
        _type_name(field.type) for field in expected.schema
    ]
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    return actual.num_rows


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> list[int]:
    """Run the query and return the output row count of each Parquet scan. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan parquet" in leaf.nodeName()
    ]
    return [scan.metrics().apply("numOutputRows").value() for scan in scans]


def count_shuffled_rows(df: DataFrame, column: str = "") -> int:
    """Run the query and count shuffled rows, optionally only in shuffles involving `column`. AQE must be disabled."""

    def count_in_subtree(node) -> int:
        child_total = sum(
            count_in_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )
        if (
            node.nodeName() != "Exchange"
            or column not in node.schema().sql() + node.child().verboseString(100)
        ):
            return child_total
        return child_total + node.metrics().apply("shuffleRecordsWritten").value()

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_null_safe(tuple(row) for row in selected_df.collect())


def sort_null_safe(tuples) -> list[tuple]:
    """Sort tuples that may contain nulls, with nulls first."""
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _to_multiset(table: pa.Table) -> Counter:
    columns = [
        [_to_hashable(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return Counter(zip(*columns))


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value

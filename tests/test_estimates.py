"""Test that approximate queries stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from holdfast.jobs import approx_active_keys
from holdfast.operators import frequent_values
from holdfast.plans import approx_hot_keys, approx_renewal_gaps
from tests.comparison import rows, run_sql
from tests.fleet import generate_messy_fleet, write_tables


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request, spark, sample_dir, tmp_path):
    if request.param == "sample":
        return sample_dir(0.1)
    return write_tables(
        tmp_path, **(generate_messy_fleet(seed=3) if request.param == "messy" else {})
    )


def test_active_key_estimates_are_within_five_percent(spark, data_dir):
    paths = defaultdict(list)
    for change in run_sql("SELECT ts, path FROM kv_changes", data_dir).to_pylist():
        paths[change["ts"].date()].append(change["path"])
    estimates = rows(approx_active_keys(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (day, len(paths[day])) for day in sorted(paths)
    ]
    for day, _, *window_estimates in estimates:
        for estimate, window_days in zip(window_estimates, (1, 3, 10_000), strict=True):
            exact = len(
                {
                    path
                    for other_day in paths
                    if 0 <= (day - other_day).days < window_days
                    for path in paths[other_day]
                }
            )
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, data_dir):
    counts = Counter(
        run_sql("SELECT path FROM kv_changes", data_dir)["path"].to_pylist()
    )
    total = counts.total()
    reported = rows(approx_hot_keys(spark, data_dir))
    assert {row[0] for row in reported} >= {
        path for path, count in counts.items() if count >= 0.001 * total
    }
    for path, estimate, total_rows in reported:
        assert counts[path] >= 0.0005 * total >= abs(estimate - counts[path])
        assert total_rows == total


def test_detects_frequent_value_that_is_sparse_in_most_batches(spark):
    values = spark.range(200_000).selectExpr(
        "if(id % 2500 = 0 OR id BETWEEN 1 AND 120, -1, id) AS value"
    )
    [(value, estimate, _)] = rows(
        frequent_values(values, "value", share=0.001, error=0.0004)
    )
    assert value == -1 and 120 <= estimate <= 200


def test_renewal_percentiles_are_within_rank_error_bound(spark, data_dir):
    sql = "SELECT DISTINCT holder, ts FROM heartbeats WHERE ok AND op <> 'DESTROY' ORDER BY holder, ts"
    heartbeats = run_sql(sql, data_dir).to_pylist()
    gaps = defaultdict(list)
    for previous, current in zip(heartbeats, heartbeats[1:]):
        if previous["holder"] == current["holder"]:
            gaps[current["ts"].date()].append(
                (current["ts"] - previous["ts"]) // timedelta(microseconds=1)
            )
    estimates = rows(approx_renewal_gaps(spark, data_dir))
    assert [row[0] for row in estimates] == sorted(gaps)
    for day, count, over_ttl, max_gap, *percentiles in estimates:
        exact = sorted(gaps[day])
        assert (count, over_ttl, max_gap) == (
            len(exact),
            sum(gap > 10_000_000 for gap in exact),
            exact[-1],
        )
        for value, quantile in zip(percentiles, (0.5, 0.95, 0.99), strict=True):
            ranks = range(bisect_left(exact, value) + 1, bisect_right(exact, value) + 1)
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )

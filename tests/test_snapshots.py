"""Tests that snapshot upserts, prefix scans and pointer resolution shuffle and scan few rows."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from holdfast import plans
from holdfast.operators import merge, sieve
from holdfast.session import materialize
from holdfast.sources.snapshots import PAGE_ROWS, publish_snapshot, scan_prefix
from holdfast.sources.tables import Outputs
from tests.comparison import (
    get_final_plan,
    rows,
    count_scanned_rows,
    count_shuffled_rows,
)
from tests.fleet import create_df, write_tables


@pytest.fixture
def static(spark_with):
    """Return a session with AQE disabled and a broadcast threshold below the size of the test snapshots."""
    return spark_with(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "20000",
        }
    )


def create_unsorted_snapshot(spark, num_rows):
    columns = [
        "concat('folder', id % 100, '/', id) AS path",
        "string(id) AS value",
        "id AS modify_index",
    ]
    return spark.range(num_rows).selectExpr(*columns)


def create_write_requests(spark):
    writes = [
        (10**6 + n, f"folder{n % 8}/{n}", "new", n if n < 8 else 0) for n in range(10)
    ]
    return create_df(
        spark, "seq bigint, path string, value string, expected bigint", writes
    )


def test_small_upsert_does_not_shuffle_snapshot(static):
    snapshot_df = materialize(create_unsorted_snapshot(static, 50_000))
    merged_df = merge.upsert(
        snapshot_df, create_write_requests(static), "path", "seq", "modify_index"
    )
    assert count_shuffled_rows(merged_df, "path") <= 20
    assert rows(merged_df.groupBy("action").count()) == [
        ("INSERTED", 2),
        ("KEPT", 49_992),
        ("UPDATED", 8),
    ]


def test_conditional_upsert_does_not_shuffle_snapshot(static, monkeypatch):
    snapshot_df = materialize(create_unsorted_snapshot(static, 50_000))
    shuffled_counts = []

    def materialize_spy(df):
        shuffled_counts.append(count_shuffled_rows(df))
        return materialize(df)

    monkeypatch.setattr(merge, "materialize", materialize_spy)
    result = merge.upsert_if_version(
        snapshot_df,
        create_write_requests(static),
        "path",
        "seq",
        "expected",
        "modify_index",
    )
    assert sum(shuffled_counts) + count_shuffled_rows(result.snapshot) <= 200
    assert result.snapshot.where("value = 'new'").count() == 10


def test_large_upsert_does_not_shuffle_bucketed_snapshot(static, tmp_path):
    create_unsorted_snapshot(static, 50_000).write.bucketBy(3, "path").saveAsTable(
        "bucketed_dump", path=str(tmp_path / "dump")
    )
    updates_df = create_unsorted_snapshot(static, 10_000).withColumnRenamed(
        "modify_index", "seq"
    )
    merged_df = merge.upsert(
        static.table("bucketed_dump"), updates_df, "path", "seq", "modify_index"
    )
    assert "BroadcastHashJoin" not in get_final_plan(merged_df)
    # Each of the three joins shuffles the updates, but none shuffles the snapshot.
    assert count_shuffled_rows(merged_df.select("*")) == 3 * 10_000


def test_prefix_scan_prunes_row_groups_before_and_after_upsert(static, tmp_path):
    out = Outputs(static, str(tmp_path))
    snapshot_df = publish_snapshot(
        out, create_unsorted_snapshot(static, 400_000), new_ranges=True
    )
    footers = [
        pq.read_metadata(urlparse(file).path) for file in snapshot_df.inputFiles()
    ]
    path_stats = [
        footer.row_group(n).column(0).statistics
        for footer in footers
        for n in range(footer.num_row_groups)
    ]
    ranges = sorted((stats.min, stats.max) for stats in path_stats)
    assert len(ranges) >= 8 and all(
        prev[1] < curr[0] for prev, curr in zip(ranges, ranges[1:])
    )
    assert (
        4000
        <= sum(
            count_scanned_rows(scan_prefix(static, out.path("snapshot"), "folder1/"))
        )
        <= 4000 + 2 * PAGE_ROWS
    )

    publish_snapshot(
        out,
        merge.upsert(
            snapshot_df, create_write_requests(static), "path", "seq", "modify_index"
        ),
    )
    prefix_df = scan_prefix(static, out.path("snapshot"), "folder1/")
    assert sum(count_scanned_rows(prefix_df)) <= 4002 + 2 * PAGE_ROWS
    assert prefix_df.count() == 4001


@pytest.mark.parametrize(
    ("max_blocks", "most_passing"), [(1000, 5300), (80, 10_000), (1, 100_000)]
)
def test_key_prefilter_has_no_false_negatives_at_any_size(
    spark, max_blocks, most_passing
):
    keys_df = spark.range(100_000).selectExpr("id", "string(id) AS key")
    filtered_df = sieve(
        keys_df, keys_df.where("id % 20 = 0").select("key"), "key", max_blocks
    )
    assert (
        filtered_df.where("id % 20 = 0").count()
        == 5000
        <= filtered_df.count()
        <= most_passing
    )


def test_unreferenced_files_are_not_hashed_or_shuffled(spark_with, tmp_path):
    spark = spark_with(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    files = [
        {"file_path": f"vault://{file_id}", "content": b"x"} for file_id in range(5000)
    ]
    pointers = [
        {"path": str(file_id), "value": f"vault://{file_id}"}
        for file_id in range(4950, 5050)
    ]
    resolved_df = plans.resolve_payloads(
        spark, write_tables(tmp_path, stored_files=files, kv_snapshot=pointers)
    )
    assert 50 <= count_shuffled_rows(resolved_df, "payload_sha256") <= 70
    plan = get_final_plan(resolved_df)
    assert plan.index("sha2(content") < plan.index("LeftSemi")
    assert rows(resolved_df.groupBy("resolved").count()) == [(False, 50), (True, 50)]

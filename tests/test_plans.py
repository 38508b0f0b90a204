"""Tests that queries push down predicates, prune columns and avoid redundant scans."""

import pytest

from holdfast import plans
from holdfast.jobs.recovery import plan_failover
from holdfast.operators import cluster_layouts
from holdfast.operators.timeline import SLICE_ROWS_SETTING
from holdfast.plans.views import changes_after_snapshot
from holdfast.sources.inputs import read_table
from tests.comparison import get_final_plan


@pytest.fixture
def verbose(spark_with):
    return spark_with({"spark.sql.maxMetadataStringLength": "1000"})


def test_scan_prefix_pushes_down_filter_and_prunes_values_when_keys_only(
    verbose, sample_dir
):
    plan = get_final_plan(plans.scan_prefix(verbose, sample_dir(0.001), keys_only=True))
    assert "StringStartsWith(path,prod/)" in plan
    assert "ReadSchema: struct<path:string>" in plan


def test_scan_skips_changes_before_snapshot(spark_with, tmp_path):
    spark = spark_with({"spark.sql.adaptive.enabled": "false"})
    spark.range(800, numPartitions=8).toDF("seq").write.parquet(str(tmp_path / "log"))
    changes = changes_after_snapshot(
        spark.read.parquet(str(tmp_path / "log")), spark.range(700).toDF("modify_index")
    )
    assert len(changes.collect()) == 100
    scan = changes._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 100


@pytest.mark.parametrize(
    "query",
    [
        plans.retain_last_n,
        plans.expired_versions,
        plans.failover_rollback,
        plans.storage_accounting,
    ],
)
def test_metadata_queries_prune_payload_columns(verbose, sample_dir, query):
    plan = get_final_plan(query(verbose, sample_dir(0.001)))
    assert "operator_states" not in plan and "content" not in plan


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (plans.change_feed, "kv_changes"),
        (plans.key_value_history, "kv_changes"),
        (plans.assign_sequence, "counter_calls"),
        (plans.heartbeat_sessions, "heartbeats"),
    ],
)
def test_hot_key_slicing_does_not_rescan_source(spark_with, sample_dir, query, table):
    spark = spark_with(
        {SLICE_ROWS_SETTING: "20", "spark.sql.maxMetadataStringLength": "1000"}
    )
    plan = get_final_plan(query(spark, sample_dir(0.001)))
    assert "_slice" in plan and plan.count(f"/{table}.parquet") == 1


def test_failover_plan_scans_stored_files_once(spark_with, sample_dir):
    spark = spark_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    tables = ("kv_snapshot", "ha_clusters", "stored_files")
    snapshot, clusters, files = (
        read_table(spark, sample_dir(0.001), table) for table in tables
    )
    assert (
        get_final_plan(plan_failover(snapshot, cluster_layouts(clusters), files)).count(
            "/stored_files.parquet"
        )
        == 1
    )

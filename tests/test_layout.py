"""Tests for building and parsing store paths."""

from holdfast.operators import build_keys, cluster_layouts, parse_keys
from holdfast.sources.inputs import read_table
from tests.comparison import rows
from tests.fleet import JOB_A, create_df, generate_messy_fleet, write_tables


def test_paths_are_parsed_with_matching_layout(spark, tmp_path):
    clusters = [
        {"cluster_id": 2},
        {"cluster_id": 1, "root_path": "app/", "checkpoint_dir": "ab1"},
    ]
    layouts = cluster_layouts(
        read_table(spark, write_tables(tmp_path, ha_clusters=clusters), "ha_clusters")
    )
    invalid = (False, None, None, None, None, None)
    expected = {
        f"app/jobgraphs/{JOB_A}": (True, 1, "graph", None, JOB_A, None),
        f"app/checkpoints/{JOB_A}100": (True, 2, "checkpoint", None, JOB_A, 100),
        f"app/ab1{'7' * 32}70": (True, 1, "checkpoint", None, "7" * 32, 70),
        f"app/leader/{JOB_A}job_manager_lock": (
            True,
            1,
            "leader",
            "job_manager",
            JOB_A,
            None,
        ),
        "app/leader/dispatcher_lock": (True, 1, "leader", "dispatcher", None, None),
        "app/leader/job_manager_lock": invalid,
        f"app/checkpoints/{JOB_A}01": invalid,
        f"app/checkpoints/{JOB_A}": invalid,
        f"app/jobgraphs/{JOB_A}\n": invalid,
        f"App/jobgraphs/{JOB_A}": invalid,
    }
    parsed = parse_keys(create_df(spark, "path string", zip(expected)), layouts)
    assert {row[0]: row[1:] for row in rows(parsed)} == expected


def test_parse_and_build_keys_round_trip(spark, tmp_path):
    data_dir = write_tables(tmp_path, **generate_messy_fleet(seed=2))
    layouts = cluster_layouts(read_table(spark, data_dir, "ha_clusters"))
    records = parse_keys(read_table(spark, data_dir, "kv_snapshot"), layouts).where(
        "valid"
    )
    rebuilt = rows(
        build_keys(records.withColumnRenamed("path", "original"), layouts),
        "original",
        "path",
    )
    assert len(rebuilt) == records.count() > 50
    assert all(original == path for original, path in rebuilt)

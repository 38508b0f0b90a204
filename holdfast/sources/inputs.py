"""Schemas and readers for the twelve Parquet tables of recovery metadata from a fleet of job clusters.

Tables whose first column is `seq` are logs. `seq` defines the authoritative order and is comparable across tables;
rows in one log with the same `seq` are redelivered duplicates. `ts` is the event time and may not be monotonic.
All timestamps are UTC.
"""

from pyspark.sql import DataFrame, SparkSession

_LOG_BASE_SCHEMA = "seq bigint, ts timestamp_ntz"

SCHEMAS = {
    "ha_clusters": "cluster_id bigint, cluster_name string, root_path string, status_dir string, "
    "graph_dir string, counter_dir string, checkpoint_dir string, leader_dir string, storage_dir string, "
    "max_retained int",
    "job_catalog": "job_id string, cluster_id bigint, job_name string, submitted_at timestamp_ntz, "
    "restored_from string, last_status string",
    "graph_calls": f"{_LOG_BASE_SCHEMA}, job_id string, op string, graph binary",
    "status_calls": f"{_LOG_BASE_SCHEMA}, job_id string, op string, holder string",
    "counter_calls": f"{_LOG_BASE_SCHEMA}, job_id string, op string, set_to bigint, job_status string, token string",
    "completed_checkpoints": f"{_LOG_BASE_SCHEMA}, job_id string, checkpoint_id bigint, cluster_id bigint, token string, "
    "triggered_at timestamp_ntz, base_id bigint, state_bytes bigint, "
    "operator_states array<struct<operator_id: string, subtask_bytes: array<bigint>>>",
    "heartbeats": "holder string, ts timestamp_ntz, received_at timestamp_ntz, op string, ok boolean, "
    "rtt_ms int, cluster_id bigint, host string",
    "leader_log": f"{_LOG_BASE_SCHEMA}, received_at timestamp_ntz, resource string, holder string, token string, "
    "address string",
    "kv_changes": f"{_LOG_BASE_SCHEMA}, received_at timestamp_ntz, op string, path string, value string, holder string",
    "kv_snapshot": "path string, value string, modify_index bigint, holder string",
    "stored_files": "file_path string, kind string, written_at timestamp_ntz, size_bytes bigint, "
    "content binary, refs array<string>",
    "cas_requests": f"{_LOG_BASE_SCHEMA}, path string, value string, expected_index bigint, holder string",
}


def table_location(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in an input folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))

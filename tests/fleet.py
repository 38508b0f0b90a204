"""Small input tables for tests. All rows, including the corrupted ones, are synthetic.

`generate_messy_fleet` samples every value from a small pool, so that ties, nulls, duplicates, shared directories,
cycles and boundary values are common. It enforces only the constraints of the real tables: required columns are
non-null, unique columns are unique, and log rows with the same `seq` are exact duplicates.
"""

import os
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.operators.layout import DEFAULT_DIRS, DEFAULT_ROOT
from holdfast.sources.inputs import SCHEMAS

START = datetime(2025, 3, 3)
JOB_A, JOB_B, JOB_C = "a" * 32, "b" * 32, "c" * 32

Tables = Mapping[str, Sequence[Mapping]]


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def make_log_rows(*rows: Mapping, **defaults) -> list[dict]:
    """Build log rows. By default, `seq` starts at 1 and rows are one second apart with no ingestion delay."""
    log_rows = [
        {"seq": seq, "ts": at(seq), **defaults, **row}
        for seq, row in enumerate(rows, start=1)
    ]
    return [{"received_at": row["ts"], **row} for row in log_rows]


def make_heartbeats(holder: str, *seconds: float, **overrides) -> list[dict]:
    """Build heartbeat rows at the given times. They are successful renewals unless overridden."""
    return make_log_rows(
        *[{"ts": at(second)} for second in seconds],
        **{"holder": holder, "op": "RENEW", "ok": True} | overrides,
    )


def write_rows(file: Path, schema: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a single Parquet file. Columns missing from a row are null."""
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema))),
        file,
    )


def create_stream(
    spark: SparkSession, folder: Path, schema: str, batches: Sequence[Sequence[Mapping]]
) -> DataFrame:
    """Create a file stream that reads one batch per trigger. Existing batch files are not overwritten."""
    for batch_id, batch in enumerate(batches):
        if not (file := folder / f"{batch_id}.parquet").exists():
            write_rows(file, schema, batch)
            os.utime(file, (batch_id + 1, batch_id + 1))
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(folder))
    )


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", schema, tables.pop(name, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


def generate_messy_fleet(seed: int) -> Tables:
    """Generate all twelve input tables, with up to a few hundred rows each."""
    return _MessyFleetGenerator(seed).tables()


class _MessyFleetGenerator:
    JOBS = [
        JOB_A,
        JOB_B,
        JOB_C,
        "1" * 32,
        "0" * 31 + "7",
        "e" * 31 + "9",
        "A" * 32,
        "short",
        "",
    ]
    HOLDERS = ["h1", "h2", "h3", "H1", ""]
    TOKENS = ["t1", "t2", "t3", "t4", "", None]
    ROOTS = [
        None,
        None,
        "app/",
        "prod/",
        "prod/a/",
        "prod/a",
        "",
        "prod/ü 😀%_.(/",
        "app/jobgraphs/",
    ]
    DIRS = [None, None, None, None, "", "x/", "x/", "c1", "jobgraphs/"]
    STATUSES = [
        "FINISHED",
        "FAILED",
        "CANCELED",
        "SUSPENDED",
        "RUNNING",
        "finished",
        None,
    ]
    FILES = [
        f"vault://{prefix}f{i}"
        for prefix in ("s/", "s/t/", "s", "😀/", "ｚ/")
        for i in range(14)
    ]
    VALUES = [
        "RUNNING",
        "DONE",
        "PENDING",
        "0",
        "9",
        "012",
        "-1",
        "7\n",
        "9" * 19,
        "",
        None,
        "a b",
        'é\n"\\' * 40,
    ]
    # Midnights used as query cutoffs, and an hour that daylight saving time skips in North America.
    BURSTS = [datetime(2025, 3, day) for day in (5, 6, 7, 8)] + [
        datetime(2025, 3, 7, 23),
        datetime(2025, 3, 9, 2),
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> Tables:
        pick = self.pick
        jobs = self.JOBS
        holders = [*self.HOLDERS, None, None]
        clusters = [self.cluster(cluster_id) for cluster_id in (-1, *range(1, 12))]
        paths = sorted(
            {self.path(pick(clusters)) for _ in range(260)}
            | {"", "/", "prod/", "prod//", "Prod/a", "x"}
        )
        hot_paths = self.random.sample(paths, 8) + ["absent"]
        values = self.VALUES + self.random.sample(self.FILES, 25)
        snapshot = [
            {
                "path": path,
                "value": pick(values),
                "modify_index": self.random.randrange(200),
                "holder": pick(holders),
            }
            for path in paths
        ]
        index_by_path = {entry["path"]: entry["modify_index"] for entry in snapshot}
        catalog_job_ids = jobs[:-2] + [f"j{i}" for i in range(25)]

        def make_kv_change(seq):
            op = pick(["PUT", "CAS", "RELEASE", "DELETE", "DELETE", "delete"])
            value = pick(pick([values, ["", None, "v"]]))
            return {
                "op": op,
                "path": pick(pick([hot_paths, hot_paths, paths])),
                "value": value,
                "holder": pick(holders),
            }

        def make_cas_request(seq):
            path = pick(hot_paths[-3:])
            expected_index = pick(
                [None, 0, seq, index_by_path.get(path, 0), *range(seq - 5, seq)]
            )
            return {
                "path": path,
                "value": pick(values),
                "expected_index": expected_index,
                "holder": pick(holders),
            }

        def make_counter_call(seq):
            return {
                "job_id": pick(jobs[:5]),
                "op": pick(["NEXT"] * 8 + ["SET", "SET", "SHUTDOWN", "GET", "next"]),
                "set_to": pick([None, 0, 3, -2, 2**40]),
                "job_status": pick(self.STATUSES),
                "token": pick([*self.TOKENS, f"t{seq // 40}", f"t{seq // 25}"]),
            }

        def make_lock_state(seq):
            return {
                "resource": pick([*jobs[:4], "one/dispatcher", "short"]),
                "holder": pick([*holders, "h1", "h1", "h1"]),
                "token": pick([*self.TOKENS, "t1", "t1", "t1"]),
                "address": pick([None, "unknown", "Unknown", "", "node:1"]),
            }

        def make_status_call(seq):
            op = pick(["RUNNING"] * 6 + ["DONE", "DONE", "CLEAR", "GET", "done"])
            return {"job_id": pick(jobs[2:]), "op": op, "holder": pick(holders)}

        def make_graph_call(seq):
            op = pick(["PUT", "PUT", "REMOVE", "RELEASE", "put"])
            return {
                "job_id": pick(catalog_job_ids),
                "op": op,
                "graph": pick([None, b"", b"\x00\xff", b"plan"]),
            }

        return {
            "ha_clusters": clusters,
            "job_catalog": [
                self.job(job_id, catalog_job_ids) for job_id in catalog_job_ids
            ],
            "graph_calls": self.log(120, make_graph_call),
            "status_calls": self.log(250, make_status_call),
            "counter_calls": self.log(320, make_counter_call),
            "completed_checkpoints": self.log(130, self.checkpoint),
            "heartbeats": self.with_copies([self.heartbeat() for _ in range(420)]),
            "leader_log": self.log(280, make_lock_state),
            "kv_changes": self.log(360, make_kv_change),
            "kv_snapshot": snapshot,
            "stored_files": [
                self.file(path) for path in self.random.sample(self.FILES, 60)
            ],
            "cas_requests": self.log(340, make_cas_request),
        }

    def log(self, num_rows: int, make_payload) -> list[dict]:
        """Generate log rows whose timestamps mostly increase with `seq`."""
        rows = []
        for seq in self.random.sample(range(400), num_rows):
            burst_index, offset = divmod(seq * len(self.BURSTS), 400)
            in_order_ts = sorted(self.BURSTS)[burst_index] + timedelta(
                seconds=5 * (offset // 16) - 60
            )
            rows.append(
                {
                    "seq": seq,
                    **self.times(self.pick([in_order_ts] * 5 + [self.time()])),
                    **make_payload(seq),
                }
            )
        return self.with_copies(rows)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def time(self) -> datetime:
        offset = timedelta(
            seconds=5 * self.random.randrange(-13, 14),
            microseconds=self.pick([0, 0, 0, 0, 1, -1]),
        )
        return self.pick(self.BURSTS) + offset

    def times(self, ts: datetime) -> dict:
        delay = self.pick([0] * 8 + [1, 5, 20, 600, -600, 600.000001, -601, 86_400])
        return {"ts": ts, "received_at": ts + timedelta(seconds=delay)}

    def cluster(self, cluster_id: int) -> dict:
        return {
            "cluster_id": cluster_id,
            "root_path": self.pick(self.ROOTS),
            **{f"{kind}_dir": self.pick(self.DIRS) for kind in DEFAULT_DIRS},
            "storage_dir": self.pick(
                [
                    None,
                    "",
                    "vault://s",
                    "vault://s/",
                    "vault://s/t/",
                    "vault://s/f1",
                    "vault://😀",
                ]
            ),
            "max_retained": self.pick([None, -1, 0, 1, 2, 3, 5000]),
        }

    def path(self, cluster: Mapping) -> str:
        kind = self.pick([*DEFAULT_DIRS, "checkpoint", "graph"])
        root = cluster["root_path"]
        directory = cluster[f"{kind}_dir"]
        prefix = (DEFAULT_ROOT if root is None else root) + (
            DEFAULT_DIRS[kind] if directory is None else directory
        )
        name = self.pick(self.JOBS)
        if kind == "checkpoint":
            name += self.pick(
                ["0", "1", "9", "10", "11", "95", "100", "07", "9" * 18, "1" * 19, "٣"]
            )
        if kind == "leader":
            name = (
                self.pick(
                    [
                        name + "job_manager",
                        "dispatcher",
                        "rest_server",
                        "resource_manager",
                        "other",
                    ]
                )
                + "_lock"
            )
        return prefix + name + self.pick([""] * 15 + ["\n", "/", " "])

    def job(self, job_id: str, catalog_job_ids: list[str]) -> dict:
        return {
            "job_id": job_id,
            "cluster_id": self.random.randrange(13),
            "submitted_at": self.time(),
            "restored_from": self.pick(
                [*catalog_job_ids, None, None, None, "gone", job_id]
            ),
            "last_status": self.pick(self.STATUSES),
        }

    def checkpoint(self, seq: int) -> dict:
        checkpoint_id = self.pick(
            [seq // 25, seq // 25, self.random.randrange(-2, 20), 2**33]
        )
        sizes = [None, [], [None], [0, 0], [5, None, 5], [1, 900]]
        operators = [
            None,
            *(
                {"operator_id": self.pick(["op", None]), "subtask_bytes": size}
                for size in sizes
            ),
        ]
        return {
            "job_id": self.pick(self.JOBS[1:]),
            "checkpoint_id": checkpoint_id,
            "cluster_id": self.pick([None, 1, 2]),
            "token": self.pick([*self.TOKENS, "t1", "t1"]),
            "triggered_at": self.time(),
            "base_id": self.pick(
                [
                    None,
                    checkpoint_id + 1,
                    checkpoint_id,
                    *[checkpoint_id - 1] * 5,
                    checkpoint_id - 2,
                ]
            ),
            "state_bytes": self.pick([None, 0, 7, -3, 2**35]),
            "operator_states": self.pick(
                [None, [], *[self.random.sample(operators, 3)] * 4]
            ),
        }

    def heartbeat(self) -> dict:
        cluster_id = self.pick([1, 1, 2, self.random.randrange(60)])
        return {
            "holder": self.pick(self.HOLDERS[:4]),
            **self.times(self.time()),
            "op": self.pick(["RENEW"] * 6 + ["CREATE", "DESTROY", "destroy"]),
            "ok": self.random.random() < 0.9,
            "rtt_ms": self.pick([None, -1, 0, 4, 900]),
            "cluster_id": self.pick([cluster_id] * 9 + [None]),
            "host": self.pick(
                [
                    None,
                    f"n{cluster_id}",
                    f"n{cluster_id}",
                    f"n{cluster_id + 1}",
                    f"N{cluster_id}",
                ]
            ),
        }

    def file(self, path: str) -> dict:
        prev_path = self.FILES[self.FILES.index(path) - 1]
        return {
            "file_path": path,
            "kind": self.pick(["graph", "checkpoint", "checkpoint", "state", "Graph"]),
            "written_at": self.pick([self.time(), at(0), at(0)]),
            "size_bytes": self.pick([0, 10, 2**34]),
            "content": self.pick(
                [None, b"", path.encode(), path.encode(), path.encode()]
            ),
            "refs": self.pick(
                [
                    None,
                    [],
                    [path],
                    *[[prev_path]] * 4,
                    [prev_path, None, prev_path, self.pick(self.FILES)],
                ]
            ),
        }

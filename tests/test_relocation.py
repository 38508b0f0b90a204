"""Tests for storage relocation: path rewriting, write ordering and reference validation."""

import pytest

from holdfast import jobs
from holdfast.errors import ValidationError
from holdfast.jobs import relocation
from tests.comparison import rows
from tests.fleet import write_tables
from tests.interruption import Stopped, stop_at

CLUSTERS = [
    {"cluster_id": n, "storage_dir": folder}
    for n, folder in enumerate(["", "s/", "s/%/", "s/%/", None])
]
FILES = [
    {
        "file_path": "s/a",
        "content": b"",
        "refs": ["s/%/b", None, "s/lost", "other", "s/%/b"],
    },
    {"file_path": "s/%/b", "refs": []},
    {"file_path": "other"},
]
ENTRIES = [
    {"path": str(n), "value": value}
    for n, value in enumerate(["s/a", "s/a", "s/lost", None])
]


def test_relocation_interrupted_between_writes_resumes_without_duplicating_files(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path, ha_clusters=CLUSTERS, stored_files=FILES, kv_snapshot=ENTRIES
    )
    with stop_at("snapshot"), pytest.raises(Stopped):
        jobs.storage_relocation_run(spark, data_dir, out.location)
    assert out.table("files").exists() and not out.table("snapshot").exists()
    assert rows(
        jobs.storage_relocation_run(spark, data_dir, out.location).drop(
            "content_sha256"
        )
    ) == [
        ("other", None, "other", None, 0),
        ("s/%/b", 2, "depot://2/b", [], 0),
        (
            "s/a",
            1,
            "depot://1/a",
            ["depot://2/b", None, "s/lost", "other", "depot://2/b"],
            2,
        ),
    ]
    assert rows(out.table("snapshot").read(), "value") == [
        (None,),
        ("depot://1/a",),
        ("depot://1/a",),
        ("s/lost",),
    ]
    assert len(out.table("files").labels()) == 1
    second_relocation = jobs.storage_relocation_run(
        spark, data_dir, out.location, root="cold://"
    )
    assert rows(second_relocation.where("pointers > 0"), "new_path") == [
        ("cold://1/a",)
    ]


def test_relocation_raises_when_it_breaks_a_reference(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(relocation, "follow_moves", lambda df, column, moves: df)
    with pytest.raises(ValidationError, match="broke a link"):
        jobs.storage_relocation_run(
            spark, write_tables(tmp_path, ha_clusters=CLUSTERS, stored_files=FILES)
        )

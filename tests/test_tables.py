"""Tests for output tables, scratch space and backups."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from holdfast.errors import ValidationError
from holdfast.session import (
    materialize,
    materialize_and_clean_up,
    release,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from holdfast.sources import tables
from holdfast.sources.backup import read_backup, write_backup
from holdfast.sources.folders import Folder
from holdfast.sources.inputs import SCHEMAS
from holdfast.sources.payloads import PayloadStore, write_with_manifest
from tests.comparison import rows, count_scanned_rows
from tests.fleet import create_df
from tests.interruption import Stopped, stop_at


def entries(spark, *pairs):
    return create_df(spark, "key string, version int", pairs)


def test_labelled_append_is_idempotent_and_replace_supersedes_earlier_writes(
    spark, out
):
    out.table("t").append(entries(spark, ("a", 1)), "monday")
    out.table("t").append(entries(spark, ("a", 2)), "monday")
    out.table("t").append(entries(spark, ("b", 1)), "tuesday")
    assert rows(out.table("t").read()) == [("a", 1), ("b", 1)]
    out.table("t").replace(out.table("t").read().where("key = 'b'"))
    assert rows(out.table("t").read()) == [("b", 1)]
    assert len(out.table("t").unused_folders()) == 2


def test_interrupted_write_leaves_table_unchanged(spark, out):
    out.publish("t", entries(spark, ("a", 1)))
    with stop_at("t"), pytest.raises(Stopped):
        out.publish("t", entries(spark, ("a", 2)))
    assert rows(out.table("t").read()) == [("a", 1)]


def test_reading_missing_table_fails_unless_schema_is_given(out):
    assert rows(out.table("t").read(like="key string")) == []
    with pytest.raises(FileNotFoundError):
        out.table("t").read()


def test_merges_keep_highest_version_through_compaction(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "MERGES_PER_COMPACTION", 2)
    for pair in [("a", 5), ("b", 1), ("a", 3), ("b", 2), ("b", 2)]:
        out.keyed_table("t", "key", "version").merge(entries(spark, pair))
    assert rows(out.keyed_table("t", "key", "version").read()) == [("a", 5), ("b", 2)]
    assert out.table("t").read().count() == 2


def test_point_lookup_scans_only_page_containing_its_bucket(spark_with, tmp_path):
    spark = spark_with({"spark.sql.adaptive.enabled": "false"})
    table = tables.KeyedTable(spark, str(tmp_path), "key", "version")
    table.merge(
        spark.range(200_000, numPartitions=1).selectExpr(
            "string(id) AS key", "1 AS version"
        )
    )
    result_df = table.read_keys(entries(spark, ("77", 0)))
    assert 0 < sum(count_scanned_rows(result_df)) <= 4000
    assert rows(result_df) == [("77", 1)]


def test_small_merges_are_compacted_without_rewriting_large_merge(
    spark, out, monkeypatch
):
    monkeypatch.setattr(tables, "MERGES_PER_COMPACTION", 3)
    table = out.keyed_table("t", "key", "version")
    table.merge(spark.range(100_000).selectExpr("string(id) AS key", "0 AS version"))
    [large_folder] = table.folders()
    for version in range(1, 9):
        table.merge(entries(spark, ("7", version)))
    assert table.folders()[0] == large_folder and len(table.folders()) <= 4
    assert rows(
        out.keyed_table("t", "key", "version").read().groupBy("version").count()
    ) == [(0, 99_999), (8, 1)]


def test_compacting_appends_preserve_all_rows_and_labels(spark, out, monkeypatch):
    monkeypatch.setattr(tables, "MERGES_PER_COMPACTION", 2)
    for version in [*range(12), 1]:
        out.table("t").append_compacting(
            entries(spark, ("a", version)), f"batch-{version}"
        )
    assert rows(out.table("t").read(), "version") == [
        (version,) for version in range(12)
    ]
    assert len(out.table("t").folders()) <= 4


def test_eviction_rewrites_payloads_only_when_folder_is_mostly_unreferenced(spark, out):
    def write_filtered(condition):
        store = write_with_manifest(
            source_df.where(condition), "id", ["body"], out.location
        )
        assert (
            rows(store.payloads.read(), "body")
            == rows(store.read(), "body")
            == rows(source_df.where(condition), "body")
        )
        return spark.read.parquet(f"{store.payloads.location}/data/*").count(), len(
            store.payloads.unused_folders()
        )

    source_df = spark.range(1000).selectExpr("id", "binary(string(id)) AS body")
    assert write_filtered("true") == write_filtered("id != 5") == (1000, 0)
    assert write_filtered("true") == (1001, 0)
    assert write_filtered("id < 100") == (1001 + 99, 1)


def test_interrupted_payload_compaction_leaves_no_dangling_pointers(spark, out):
    source_df = spark.range(10).selectExpr("id", "id AS body")
    write_with_manifest(source_df, "id", ["body"], out.location)
    with stop_at("payloads", write=2), pytest.raises(Stopped):
        write_with_manifest(source_df.where("id < 2"), "id", ["body"], out.location)
    assert rows(PayloadStore(spark, out.location).read(), "id", "body") == [
        (0, 0),
        (1, 1),
    ]
    assert rows(
        write_with_manifest(
            source_df.where("id < 2"), "id", ["body"], out.location
        ).read(),
        "body",
    ) == [(0,), (1,)]


def test_payloads_are_deduplicated_across_writes(spark, out):
    source_df = create_df(
        spark, "key string, body binary", [("a", b"same"), ("b", b"same"), ("c", None)]
    )
    write_with_manifest(source_df, "key", ["body"], out.location)
    store = write_with_manifest(
        source_df.where("key != 'a'"), "key", ["body"], out.location
    )
    assert rows(store.read(), "key", "body") == [("b", b"same"), ("c", None)]
    assert store.manifest.read().columns == [
        "key",
        "payload_id",
        "data_file",
        "checksum",
    ]
    assert store.payloads.read().count() == 2


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_folder = Folder(spark, create_scratch_folder(spark))
        scoped_folder.touch("file")
        assert scoped_folder.location.startswith(get_shared_folder(spark))
    assert scoped_folder.names() == []
    assert outer_df.count() == 3


def test_release_deletes_files_only_for_materialized_dataframe(spark):
    materialized_df = materialize(spark.range(3))
    folder = Folder(spark, materialized_df.inputFiles()[0].rpartition("/")[0])
    release(spark.read.parquet(folder.location))
    assert folder.names()
    release(materialized_df)
    assert not folder.names()


def test_result_is_readable_after_intermediate_data_is_cleaned_up(spark):
    folders = []

    def double_ids(df):
        intermediate_df = materialize(df)
        folders.append(
            Folder(spark, intermediate_df.inputFiles()[0].rpartition("/")[0])
        )
        return intermediate_df.selectExpr("2 * id AS id")

    assert rows(materialize_and_clean_up(double_ids, spark.range(2))) == [(0,), (2,)]
    assert not folders[0].names()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.fixture
def backup(spark, tmp_path):
    """Write a two-entry backup and return its location and the path to its JSON Lines file."""
    snapshot_df = create_df(
        spark,
        SCHEMAS["kv_snapshot"],
        [("a", "long\r\n" * 50, 1, None), ("b", None, 2, "")],
    )
    write_backup(snapshot_df.coalesce(1), str(tmp_path / "backup"))
    [data_file] = (tmp_path / "backup" / "entries").glob("part-*")
    # Rename the file to bypass Hadoop's checksum verification so tests can edit it.
    return str(tmp_path / "backup"), Path(data_file).rename(
        data_file.with_name("lines.json")
    )


def test_malformed_backup_lines_are_quarantined(spark, out, backup):
    location, data_file = backup
    # Simulate corruption: malformed JSON, invalid Base64 and invalid UTF-8.
    malformed_lines = [
        '{"path": ',
        *[
            f'{{"path": "c", "modify_index": 3, "value_base64": "{text}"}}'
            for text in ("*", "/w==")
        ],
    ]
    data_file.write_text(data_file.read_text() + "\n".join(malformed_lines))
    assert rows(read_backup(spark, location, out.table("bad")), "path", "value") == [
        ("a", "long\r\n" * 50),
        ("b", None),
    ]
    assert rows(out.table("bad").read(), "problem") == [
        ("UNDECODABLE",),
        ("UNDECODABLE",),
        ("UNPARSABLE",),
    ]


@pytest.mark.parametrize(
    "damage",
    [lambda text: text.split("\n")[0], lambda text: text.replace('"a"', '"z"')],
)
def test_rejects_backup_with_missing_or_modified_line(spark, out, backup, damage):
    location, data_file = backup
    data_file.write_text(damage(data_file.read_text()))
    with pytest.raises(ValidationError, match="incomplete"):
        read_backup(spark, location, out.table("bad"))


def test_rejects_backup_without_summary(spark, out, tmp_path):
    spark.range(1).write.json(str(tmp_path / "unfinished" / "entries"))
    with pytest.raises(ValidationError, match="never finished"):
        read_backup(spark, str(tmp_path / "unfinished"), out.table("bad"))

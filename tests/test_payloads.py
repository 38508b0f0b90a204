"""Tests for payload pointers (file and checksum): corruption isolation, scrub reports and shuffle on write."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from holdfast.cli import main
from holdfast.errors import ValidationError
from holdfast.jobs.archive import archive_checkpoints, heal_archive, scrub_archive
from holdfast.sources.inputs import read_table
from holdfast.sources.payloads import (
    BAD_CHECKSUM,
    MISSING_FILE,
    MISSING_PAYLOAD,
    PayloadStore,
    compute_checksum,
    write_with_manifest,
)
from tests.comparison import rows, count_shuffled_rows
from tests.damage import data_file, garble, rewrite_file, truncate
from tests.fleet import create_df, make_log_rows, write_tables
from tests.interruption import Stopped, stop_at


def create_wide_rows(spark, num_rows=300):
    return spark.range(num_rows, numPartitions=3).selectExpr(
        "id", "sha2(string(id), 512) AS body"
    )


@pytest.mark.parametrize(
    ("damage", "problem"),
    [
        (garble, MISSING_PAYLOAD),
        (truncate, MISSING_PAYLOAD),
        (Path.unlink, MISSING_FILE),
    ],
)
def test_corrupt_or_missing_file_affects_only_its_own_pointers(
    spark, out, damage, problem
):
    source_df = create_wide_rows(spark)
    damage(
        data_file(
            write_with_manifest(source_df, "id", ["body"], out.location), "id = 0"
        )
    )
    store = PayloadStore(spark, out.location)
    expected = [
        (n, None, problem) if n < 100 else (n, body, None)
        for n, body in rows(source_df)
    ]
    assert rows(store.read(), "id", "body", "problem") == expected
    assert store.read("id >= 100", strict=True).count() == 200
    with pytest.raises(ValidationError, match=problem):
        store.read(strict=True)


def test_point_lookup_reads_one_file_and_rewrite_restores_missing_file(spark, out):
    store = write_with_manifest(create_wide_rows(spark), "id", ["body"], out.location)
    assert (
        len(
            [
                file
                for file in store.read("id = 250").inputFiles()
                if "/payloads/data/" in file
            ]
        )
        == 1
    )
    data_file(store, "id = 250").unlink()
    repaired_store = write_with_manifest(
        create_wide_rows(spark), "id", ["body"], out.location
    )
    assert rows(repaired_store.read(strict=True), "id", "body") == rows(
        create_wide_rows(spark)
    )
    assert repaired_store.payloads.read().count() == 300


def test_referenced_folder_stays_in_use_while_temporarily_unreadable(spark, out):
    store = write_with_manifest(create_wide_rows(spark), "id", ["body"], out.location)
    file = data_file(store, "id = 0")
    content = file.read_bytes()
    truncate(file)
    store.withdraw(store.manifest.read().where("id > 0"))
    file.write_bytes(content)
    assert store.payloads.unused_folders() == []
    assert rows(store.read(strict=True), "id", "body") == rows(
        create_wide_rows(spark, 1)
    )


def test_payloads_are_written_once_and_only_duplicates_are_shuffled(
    spark_with, out, monkeypatch
):
    spark = spark_with({"spark.sql.adaptive.enabled": "false"})
    original_write = DataFrameWriter.parquet
    write_stats = []

    def record_write(writer, path, **options):
        if "body" in writer._df.columns:
            write_stats.append(
                (writer._df.count(), count_shuffled_rows(writer._df, "body"))
            )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    write_with_manifest(
        create_wide_rows(spark).union(create_wide_rows(spark, 5)),
        "id",
        ["body"],
        out.location,
    )
    store = write_with_manifest(
        create_wide_rows(spark, 320), "id", ["body"], out.location
    )
    assert [counts for counts in write_stats if any(counts)] == [(300, 10), (20, 0)]
    assert rows(store.read(), "id", "body") == rows(create_wide_rows(spark, 320))


def test_checksum_distinguishes_null_from_empty_and_ignores_time_zone(
    spark, slicing_spark
):
    def collect_checksums(session):
        arrays_df = create_df(
            session,
            "sizes array<int>",
            [(None,), ([],), ([None],), ([None, None],), ([0],)],
        )
        return rows(
            arrays_df.withColumn("time", F.timestamp_seconds(F.lit(0))).select(
                compute_checksum(["sizes", "time"])
            )
        )

    assert len(set(collect_checksums(spark))) == 5 and collect_checksums(
        spark
    ) == collect_checksums(slicing_spark)


def test_scrub_isolates_corruption_per_job_even_with_identical_payloads(
    spark, tmp_path, out
):
    log_rows = make_log_rows(
        *[
            {"job_id": job, "checkpoint_id": number}
            for job in "abc"
            for number in (9, 10)
        ]
    )
    completed = read_table(
        spark,
        write_tables(tmp_path, completed_checkpoints=log_rows),
        "completed_checkpoints",
    )
    archive = archive_checkpoints(completed, str(tmp_path / "archive"))
    [(_, missing_id), (_, corrupt_id)] = rows(
        archive.manifest.read().where("seq IN (1, 4)"), "seq", "payload_id"
    )

    def corrupt_payloads(payloads):
        remaining = [
            payload for payload in payloads if payload["payload_id"] != missing_id
        ]
        return [
            (
                payload | {"operator_states": []}
                if payload["payload_id"] == corrupt_id
                else payload
            )
            for payload in remaining
        ]

    assert scrub_archive(spark, str(tmp_path / "archive"), strict=True).count() == 3
    rewrite_file(data_file(archive, "seq = 1"), corrupt_payloads)
    assert rows(scrub_archive(spark, str(tmp_path / "archive"))) == [
        ("a", 1, [9], [], None, None),
        ("b", 1, [], [10], None, None),
        ("c", 2, [], [], 10, None),
    ]
    assert (
        main(
            [
                "scrub_archive",
                "--input",
                str(tmp_path / "archive"),
                "--output",
                out.location,
                "--strict",
            ]
        )
        == 1
    )
    assert rows(out.table("quarantine").read(), "seq", "problem") == [
        (1, MISSING_PAYLOAD),
        (4, BAD_CHECKSUM),
    ]


def test_heal_copies_only_valid_replica_payloads_and_resumes_after_interruption(
    spark, tmp_path
):
    source_df = create_wide_rows(spark)
    store, replica = (
        write_with_manifest(source_df, "id", ["body"], str(tmp_path / name))
        for name in ("store", "replica")
    )
    body_by_id = dict(rows(source_df))

    def make_corruptor(*ids):
        return lambda payloads: [
            p | {"body": "other"} if p["body"] in map(body_by_id.get, ids) else p
            for p in payloads
        ]

    data_file(store, "id = 250").unlink()
    rewrite_file(data_file(store, "id = 0"), make_corruptor(0, 1))
    rewrite_file(data_file(replica, "id = 0"), make_corruptor(1, 2))
    with stop_at("store/manifest"), pytest.raises(Stopped):
        store.heal(replica.payloads.read())

    store = PayloadStore(spark, str(tmp_path / "store"))
    outcomes = rows(store.heal(replica.payloads.read()), "id", "problem", "healed")
    restored = [(n, MISSING_FILE, True) for n in range(200, 300)]
    assert outcomes == [(0, BAD_CHECKSUM, True), (1, BAD_CHECKSUM, False), *restored]
    assert rows(store.heal(source_df.union(source_df), "id"), "id", "healed") == [
        (1, True)
    ]
    assert rows(store.read(strict=True), "id", "body") == rows(source_df)
    assert store.payloads.read().count() == 300


def test_heal_reports_checkpoints_missing_from_log(spark, tmp_path, out):
    log_rows = make_log_rows(
        *[
            {"job_id": job, "checkpoint_id": number}
            for job in "ab"
            for number in (9, 10)
        ],
        state_bytes=5
    )
    full_log = read_table(
        spark,
        write_tables(tmp_path / "whole", completed_checkpoints=log_rows),
        "completed_checkpoints",
    )
    truncate(data_file(archive_checkpoints(full_log, out.path("archive")), "seq = 1"))
    recent_dir = write_tables(tmp_path / "recent", completed_checkpoints=log_rows[1:])
    assert rows(heal_archive(spark, recent_dir, out.location)) == [
        ("a", [10], 5, [9], False),
        ("b", [9, 10], 10, [], True),
    ]
    assert (
        main(
            [
                "heal_archive",
                "--input",
                recent_dir,
                "--output",
                out.location,
                "--strict",
            ]
        )
        == 1
    )

"""Integration tests for the corpus pipeline stages. The low-quality text and the email address are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from holdfast.llm.queries import read_corpus
from holdfast.llm.tokens import Tokenizer
from holdfast.session import materialize
from tests.comparison import sort_null_safe, rows
from tests.fleet import write_rows
from tests.interruption import Stopped, stop_at
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def folder(spark, tmp_path):
    def write_corpus(docs):
        write_rows(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, docs)
        write_rows(
            tmp_path / "labels.parquet", "doc_id bigint, quality int, toxic int", []
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean_docs = [
        {"doc_id": n, "text": generate_prose(n), "source": "big" if n > 3 else None}
        for n in range(20)
    ]
    pii_doc = {
        "doc_id": None,
        "text": f"{generate_prose(50)} Ask kim@mail.example first.",
        "source": "small",
    }
    docs_to_drop = [
        clean_docs[1],
        {"doc_id": 30, "text": generate_prose(2) + " Also this."},
        {"doc_id": 31, "text": " | ".join(generate_prose(31).split())},
        *[{"doc_id": 32, "text": text} for text in EDGE_CASE_TEXTS],
    ]
    data_dir = folder([*clean_docs, pii_doc, *docs_to_drop])
    results = [with_conflicting_columns(read_corpus(spark, data_dir))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    input_df, filtered_df, deduped_df, masked_df, mixed_df, packed_df = results

    assert (
        filtered_df.dtypes
        == deduped_df.dtypes
        == masked_df.dtypes
        == mixed_df.dtypes
        == input_df.dtypes
    )
    assert rows(filtered_df, "doc_id") == [
        (n,) for n in (None, 0, 1, *range(1, 20), 30)
    ]
    assert rows(deduped_df, "doc_id") == [(n,) for n in (None, *range(20))]
    expected = [
        (None, f"{generate_prose(50)} Ask [EMAIL] first."),
        *[(n, generate_prose(n)) for n in range(20)],
    ]
    assert rows(masked_df, "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected
    ]
    source_counts = Counter(source for (source,) in rows(mixed_df, "source"))
    assert (source_counts["small"], source_counts[None]) == (3, 12) and source_counts[
        "big"
    ] in (5, 6)
    decode = Tokenizer().encoding.decode
    assert sorted(decode(row.token_ids[:-1]) for row in packed_df.collect()) == [
        text for (text,) in rows(mixed_df, "text")
    ]


def test_each_stage_handles_null_empty_long_tied_and_duplicate_rows(spark, folder):
    long_text = generate_prose(1, 60_000)
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, long_text),
        (11, generate_prose(2)),
        (11, generate_prose(2)),
        (None, generate_prose(2)),
        (11, generate_prose(3)),
    ]
    data_dir = folder([{"doc_id": doc_id, "text": text} for doc_id, text in records])
    docs = with_conflicting_columns(read_corpus(spark, data_dir))
    filtered_df, deduped_df, masked_df, mixed_df, packed_df = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert rows(filtered_df, "doc_id", "text") == sort_null_safe(
        records[len(EDGE_CASE_TEXTS) :]
    )
    assert rows(deduped_df, "doc_id") == [(n,) for n in (0, 3, 4, 5, 6, 10, 11, 11)]
    assert (
        rows(masked_df, "doc_id", "text")
        == rows(mixed_df, "doc_id", "text")
        == sort_null_safe(records)
    )
    encode = Tokenizer().encoding.encode_ordinary
    assert packed_df.groupBy().sum("n_tokens").first()[0] == sum(
        len(encode(text or "")) + 1 for _, text in records
    )


def test_upsampled_copies_are_spread_across_batches(spark, folder):
    data_dir = folder(
        [{"doc_id": n // 3, "text": generate_prose(n // 3, 400)} for n in range(1800)]
    )
    packed_df = corpus_pipeline.pack_batches(
        spark, read_corpus(spark, data_dir), data_dir
    )
    positions = rows(packed_df, "doc_id", "batch", "place")
    same_batch_gaps = [
        curr[2] - prev[2]
        for prev, curr in zip(positions, positions[1:])
        if prev[:2] == curr[:2]
    ]
    assert len(same_batch_gaps) < 0.75 * 1200 and same_batch_gaps.count(1) < 0.1 * 1200


def test_resumed_run_skips_completed_stages(spark, folder, out, monkeypatch):
    def make_drop_stage(doc_id):
        return lambda spark, docs, sf_dir: calls.append(doc_id) or docs.where(
            f"doc_id != {doc_id}"
        )

    calls = []
    data_dir = folder([{"doc_id": n} for n in range(4)])
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(f"drop{doc_id}", make_drop_stage(doc_id)) for doc_id in range(3)],
    )
    with stop_at("drop1"), pytest.raises(Stopped):
        corpus_pipeline.run(spark, data_dir, out.location)
    assert rows(corpus_pipeline.run(spark, data_dir, out.location), "doc_id") == [(3,)]
    assert calls == [0, 1, 1, 2]


def test_cli_writes_empty_table_for_empty_corpus(spark, folder, out):
    corpus_pipeline.main(["--input", folder([]), "--output", out.location])
    output_df = spark.read.parquet(out.location)
    assert output_df.columns == [
        "doc_id",
        "part",
        "token_ids",
        "n_tokens",
        "padded_length",
        "batch",
        "place",
    ]
    assert output_df.isEmpty()

"""Tests for substring deduplication against a brute-force set of windows, and for suffix sorting against `sorted`."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam

from holdfast.llm import queries, repeats
from holdfast.llm.repeats import drop_repeats, remove_repeats
from holdfast.llm.suffix_sort import rank_suffixes
from tests.comparison import sort_null_safe, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_prose,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def brute_force_remove_repeats(texts, length=100):
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def collect_outcomes(df):
    return [
        ([tuple(span) for span in row.removed], bytes(row.remainder))
        for row in df.sort("doc_id").collect()
    ]


def make_overlapping_texts(seed):
    """Build texts from slices of a few passages, with many matches on either side of the minimum repeat length."""
    rng = random.Random(seed)
    passages = [generate_prose(i, 60) + "é😀" for i in range(4)] + [
        "ab" * 150,
        "z" * 300,
    ]

    def sample_slice():
        start = rng.randrange(30)
        return rng.choice(passages)[
            start : start + rng.choice([31, 32, 40, 98, 99, 100, 101, 250])
        ]

    return [
        rng.choice(["", "|", "#!"]).join(
            sample_slice() for _ in range(rng.randrange(6))
        )
        for _ in range(150)
    ]


@pytest.mark.parametrize("depth", [8, 24, 27, 100])
@pytest.mark.parametrize("odds", [2, 60])
def test_suffix_ranks_match_comparison_sort(depth, odds):
    rng = np.random.default_rng(depth)
    data = np.where(
        rng.integers(odds, size=3000) == 0, rng.choice([0, 255], 3000), 7
    ).astype(np.uint8)
    starts = rng.permutation(len(data) - depth + 1)
    buckets = np.sort(rng.integers(4, size=len(starts)))
    keys = [
        (bucket, data[start : start + depth].tobytes())
        for bucket, start in zip(buckets, starts)
    ]
    ranks = {key: rank for rank, key in reversed(list(enumerate(sorted(keys))))}
    assert rank_suffixes(data, starts, buckets, depth).tolist() == [
        ranks[key] for key in keys
    ]


@pytest.mark.parametrize(("length", "bucket_runs"), [(100, 1000), (100, 3), (32, 20)])
def test_removal_matches_brute_force_on_overlapping_periodic_and_borderline_repeats(
    spark_with, length, bucket_runs
):
    spark = spark_with({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    texts = make_overlapping_texts(length + bucket_runs)
    assert collect_outcomes(
        remove_repeats(create_documents(spark, texts), length, bucket_runs)
    ) == list(brute_force_remove_repeats(texts, length))


def test_skewed_anchor_is_split_across_sort_tasks(spark_with, monkeypatch):
    spark = spark_with({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    # The substring of zero bytes has the minimum hash, so it is the anchor of every window that contains it.
    texts = [
        f"{rng.getrandbits(16):034x}{chr(0) * 32}{rng.getrandbits(1):034x}!{n % 7}"
        for n in range(30_000)
    ]
    rows_per_partition = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )
    original_sort_buckets = repeats._sort_buckets

    def sort_buckets_spy(length, batches):
        def record_batch_size(batch):
            rows_per_partition.add(
                Counter({TaskContext.get().partitionId(): len(batch)})
            )
            return batch

        return original_sort_buckets(length, map(record_batch_size, batches))

    monkeypatch.setattr(repeats, "_sort_buckets", sort_buckets_spy)
    assert collect_outcomes(remove_repeats(create_documents(spark, texts))) == list(
        brute_force_remove_repeats(texts)
    )
    assert (
        len(rows_per_partition.value) > 1
        and min(rows_per_partition.value.values()) > 8192
    )


def test_handles_edge_cases_long_texts_and_conflicting_columns(spark):
    long_text = generate_prose(1, 250_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text + long_text[500:900],
        "a" * 60,
        "a" * 60,
        long_text[-100:],
        long_text[:99],
    ]
    result_df = check_and_drop_conflicting_columns(
        remove_repeats(with_conflicting_columns(create_documents(spark, texts)))
    )
    assert collect_outcomes(result_df) == list(brute_force_remove_repeats(texts))


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    first = generate_prose(1)
    second = generate_prose(2)
    docs = create_documents(
        spark, [first, first, first, second + "a", second + "b"], [None, 5, 5, 7, 7]
    )
    remainder_lengths = [
        (row.doc_id, len(row.remainder)) for row in remove_repeats(docs).collect()
    ]
    assert sort_null_safe(remainder_lengths) == [
        (None, 0),
        (5, len(first)),
        (5, len(first)),
        (7, 1),
        (7, len(second) + 1),
    ]


def test_handles_empty_input_and_rejects_length_below_minimum(spark):
    assert rows(remove_repeats(create_documents(spark, []))) == []
    with pytest.raises(ValueError, match="at least 32"):
        remove_repeats(create_documents(spark, []), length=31)


def test_sample_report_matches_brute_force(spark, sample_dir):
    docs = rows(queries.read_corpus(spark, sample_dir(0.01)), "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remainder),
            len(spans),
            hashlib.sha256(remainder).hexdigest(),
        )
        for (doc_id, text), (spans, remainder) in zip(
            docs, brute_force_remove_repeats(text for _, text in docs)
        )
    ]
    assert rows(queries.repeated_passages(spark, sample_dir(0.01))) == expected


def test_drop_repeats_preserves_schema_and_utf8_character_boundaries(spark):
    # The characters before the passage share their last UTF-8 byte, and those after it share their first byte.
    passage = generate_prose(1, 60)
    texts = [f"é{passage}é", f"©{passage}è!", passage, None, "", generate_prose(2)]
    deduped_df = drop_repeats(with_conflicting_columns(create_documents(spark, texts)))
    assert (
        deduped_df.dtypes
        == with_conflicting_columns(create_documents(spark, texts)).dtypes
    )
    assert rows(check_and_drop_conflicting_columns(deduped_df)) == list(
        enumerate([texts[0], "©è!", "", None, "", generate_prose(2)])
    )

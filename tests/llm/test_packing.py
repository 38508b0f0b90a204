"""Test that sequence packing preserves every token and that bucket boundaries minimize padding."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from holdfast.llm import queries
from holdfast.llm.packing import find_optimal_boundaries, pack_sequences
from holdfast.llm.tokens import Tokenizer, token_sequences
from tests.comparison import rows
from tests.fleet import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_prose,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


def assert_full_batches(packed_rows, token_budget):
    batches = defaultdict(list)
    for row in packed_rows:
        batches[row.batch, row.padded_length].append(row.place)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in batches.values()
    )
    assert all(
        len(positions) * padded_length <= token_budget
        for (_, padded_length), positions in batches.items()
    )
    partial_batch_counts = Counter(
        padded_length
        for (_, padded_length), positions in batches.items()
        if (len(positions) + 1) * padded_length <= token_budget
    )
    assert set(partial_batch_counts.values()) <= {1}


@pytest.mark.parametrize("buckets", [1, 2, 3, 5, 20])
def test_boundaries_minimize_padding(buckets):
    rng = random.Random(buckets)
    for _ in range(30):
        histogram = {
            length: rng.choice([1, 1, 5, 90]) for length in rng.sample(range(1, 60), 11)
        }

        def compute_padded_size(boundaries):
            return sum(
                count * min(b for b in boundaries if b >= length)
                for length, count in histogram.items()
            )

        *shorter_lengths, max_length = sorted(histogram)
        min_padded_size = min(
            compute_padded_size([*candidate, max_length])
            for candidate in combinations(
                shorter_lengths, min(buckets - 1, len(shorter_lengths))
            )
        )
        boundaries = find_optimal_boundaries(histogram, buckets)
        assert (
            len(boundaries) <= buckets
            and compute_padded_size(boundaries) == min_padded_size
        )


def test_piecewise_encoding_matches_whole_text_encoding(tokenizer):
    rng = random.Random(1)
    pieces = [
        " ",
        " ",
        "\n",
        "\t",
        "it",
        "'s",
        "'",
        "7",
        "é",
        "—",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x1c",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(3000)]
    token_ids, offsets = tokenizer.encode(pa.array(texts))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_of_text]
        for text in texts
    ]


def test_packed_sequences_decode_to_original_texts(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 100_000),
        *[generate_prose(seed, seed) for seed in range(1, 200)],
    ]
    packed_rows = pack_sequences(
        token_sequences(
            with_conflicting_columns(create_documents(spark, texts)), tokenizer, 256
        ),
        4,
        1000,
    ).collect()
    assert_full_batches(packed_rows, 1000)
    assert all(
        len(row.token_ids) == row.n_tokens <= row.padded_length <= 256
        for row in packed_rows
    )
    token_ids_by_doc = defaultdict(list)
    for row in sorted(packed_rows):
        token_ids_by_doc[row.doc_id] += row.token_ids
    assert [
        tokenizer.encoding.decode(token_ids_by_doc[doc_id][:-1])
        for doc_id in range(len(texts))
    ] == [text or "" for text in texts]


def test_duplicate_rows_and_null_lengths_get_unique_deterministic_positions(spark):
    sequences_df = with_conflicting_columns(
        create_df(spark, "n_tokens int", [(4,)] * 50 + [(None,), (0,), (10,)])
    )
    packed_df = check_and_drop_conflicting_columns(pack_sequences(sequences_df, 2, 20))
    assert_full_batches(packed_df.collect(), 20)
    assert rows(packed_df.groupBy("padded_length").count()) == [(4, 52), (10, 1)]
    assert rows(
        check_and_drop_conflicting_columns(
            pack_sequences(sequences_df.repartition(5), 2, 20)
        )
    ) == rows(packed_df)


def test_empty_input_returns_no_rows_and_oversized_sequence_raises(spark, tokenizer):
    assert (
        rows(pack_sequences(token_sequences(create_documents(spark, []), tokenizer)))
        == []
    )
    with pytest.raises(ValueError, match="longer than the budget"):
        pack_sequences(create_df(spark, "n_tokens int", [(21,)]), token_budget=20)


def test_sample_batches_preserve_all_tokens_with_low_padding(
    spark, sample_dir, tokenizer
):
    packed_rows = queries.length_bucket_batches(spark, sample_dir(0.01)).collect()
    assert_full_batches(packed_rows, 65_536)
    texts = rows(queries.read_corpus(spark, sample_dir(0.01)), "text")
    total_tokens = sum(
        len(tokenizer.encoding.encode_ordinary(text)) + 1 for (text,) in texts
    )
    assert (
        sum(row.n_tokens for row in packed_rows)
        == total_tokens
        > 0.9 * sum(row.padded_length for row in packed_rows)
    )

"""Test that prefix hash comparisons match direct code point comparisons."""

import os
import random

import pytest
from pyspark.sql import functions as F

from holdfast.llm.fingerprints import (
    BASES,
    PRIMES,
    common_extension,
    compare_texts,
    fingerprint,
    shared_spans,
    spans_equal,
)
from tests.comparison import rows
from tests.fleet import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_prose,
    with_conflicting_columns,
)


def test_fingerprint_encodes_length_and_polynomial_hashes(spark):
    def compute_horner_fingerprint(text):
        hashes = [0] * len(PRIMES)
        for character in reversed(text):
            hashes = [
                (value * base + ord(character) + 1) % prime
                for value, base, prime in zip(hashes, BASES, PRIMES)
            ]
        return "".join(f"{part:08x}" for part in (len(text), *hashes))

    texts = [*EDGE_CASE_TEXTS, "ab", "ba", "ab", generate_prose(1, 200_000)]
    actual = rows(
        with_conflicting_columns(create_documents(spark, texts)).select(
            "doc_id", fingerprint("text")
        )
    )
    assert actual == [
        (doc_id, compute_horner_fingerprint(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_common_extension_and_spans_equal_match_string_slicing(spark):
    rng = random.Random(2)

    def generate_text():
        return "".join(rng.choices("a😀", [12, 1], k=rng.randrange(40)))

    def compute_expected(left, left_start, right, right_start, length):
        if left_start is None or not (
            0 <= left_start <= len(left) and right_start <= len(right)
        ):
            return None, None
        in_bounds = left_start + length <= len(left) and right_start + length <= len(
            right
        )
        common_length = len(
            os.path.commonprefix([left[left_start:], right[right_start:]])
        )
        return common_length, common_length >= length if in_bounds else None

    cases = [
        (
            generate_text(),
            rng.choice([None, *range(-1, 15)]),
            generate_text(),
            rng.randrange(15),
            rng.randrange(15),
        )
        for _ in range(500)
    ]
    df = create_df(spark, "a string, i int, b string, j int, n int", cases)
    i, j, n = map(F.col, "ijn")
    actual = df.select(
        common_extension("a", i, "b", j), spans_equal("a", i, "b", j, n)
    ).collect()
    assert [tuple(row) for row in actual] == [compute_expected(*case) for case in cases]


def test_compare_texts_locates_edit_between_common_prefix_and_suffix(spark):
    cases = [
        ("abcdefgh", "abcdefgh", 8, 0, 1.0),
        ("abcdefgh", "abc😀efgh", 3, 4, 7 / 8),
        ("abcdefgh", "abgh", 2, 2, 0.5),
        ("aaaa", "aaaaaaaa", 4, 0, 0.5),
        ("abc", "xyz", 0, 0, 0.0),
        ("abc", None, 0, 0, 0.0),
        (None, "", 0, 0, 1.0),
    ]
    pairs_df = create_df(spark, "a string, b string", [case[:2] for case in cases])
    actual = (
        pairs_df.withColumn("result", compare_texts("a", "b"))
        .select("a", "b", "result.*")
        .collect()
    )
    assert [
        (row.a, row.b, row.prefix, row.suffix, row.likeness) for row in actual
    ] == cases
    assert [row.left == row.right for row in actual] == [
        case[-1] == 1 for case in cases
    ]


@pytest.mark.parametrize("block", [1, 3, 8])
def test_shared_spans_match_naive_substring_search(spark, block):
    rng = random.Random(block)

    def compute_expected(left, right):
        spans = []
        for left_start in range(0, len(left) - block + 1, block):
            if (right_start := right.find(left[left_start : left_start + block])) >= 0:
                backward_length = len(
                    os.path.commonprefix(
                        [left[:left_start][::-1], right[:right_start][::-1]]
                    )
                )
                spans.append(
                    (
                        left_start - backward_length,
                        left_start
                        + len(
                            os.path.commonprefix(
                                [left[left_start:], right[right_start:]]
                            )
                        ),
                    )
                )
        return sorted(
            {
                (a, b)
                for a, b in spans
                if not any(c <= a and b <= d and d - c > b - a for c, d in spans)
            }
        )

    cases = [
        ["".join(rng.choices("a😀b", [6, 2, 1], k=rng.randrange(70))) for _ in "ab"]
        for _ in range(400)
    ]
    cases += [[None, "abc"], ["abc", None], ["", ""], ["a" * 50, "a" * 20]]
    pairs_df = create_df(spark, "a string, b string", cases)
    for left, right, spans in pairs_df.select(
        "a", "b", shared_spans("a", "b", block)
    ).collect():
        assert [(span.start, span.end) for span in spans] == compute_expected(
            left or "", right or ""
        )
        assert all(
            right.startswith(left[span.start : span.end], span.other_start)
            for span in spans
        )


def test_similarity_is_symmetric_and_robust_to_scattered_edits_and_moves(spark):
    text = generate_prose(1, 30_000)
    edited = (
        " ".join(
            "😀" if position % 50 == 0 else word
            for position, word in enumerate(text.split(" "))
        )
        + "!"
    )
    cases = [
        (edited, 0.97, 0.99),
        (text[9000:] + text[:9000], 0.999, 1),
        (f"({text}{text})", 0.49, 0.5),
    ]
    cases.append((generate_prose(2, 30_000), 0, 0.01))
    pairs_df = create_df(
        spark, "a string, b string", [(text, other) for other, *_ in cases]
    )
    actual = pairs_df.select(
        compare_texts("a", "b").alias("there"), compare_texts("b", "a").alias("back")
    ).collect()
    for row, (_, low, high) in zip(actual, cases, strict=True):
        assert low <= row.there.likeness == row.back.likeness < high


def test_empty_input_returns_no_rows(spark):
    assert rows(create_documents(spark, []).select(fingerprint("text"))) == []

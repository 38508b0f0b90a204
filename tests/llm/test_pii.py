"""Tests for PII detection and masking. All names, numbers and secrets are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from holdfast.llm import queries
from holdfast.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_model,
    mask_personal_data,
)
from holdfast.llm.pii_labelers import LABELERS, listed, find_candidate_spans
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_documents,
    generate_prose,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MASKING_CASES = {
    "😀 Write to a.b@mail.example or 10.0.0.255.": "😀 Write to [EMAIL] or [IP].",
    "pay 4539 1488 0343 6467 or ring +1 (243) 555-0126 now": "pay [CARD] or ring [PHONE] now",
    "call (212) 555-0147 today": "call [PHONE] today",
    "mail jo [at] mail [dot] example soon": "mail [EMAIL] soon",
    'token = "9f3c2ab47d1e0c58b6a1f7e2d4c9b803"': 'token = "[SECRET]"',
    "to DE89 3704 0044 0532 0130 00 please": "to [IBAN] please",
    "ssn 536-90-4399": "ssn [NATIONAL_ID]",
    "we met Maria Quendel at 12 Elm Street": "we met [NAME] at [ADDRESS]",
    "from 2001:db8::8a2e:370:7334 again": "from [IP] again",
    "2353820953013749 4539148803436467": "2353820953013749 [CARD]",
    "root@10.0.0.1": "[EMAIL]",
}
NON_PII_TEXTS = [
    "the parcel 4539148803436468 left",
    "Released under the General Public License, version 3.",
    "commit 9f3c2ab47d1e0c58b6a1f7e2d4c9b803 fixes it",
    "at James Park, on 300.1.1.1, order 212-555-0147",
    'token = "xxxxxxxxxxxxxxxxxxxxxxx1"',
    generate_prose(1),
]


def reference_pii_matches(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        checksum = sum(digits[-1::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return {
            "email": True,
            "card": 13 <= len(digits) <= 19 and checksum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_certain_spans_match_reference_regexes_on_random_text():
    rng = random.Random(3)
    for _ in range(6000):
        fragments = rng.choice(
            [
                ["a", "@", ".", "_", "-", "b.c", " "],
                ["1", "007", "256", ".", ".", " "],
                ["+4", "18", "305", " ", "-", "(", "."],
            ]
        )
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        actual = [
            span[:3]
            for span, is_certain in find_candidate_spans(text).items()
            if is_certain
        ]
        assert sorted(actual) == sorted(reference_pii_matches(text)), text


@pytest.mark.parametrize(
    "piece", ["a", "7", "0.", "1 ", "a@", "+1", "Ab ", "a:", "a.", "A"]
)
def test_scan_avoids_quadratic_time_on_repetitive_input(piece):
    assert ("email", "x@y.z") in [
        (span.kind, span.value)
        for span in find_candidate_spans(piece * 100_000 + " (at) 1 x@y.z")
    ]


def test_expectation_maximization_recovers_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    expected = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        labels
        * np.where(rng.random((20_000, 4)) < expected, 1, -1)
        * (rng.random((20_000, 4)) < 0.7)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts, np.full(4, 0.75)) == pytest.approx(
        expected, abs=0.02
    )


def test_outvoted_labeler_reliability_drops_to_chance_level(spark):
    docs = create_documents(
        spark,
        [
            f"name: Zorvath {word.title()}"
            for word in generate_prose(1, 300).replace(".", "").split()
        ],
    )
    reliabilities = dict(zip(LABELERS, fit_span_model(docs).reliabilities["name"]))
    assert reliabilities[listed] == 0.5 < LABELERS[listed]


def test_masks_pii_and_leaves_other_text_unchanged(spark):
    long_text = generate_prose(2, 200_000)
    texts = [
        *MASKING_CASES,
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        *MASKING_CASES,
        long_text + " a@b.example",
    ]
    docs = with_conflicting_columns(create_documents(spark, texts))
    masked = [
        text
        for _, text in rows(
            check_and_drop_conflicting_columns(
                mask_personal_data(docs, fit_span_model(docs))
            )
        )
    ]
    assert masked == [
        *MASKING_CASES.values(),
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
        *MASKING_CASES.values(),
        long_text + " [EMAIL]",
    ]


def test_classifier_detects_injected_pii_in_held_out_documents(spark):
    rng = random.Random(5)

    def generate_example(seed):
        phone = f"{rng.randrange(200, 999)}-555-{rng.randrange(1000, 9999)}"
        national_id = f"{rng.randrange(100, 660)}-{rng.randrange(10, 99)}-{rng.randrange(1000, 9999)}"
        hex_token = rng.randbytes(16).hex()
        name = "".join(rng.choices(SYLLABLES, k=3)).title()
        kind, context, value = rng.choice(
            [
                ("phone", rng.choice(["call ", "tel: ", "on "]), phone),
                ("national_id", rng.choice(["ssn ", "under "]), national_id),
                ("secret", rng.choice(["token=", "the password is "]), hex_token),
                (
                    "name",
                    rng.choice(["dear ", "with "]),
                    f"{rng.choice(['Maria', 'Wei', 'Pierre'])} {name}",
                ),
                (
                    "address",
                    rng.choice(["lives at ", "near "]),
                    f"{rng.randrange(1, 999)} {name} Street",
                ),
                (None, rng.choice(["order ", "invoice "]), phone),
                (None, rng.choice(["commit ", "checksum: "]), hex_token),
                (None, "in ", f"{rng.choice(['James', name])} Park"),
            ]
        )
        prefix = f"{generate_prose(seed, 20)} {context}"
        return f"{prefix}{value} {generate_prose(-seed, 20)}", (
            seed,
            kind,
            len(prefix),
            len(prefix) + len(value),
        )

    texts, labels = zip(*map(generate_example, range(1200)))
    docs = create_documents(spark, texts)
    spans_df = find_personal_data(
        docs.where("doc_id >= 600"), fit_span_model(docs.where("doc_id < 600"))
    )
    actual = {
        (row.doc_id, *span[:3]) for row in spans_df.collect() for span in row.spans
    }
    expected = {label for label in labels[600:] if label[1]}
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_offsets_use_code_points_and_certain_spans_may_overlap(spark):
    docs = with_conflicting_columns(
        create_documents(
            spark, ["😀 root@10.0.0.1, call 212-555-0147", None], [None, 1]
        )
    )
    assert rows(
        check_and_drop_conflicting_columns(
            find_personal_data(docs, fit_span_model(docs))
        ),
        "doc_id",
        "spans",
    ) == [
        (None, [("email", 2, 15, True), ("ip", 7, 15, True), ("phone", 22, 34, False)]),
        (1, []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            find_personal_data(
                create_documents(spark, []), fit_span_model(create_documents(spark, []))
            )
        )
        == []
    )


def test_sample_report_includes_all_certain_spans_and_secrets(spark, sample_dir):
    texts = dict(rows(queries.read_corpus(spark, sample_dir(0.01)), "doc_id", "text"))
    for row in queries.personal_data_spans(spark, sample_dir(0.01)).collect():
        text = texts.pop(row.doc_id)
        spans = reference_pii_matches(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.spans.count("secret") == text.lower().count('token = "')
        assert row.spans == "" or re.search("[0-9@]", text)
    assert not texts

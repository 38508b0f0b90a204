"""Test that near-duplicate classes match an all-pairs comparison and that MinHash signatures are unbiased."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from holdfast.llm import near_duplicates, queries
from holdfast.llm.bag_minhash import compute_signatures
from holdfast.llm.bucket_search import find_candidate_pairs
from holdfast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_prose,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def brute_force_classes(texts):
    tokenized = [(text or "").encode().split() for text in texts]
    bags = [
        Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for words in tokenized
    ]
    inverted_index = defaultdict(list)
    for doc_id, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    classes = list(range(len(texts)))
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        overlap = sum(
            min(bags[a][shingle], bags[b][shingle])
            for shingle in bags[a].keys() & bags[b].keys()
        )
        if 5 * overlap >= 4 * (bags[a].total() + bags[b].total() - overlap):
            low, high = sorted((classes[a], classes[b]))
            classes = [low if class_id == high else class_id for class_id in classes]
    return [
        (doc_id, class_id, classes.count(class_id))
        for doc_id, class_id in enumerate(classes)
    ]


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def compute_signature(weights, num_hashes):
    indices = np.flatnonzero(weights)
    return compute_signatures(
        np.zeros(len(indices), int),
        indices.astype(np.uint64),
        np.asarray(weights)[indices],
        1,
        num_hashes,
    )[0]


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1], [2]),
        ([3, 0, 7], [1, 4, 7]),
        ([60, 1], [45, 9]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        ([9000], [3000]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(left, right):
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(
        compute_signature(left, 20_000) == compute_signature(right, 20_000)
    ) == pytest.approx(similarity, abs=0.015)


def test_signature_is_independent_of_other_bags_in_chunk():
    weights = np.random.default_rng(1).integers(1, 200, 300)
    chunk_signatures = compute_signatures(
        np.repeat([0, 1], [3, 297]), np.arange(300, dtype=np.uint64), weights, 2, 192
    )
    assert (chunk_signatures[0] == compute_signature(weights[:3], 192)).all()


def test_classes_match_brute_force_for_variants_chains_and_shared_passages(spark):
    variants = [
        apply_random_edits(generate_prose(1, 150), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    chain_words = generate_prose(2, 400).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    shared_prefix_texts = [
        f"{generate_prose(3, 100)} {generate_prose(10 + seed, 5 + seed)}"
        for seed in range(60)
    ]
    borderline = [
        " ".join(generate_prose(4, 200).split()[:num_words])
        for num_words in (84, 104, 130)
    ]
    repetitive = ["ha " * 100, "ha " * 85, "ha " * 40]
    texts = variants + chain + shared_prefix_texts + borderline + repetitive
    random.Random(0).shuffle(texts)
    result_df = group_near_duplicates(create_documents(spark, texts))
    assert rows(result_df, "doc_id", "class_id", "class_size") == brute_force_classes(
        texts
    )


def test_large_class_and_shared_passage_need_few_comparisons_per_document(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    variants = [
        apply_random_edits(generate_prose(1, 200), seed, seed % 3)
        for seed in range(600)
    ]
    shared_prefix_texts = [
        f"{generate_prose(2, 150)} {generate_prose(10 + seed, 50)}"
        for seed in range(600)
    ]
    assert (
        drop_near_duplicates(
            create_documents(spark, variants + shared_prefix_texts)
        ).count()
        == 601
    )
    assert sum(pair_counts) < 10 * 1200


def make_product_pages(num_pages):
    """Generate pages from a 300-word template with 20 slots, each filled with one of four words."""
    template = generate_prose(5, 300).split()
    rng = random.Random(0)
    return [
        " ".join(
            f"{word}{rng.randrange(4)}" if position % 15 == 7 else word
            for position, word in enumerate(template)
        )
        for _ in range(num_pages)
    ]


def test_templated_pages_are_verified_against_bucket_leaders_and_few_others(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = near_duplicates._verified
    pages = make_product_pages(400)

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    result_df = group_near_duplicates(create_documents(spark, pages))
    assert rows(result_df, "doc_id", "class_id", "class_size") == brute_force_classes(
        pages
    )
    num_leader_pairs, num_other_pairs = pair_counts
    assert (
        num_leader_pairs <= SimilarityConfig().bands * 400
        and num_other_pairs < 0.01 * (400 * 399 / 2)
    )


def test_splitting_oversized_buckets_preserves_pairs_just_above_threshold(spark):
    pages = make_product_pages(150)
    variants = [
        " ".join(page.split()[:90] + other.split()[90:])
        for page, other in zip(pages[:50], pages[50:])
    ]
    result_df = group_near_duplicates(
        create_documents(spark, pages + variants), SimilarityConfig(block=6)
    )
    assert rows(result_df, "doc_id", "class_id", "class_size") == brute_force_classes(
        pages + variants
    )


@pytest.mark.parametrize("block", [7, 1024])
def test_finds_all_pairs_at_threshold_in_single_bucket_for_any_block_size(spark, block):
    def make_member(pair_id, side):
        node = bytes([pair_id, side])
        bag = [
            1000 * pair_id + element for element in range((4 + side) * (pair_id + 1))
        ]
        return node, b"largest" if side and pair_id % 3 == 0 else node, bag, [1]

    members = [make_member(pair_id, side) for pair_id in range(90) for side in (0, 1)]
    members = spark.createDataFrame(
        members,
        "node binary, component binary, bag array<bigint>, buckets array<bigint>",
    )
    actual = sorted(
        (bytes(pair.src), bytes(pair.dst))
        for pair in find_candidate_pairs(members, 0.8, block).collect()
    )
    assert actual == [
        (bytes([pair_id, 0]), bytes([pair_id, 1])) for pair_id in range(90)
    ]


def test_handles_edge_case_texts_and_ids_with_conflicting_columns(spark):
    long_text = generate_prose(1, 200_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " more", "one", "lone", "lone"]
    docs_df = with_conflicting_columns(
        create_documents(spark, texts, [*range(9), 3, None, None])
    )
    classes = rows(
        check_and_drop_conflicting_columns(group_near_duplicates(docs_df)),
        "doc_id",
        "class_id",
        "class_size",
    )
    assert classes == [
        *[(None, None, 2)] * 2,
        *[(doc_id, 0, 3) for doc_id in range(3)],
        *[(3, 3, 2)] * 2,
        *[(doc_id, doc_id, 1) for doc_id in (4, 5, 6)],
        (7, 7, 2),
        (8, 7, 2),
    ]
    assert rows(
        check_and_drop_conflicting_columns(drop_near_duplicates(docs_df)), "doc_id"
    ) == [(n,) for n in (None, 0, 3, 4, 5, 6, 7)]


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert rows(group_near_duplicates(create_documents(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_sample_classes_match_brute_force(spark, sample_dir):
    texts = [
        text
        for _, text in rows(
            queries.read_corpus(spark, sample_dir(0.01)), "doc_id", "text"
        )
    ]
    assert rows(
        queries.near_duplicate_classes(spark, sample_dir(0.01))
    ) == brute_force_classes(texts)

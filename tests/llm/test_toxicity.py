"""Tests for nearest-neighbour toxicity scoring. The insults are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from holdfast.llm import queries
from holdfast.llm.block_max import BlockMaxIndex
from holdfast.llm.toxicity import (
    VOTE_SMOOTHING,
    STEM_LENGTHS,
    STEM_WEIGHT,
    ToxicitySettings,
    fit_toxicity_model,
    score_toxicity,
)
from tests.comparison import rows
from tests.fleet import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents,
    generate_prose,
    with_conflicting_columns,
)

INSULTS = ["grubbock", "snivvet", "blatherkin", "quoxling"]


def make_toxic_text(seed):
    return f"{generate_prose(seed, 60)} {' '.join(random.Random(seed).choices(INSULTS, k=3))}"


def create_labels(spark, pairs):
    return create_df(spark, "doc_id bigint, toxic int", pairs)


def fit_and_score(docs, labels, settings=ToxicitySettings()):
    return score_toxicity(docs, fit_toxicity_model(docs, labels, settings))


def reference_term_counts(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return Counter(
        words
        + [
            f"{word[:size]}*"
            for word in words
            for size in STEM_LENGTHS
            if len(word) > size
        ]
    )


@pytest.mark.parametrize("levels", [2, 1000])
def test_index_returns_exact_top_k_without_scanning_all_postings(levels):
    rng = np.random.default_rng(levels)
    dense = rng.integers(1, levels + 1, (4000, 30)) ** 3 * (
        rng.random((4000, 30)) < np.linspace(0.01, 0.09, 30)
    )
    index = BlockMaxIndex(
        *np.nonzero(dense), dense[dense > 0].astype(float), terms=30, block=32
    )
    query_matrix = np.zeros((200, 30))
    for query, size in zip(query_matrix, [0, 1, 2, 3, 6] * 40):
        query[rng.choice(30, size, replace=False)] = rng.integers(1, 4, size)
    scores = query_matrix @ dense.T
    hits = index.search(*np.nonzero(query_matrix), query_matrix[query_matrix > 0], 5)
    top_k = np.argsort(-scores, kind="stable")[:, :5]
    assert list(zip(*hits[:3])) == [
        (n, item, scores[n, item]) for n in range(200) if n % 5 for item in top_k[n]
    ]
    assert 0 < index.is_common.sum() < 30
    assert hits.opened < 0.9 * np.count_nonzero(scores.reshape(200, -1, 32).max(axis=2))


def test_unseen_documents_are_scored_by_text_only(spark):
    train_texts = [
        make_toxic_text(seed) if seed % 4 == 0 else generate_prose(seed, 60)
        for seed in range(200)
    ]
    eval_texts = [
        make_toxic_text(900),
        make_toxic_text(900),
        "You GRUBBOCKS,snivvets!",
        f"{generate_prose(901, 100_000)} {' '.join(INSULTS)}",
        generate_prose(902),
    ]
    docs = with_conflicting_columns(
        create_documents(spark, train_texts + eval_texts + EDGE_CASE_TEXTS)
    )
    labels = create_labels(
        spark,
        [(n, int(n % 4 == 0)) for n in range(200)]
        + [(0, 1), (None, 1), (204, None), (999, 1)],
    )
    scored = fit_and_score(docs, labels).sort("doc_id").collect()[200:]
    assert [row.score >= 0.7 for row in scored] == [True] * 4 + [False] * (
        1 + len(EDGE_CASE_TEXTS)
    )
    assert scored[0].score == scored[1].score
    assert "grub*" in scored[2].terms and all(
        neighbour.example % 4 == 0 for neighbour in scored[2].neighbours
    )
    assert all(0 < row.score < 0.1 and row.neighbours == [] for row in scored[5:])


def test_learns_long_stem_from_few_examples_but_ignores_single_repetitive_text(spark):
    def make_shared_stem_text(seed):
        return f"{generate_prose(seed, 60)} quoxling{seed}ly quoxling{seed}ish quoxling{seed}ness"

    toxic = [*map(make_shared_stem_text, range(8)), "teapot " * 80]
    clean = [f"{generate_prose(seed, 60)} quoxlit quoxlit" for seed in range(100, 200)]
    eval_texts = [
        make_shared_stem_text(900),
        f"{generate_prose(901, 60)} quoxlit",
        f"{generate_prose(902, 60)} teapot teapot teapot",
    ]
    labels = create_labels(
        spark, [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    )
    scored = (
        fit_and_score(create_documents(spark, toxic + clean + eval_texts), labels)
        .sort("doc_id")
        .collect()[-3:]
    )
    assert [row.score >= 0.7 for row in scored] == [True, False, False]
    assert "quoxling*" in scored[0].terms and "teapot" not in scored[2].terms


def test_sample_neighbours_votes_and_scores_match_brute_force(spark, sample_dir):
    docs, labels = (
        queries.read_corpus(spark, sample_dir(0.01), table)
        for table in ("documents", "labels")
    )
    model = fit_toxicity_model(docs, labels)
    label_by_id = dict(rows(labels, "doc_id", "toxic"))
    term_counts = {
        doc_id: reference_term_counts(text)
        for doc_id, text in rows(docs, "doc_id", "text")
    }
    term_ids = {
        term: term_id for term_id, term in enumerate(model.vocabulary.to_pylist())
    }
    assert sorted(model.examples) == sorted(label_by_id) and term_ids.keys() == {
        term for n in label_by_id for term in term_counts[n]
    }
    assert model.relevance.min() > 0

    doc_freq = Counter(term for doc_terms in term_counts.values() for term in doc_terms)
    idf = (
        np.log(
            (1 + len(term_counts))
            / (1 + np.array([doc_freq[term] for term in term_ids]))
        )
        + 1
    )
    weights = (
        idf
        * model.relevance
        * [STEM_WEIGHT if term.endswith("*") else 1 for term in term_ids]
    )

    def vectorize(doc_id):
        in_vocab = [
            (term_ids[term], count)
            for term, count in term_counts[doc_id].items()
            if term in term_ids
        ]
        indices, counts = np.array(in_vocab, int).reshape(-1, 2).T
        values = (1 + np.log(counts)) * weights[indices]
        return indices, values / np.linalg.norm(values), counts

    dense = np.zeros((len(term_ids), len(label_by_id)))
    toxic = np.array([label_by_id[n] for n in model.examples])
    for column, (indices, values, _) in enumerate(map(vectorize, model.examples)):
        dense[indices, column] = values
    texts = dict(rows(docs, "doc_id", "text"))
    for row in score_toxicity(docs, model).collect():
        indices, values, counts = vectorize(row.doc_id)
        cosines, actual = values @ dense[indices], [
            neighbour.similarity for neighbour in row.neighbours
        ]
        nearest, cosine_by_example = np.argsort(-cosines, kind="stable")[:25], dict(
            zip(model.examples, cosines)
        )
        assert actual == pytest.approx(
            [cosine_by_example[neighbour.example] for neighbour in row.neighbours],
            abs=1e-5,
        )
        assert actual == pytest.approx(
            [cosine for cosine in cosines[nearest] if cosine], abs=1e-5
        )
        vote = (
            toxic[nearest]
            @ cosines[nearest] ** 2
            / (np.sum(cosines[nearest] ** 2) + VOTE_SMOOTHING)
        )
        squared_relevance = model.relevance[indices] ** 2
        density = (
            100 * (counts @ squared_relevance) / max(len(texts[row.doc_id].split()), 50)
        )
        logit = model.calibration @ [
            1,
            vote,
            vote * np.log1p(density),
            vote * np.log1p(squared_relevance.sum()),
        ]
        assert (row.vote, row.score) == pytest.approx(
            (vote, 1 / (1 + np.exp(-logit))), abs=1e-4
        )


@pytest.mark.parametrize(("max_examples", "max_postings"), [(120, 9000), (20, 9000)])
def test_index_fills_to_capacity_without_exceeding_limits(
    spark, max_examples, max_postings
):
    docs = create_documents(
        spark,
        [
            make_toxic_text(seed) if seed % 2 else generate_prose(seed, 60)
            for seed in range(300)
        ],
    )
    labels = create_labels(spark, [(n, n % 2) for n in range(300)])
    model = fit_toxicity_model(
        docs,
        labels,
        ToxicitySettings(max_examples=max_examples, max_postings=max_postings),
    )
    assert (
        0.97
        < max(len(model.examples) / max_examples, len(model.index.item) / max_postings)
        <= 1
    )


@pytest.mark.parametrize(
    ("texts", "labels"),
    [
        ([], []),
        ([make_toxic_text(1), None], []),
        ([make_toxic_text(1), generate_prose(2)], [(0, 0), (1, 0)]),
    ],
)
def test_scores_are_low_without_toxic_training_examples(spark, texts, labels):
    scores = rows(
        fit_and_score(create_documents(spark, texts), create_labels(spark, labels)),
        "score",
    )
    assert len(scores) == len(texts) and all(score < 0.1 for (score,) in scores)


def test_precision_and_recall_on_held_out_sample_documents(spark, sample_dir):
    labels = queries.read_corpus(spark, sample_dir(0.1), "labels")
    scored = (
        queries.toxicity_scores(spark, sample_dir(0.1)).join(labels, "doc_id").collect()
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.97 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    neighbour_ids = {
        neighbour.example for row in scored for neighbour in row.neighbours
    }
    assert neighbour_ids.isdisjoint(row.doc_id for row in scored if row.held_out)

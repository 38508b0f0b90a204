"""Tests for the quality rules, and for the CRF against exhaustive enumeration. The low-quality text is synthetic."""

from itertools import product

import numpy as np
import pytest

from holdfast.llm import crf, queries
from holdfast.llm.quality import (
    UNTRAINED_MODEL,
    drop_low_quality,
    fit_line_model,
    evaluate_quality,
)
from tests.comparison import rows
from tests.fleet import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    create_documents,
    generate_prose,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

LENGTHS = [1, 2, 3, 4, 5, 8, 9, 1]
POSITIONS = np.concatenate([np.arange(length) for length in LENGTHS])


def make_menu(seed, n_items):
    return " | ".join(f"item{seed}x{i}" for i in range(n_items))


def score_all_labellings(model, features):
    paths = np.array(list(product((0, 1), repeat=len(features))))
    return paths, paths @ (features @ model.weights) + model.transitions[
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)


def split_into_chains(values):
    return np.split(values, np.cumsum(LENGTHS)[:-1])


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    model = crf.ChainModel(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    features = rng.normal(size=(len(POSITIONS), 3))
    scored_paths = [
        score_all_labellings(model, chain) for chain in split_into_chains(features)
    ]
    assert crf.viterbi(model, features, POSITIONS).tolist() == [
        label for paths, scores in scored_paths for label in paths[scores.argmax()]
    ]


def test_fit_maximizes_regularized_log_likelihood():
    rng = np.random.default_rng(0)
    theta = rng.normal(size=7)
    features = rng.normal(size=(len(POSITIONS), 3))
    labels = rng.integers(2, size=len(POSITIONS))

    def build_model(parameters):
        return crf.ChainModel(parameters[:3], parameters[3:].reshape(2, 2))

    def reference_log_likelihood(parameters):
        scored_paths = [
            score_all_labellings(build_model(parameters), chain)
            for chain in split_into_chains(features)
        ]
        gold_scores = [
            scores[(paths == path).all(axis=1)][0]
            for (paths, scores), path in zip(scored_paths, split_into_chains(labels))
        ]
        return sum(gold_scores) - sum(
            np.logaddexp.reduce(scores) for _, scores in scored_paths
        )

    numerical_gradient = [
        (
            reference_log_likelihood(theta + step)
            - reference_log_likelihood(theta - step)
        )
        / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    value, gradient = crf.log_likelihood(
        build_model(theta), features, labels, POSITIONS
    )
    assert value == pytest.approx(
        reference_log_likelihood(theta)
    ) and gradient == pytest.approx(numerical_gradient, abs=1e-5)

    fitted = crf.fit(build_model(np.zeros(7)), features, labels, POSITIONS, strength=2)
    l2_gradient = 2 * np.concatenate([fitted.weights, fitted.transitions.ravel()])
    assert crf.log_likelihood(fitted, features, labels, POSITIONS)[1] == pytest.approx(
        l2_gradient, abs=0.05
    )


def test_quality_counts_on_hand_computed_examples_and_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c\na b c\n\n \n \nd <#>\na b c ",
        "x x x x",
        "p q",
        "r p q r",
        "p q r",
    ]
    results = (
        check_and_drop_conflicting_columns(
            evaluate_quality(with_conflicting_columns(create_documents(spark, texts)))
        )
        .sort("doc_id")
        .collect()
    )
    assert [tuple(row[2:7]) for row in results] == [
        *[(0, 0, 0, 0, 0)] * 3,
        (1, 3, 0, 0, 0),
        (1, 1, 0, 0, 0),
        (3, 13, 0, 0, 0),
        (1, 30_000, 0, 0, 0),
        (11, 13, 3, 1, 9),
        (4, 4, 0, 0, 4),
        (2, 2, 0, 0, 0),
        (4, 4, 0, 0, 0),
        (3, 3, 0, 0, 0),
    ]
    assert all(row.base_failed and not row.kept for row in results)


def test_filters_by_content_share_of_full_text(spark):
    texts = [
        f"{make_menu(1, 6)}\n\n{generate_prose(2, 72)}\n{make_menu(3, 6)}",
        f"{generate_prose(4, 30)}\n{make_menu(5, 60)}",
        generate_prose(6, 50),
        generate_prose(6, 49),
        f"{generate_prose(7, 60_000)}\n"
        + "\n".join(make_menu(seed, 40) for seed in range(1000)),
        generate_prose(6, 50),
    ]
    results = evaluate_quality(create_documents(spark, texts)).sort("doc_id").collect()
    assert (
        results[0].boilerplate_lines == [0, 4] and results[0].content_share == 72 / 94
    )
    assert [row.base_failed for row in results] == [
        False,
        False,
        False,
        True,
        False,
        False,
    ]
    assert rows(
        check_and_drop_conflicting_columns(
            drop_low_quality(with_conflicting_columns(create_documents(spark, texts)))
        ),
        "doc_id",
    ) == [(0,), (2,), (5,)]


def test_training_on_labels_corrects_untrained_model_errors(spark):
    texts = [
        generate_prose(seed).upper() if seed % 2 else make_menu(seed, 60)
        for seed in range(80)
    ]
    labels = create_df(
        spark,
        "doc_id bigint, quality int",
        [(seed, seed % 2) for seed in range(60)] + [(None, 0), (61, None)],
    )
    docs = create_documents(spark, texts)
    assert rows(drop_low_quality(docs)) == []
    assert rows(drop_low_quality(docs, fit_line_model(docs, labels)), "doc_id") == [
        (seed,) for seed in range(1, 80, 2)
    ]
    assert fit_line_model(docs, labels.where("quality = 1")) is UNTRAINED_MODEL


def test_handles_empty_input_and_null_text(spark):
    assert (
        fit_line_model(
            create_documents(spark, []),
            create_df(spark, "doc_id bigint, quality int", []),
        )
        is UNTRAINED_MODEL
    )
    assert rows(evaluate_quality(create_documents(spark, []))) == []
    assert rows(evaluate_quality(create_documents(spark, [None])), "kept") == [(False,)]


def test_sample_quality_counts_match_reference_sql(spark, sample_dir):
    assert_agrees_with_sql(
        queries.quality_verdicts(spark, sample_dir(0.01)),
        "quality_counts",
        sample_dir(0.01),
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs, labels = (
        queries.read_corpus(spark, sample_dir(0.1), table)
        for table in ("documents", "labels")
    )
    predictions_df = evaluate_quality(
        docs.join(labels.where("doc_id % 2 = 1"), "doc_id"),
        fit_line_model(docs, labels.where("doc_id % 2 = 0")),
    )
    accuracy_df = predictions_df.where("NOT base_failed").selectExpr(
        "avg(int(kept = (quality = 1)))"
    )
    assert accuracy_df.first()[0] > 0.99

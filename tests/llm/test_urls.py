"""Tests for URL rules and the character n-gram models. All URLs are synthetic."""

import math
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.frames import digest
from holdfast.llm.urls import ALLOW, BLOCK, CALIBRATION_FOLDS, Rule, classify_urls
from tests.comparison import get_final_plan, rows
from tests.fleet import create_df
from tests.llm.corpus import (
    assert_agrees_with_sql,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

RULES = [Rule(ALLOW, "good.test"), Rule(BLOCK, "spam.test")]
TOPICS = {
    ALLOW: "science library history garden museum recipes".split(),
    BLOCK: "casino pills jackpot xxx bets loan".split(),
}


def create_pages(spark, urls):
    return create_df(spark, "page_id bigint, url string", enumerate(urls))


def generate_urls(verdict, domain, count):
    rng = random.Random(verdict + domain)
    return [
        "http://{}-{}.{}/{}/{}".format(
            *rng.sample(TOPICS[verdict], 2), domain, *rng.sample(TOPICS[verdict], 2)
        )
        for _ in range(count)
    ]


def mean_log_likelihood(url, train_urls, order=4, min_context=3):
    def extract_ngrams(text):
        padded = "\x02" * order + text.removeprefix("http://") + "\x03"
        return [
            ([padded[end - k : end] for k in range(order + 1)], padded[end])
            for end in range(order, len(padded))
        ]

    ngram_counts = defaultdict(Counter)
    for contexts, character in (
        ngram for train_url in train_urls for ngram in extract_ngrams(train_url)
    ):
        for context in contexts:
            ngram_counts[context][character] += 1
    total = 0
    for contexts, character in extract_ngrams(url):
        probability = 1 / 256
        for counts in (
            ngram_counts[context]
            for context in contexts
            if ngram_counts[context].total() >= min_context
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / len(extract_ngrams(url))


@pytest.fixture(scope="module")
def judged(spark):
    matched_urls = generate_urls(ALLOW, "good.test", 150) + generate_urls(
        BLOCK, "spam.test", 150
    )
    unmatched_urls = generate_urls(ALLOW, "new.example", 40) + generate_urls(
        BLOCK, "new.example", 40
    )
    result_df = classify_urls(create_pages(spark, matched_urls + unmatched_urls), RULES)
    return (
        result_df.withColumn(
            "held_out", F.xxhash64(digest("url")) % CALIBRATION_FOLDS == 0
        )
        .sort("page_id")
        .collect()
    )


def test_models_classify_hosts_without_matching_rule(judged):
    assert [(row.rule, row.verdict) for row in judged[300:]] == [(None, ALLOW)] * 40 + [
        (None, BLOCK)
    ] * 40


def test_models_train_on_reviewed_urls_without_rules(spark):
    train_rows = [
        (url, verdict)
        for verdict in TOPICS
        for url in generate_urls(verdict, "a.example", 60)
    ]
    eval_rows = [
        ("http://casino-loan.example/xxx", None),
        ("http://museum.example/history", "unsure"),
    ]
    result_df = classify_urls(
        create_df(spark, "url string, review string", train_rows + eval_rows),
        [],
        reviewed="review",
    )
    assert rows(result_df.where("url NOT LIKE '%.a.example/%'"), "url", "verdict") == [
        (eval_rows[0][0], BLOCK),
        (eval_rows[1][0], ALLOW),
    ]


def test_log_ratio_matches_reference_witten_bell_models(judged):
    train_urls = {
        verdict: {
            row.url
            for row in judged[:300]
            if row.verdict == verdict and not row.held_out
        }
        for verdict in TOPICS
    }
    for row in judged[::47]:
        expected = mean_log_likelihood(
            row.url, train_urls[BLOCK]
        ) - mean_log_likelihood(row.url, train_urls[ALLOW])
        assert row.log_ratio == pytest.approx(expected, abs=1e-5)


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark):
    cases = [
        (
            "HTTP://WWW.Example.COM/en/x?y#z",
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
        ),
        ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/"),
        ("http://a.example.com/en/", "a.example.com", "/en/", "example.com/en/"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None),
        ("x://net/fr/\n😀", "net", "/fr/\n😀", "net/fr/"),
        ("http://É.com:80/", "É.com:80", "/", None),
        ("http://a.org/" + "long" * 20_000, "a.org", "/" + "long" * 20_000, None),
        ("example.com/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    result_df = check_and_drop_conflicting_columns(
        classify_urls(
            with_conflicting_columns(create_pages(spark, [case[0] for case in cases])),
            queries.URL_RULES,
        )
    )
    results = result_df.sort("page_id").collect()
    assert [(row.url, row.host, row.path, row.rule) for row in results] == cases
    assert [row.verdict for row in results if row.rule] == [
        ALLOW,
        BLOCK,
        BLOCK,
        ALLOW,
        ALLOW,
        BLOCK,
    ]
    assert all(
        row.verdict == (BLOCK if row.block_probability > 0.5 else ALLOW)
        for row in results
        if not row.rule
    )


def test_defaults_to_allow_without_rules_and_handles_empty_input(spark):
    assert rows(
        classify_urls(create_pages(spark, ["http://a.test/"]), []),
        "verdict",
        "block_probability",
    ) == [(ALLOW, 0.5)]
    assert rows(classify_urls(create_pages(spark, []), RULES)) == []


def test_sample_rule_verdicts_match_reference_sql(spark, sample_dir):
    assert_agrees_with_sql(
        queries.url_verdicts(spark, sample_dir(0.01)), "url_rules", sample_dir(0.01)
    )


def test_large_rule_table_uses_equi_join_without_python_udfs(spark):
    host_rules_df = spark.range(50_000).selectExpr(
        "'block' AS verdict", "concat('H', id, '.test') AS host", "'/' AS path"
    )
    path_rules_df = spark.range(50_000).selectExpr(
        "'allow'", "'h0.test'", "nullif(concat('/', id), '/4')"
    )
    urls = [
        "http://a.h7.test/x",
        "http://ah7.test/x",
        "http://h0.test/123456",
        "http://h0.test/4",
        "http://h0.test",
    ]
    result_df = classify_urls(
        create_pages(spark, urls), host_rules_df.union(path_rules_df)
    )
    assert rows(result_df, "page_id", "rule") == list(
        enumerate(["H7.test/", None, "h0.test/12345", "H0.test/", None])
    )
    assert not any(
        operator in get_final_plan(result_df)
        for operator in ("Python", "NestedLoop", "Cartesian")
    )


def test_probabilities_match_gaussian_calibration_on_held_out_urls(spark):
    urls = set(
        generate_urls(ALLOW, "good.test", 200)
        + generate_urls(ALLOW, "spam.test", 100)
        + generate_urls(BLOCK, "good.test", 100)
    )
    is_held_out = F.pmod(F.xxhash64(digest("url")), F.lit(CALIBRATION_FOLDS)) == 0
    results = (
        classify_urls(create_pages(spark, sorted(urls)), RULES, order=0)
        .withColumn("held_out", is_held_out)
        .collect()
    )
    scores_by_class = [
        [row.log_ratio for row in results if row.held_out and row.verdict == verdict]
        for verdict in (ALLOW, BLOCK)
    ]
    sum_of_squares = sum(
        len(scores) * statistics.pvariance(scores) for scores in scores_by_class
    )
    pooled_std = math.sqrt(sum_of_squares / (sum(map(len, scores_by_class)) - 2))
    for row in results:
        allow, block = (
            len(s)
            * statistics.NormalDist(statistics.mean(s), pooled_std).pdf(row.log_ratio)
            for s in scores_by_class
        )
        assert row.block_probability == pytest.approx(block / (allow + block), abs=1e-5)
    assert any(0.01 < row.block_probability < 0.99 for row in results)

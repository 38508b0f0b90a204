"""Tests that join operators match nested-loop results without using nested-loop joins."""

import random

import pytest
from pyspark.sql import functions as F

from holdfast.operators import as_of, lookup, match_prefixes, points_within
from tests.comparison import get_final_plan, sort_null_safe, rows
from tests.fleet import create_df


def test_lookup_allows_aqe_skew_join_alongside_aggregates_and_other_lookups(spark_with):
    spark = spark_with(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    log = spark.range(60_000).selectExpr("if(id % 3 = 0, -1, id % 500) AS key", "id")
    totals = log.groupBy("key").agg(F.count("*").alias("total"))
    joined = lookup(
        lookup(log, totals, "key"), totals.withColumnRenamed("total", "again"), "key"
    )
    assert (
        get_final_plan(
            joined.groupBy("key").agg(F.max(F.expr("id + total + again")))
        ).count("skew=true")
        == 2
    )


def test_lookup_plan_is_deterministic(spark):
    assert lookup(spark.range(5), spark.range(3), "id").sameSemantics(
        lookup(spark.range(5), spark.range(3), "id")
    )


def test_lookup_never_matches_null_keys(spark):
    left = create_df(spark, "key string", [("a",), (None,)])
    right = create_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert rows(lookup(left, right, "key")) == [(None, None), ("a", 1)]


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup(
            create_df(spark, "key int", [(1,)]),
            create_df(spark, "key bigint", [(1,)]),
            "key",
        )


def test_as_of_join_includes_exact_matches_and_preserves_duplicate_probes(either_spark):
    states = create_df(
        either_spark,
        "key string, at int, value string",
        [("a", 2, "x"), ("a", 5, None), ("b", 0, "y")],
    )
    probes = create_df(
        either_spark,
        "key string, at int",
        [("a", 1), ("a", 2), ("a", 4), ("a", 4), ("a", 9), ("c", 9)],
    )
    assert rows(
        as_of(probes, states, "key", "at"), "key", "at", "state.at", "state.value"
    ) == [
        ("a", 1, None, None),
        ("a", 2, 2, "x"),
        ("a", 4, 2, "x"),
        ("a", 4, 2, "x"),
        ("a", 9, 5, None),
        ("c", 9, None, None),
    ]


def test_points_within_matches_nested_loop_join(either_spark):
    rng = random.Random(3)
    intervals = {
        (rng.choice("ab"), rng.randrange(120), rng.randrange(120)) for _ in range(40)
    }
    points = [(rng.choice("aaac"), rng.randrange(120), number) for number in range(400)]
    expected = [
        (key, start, end, at, number)
        for key, start, end in intervals
        for point_key, at, number in points
        if point_key == key and start <= at < end
    ]
    joined = points_within(
        create_df(either_spark, "key string, start int, end int", intervals),
        create_df(either_spark, "key string, at int, number int", points),
        "key",
        "start",
        "end",
        "at",
    )
    assert rows(joined) == sort_null_safe(expected)


def test_prefixes_match_literally_without_requiring_trailing_slash(spark):
    texts = ["a/b/c", "a/bc", "A/b", "a%", "😀x", "", None]
    prefixes = ["a/", "a/b", "a/b/c/d", "a%", "_", "😀", "", None]
    expected = [
        (text, prefix)
        for text in texts
        for prefix in prefixes
        if text and prefix and text.startswith(prefix)
    ]
    matches = match_prefixes(
        create_df(spark, "text string", zip(texts)),
        "text",
        create_df(spark, "p string", zip(prefixes)),
        "p",
    )
    assert rows(matches) == sort_null_safe(expected)
    assert "NestedLoop" not in get_final_plan(matches)

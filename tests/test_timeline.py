"""Test that sliced windows match a per-key reference loop and that hot keys are split."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from holdfast.operators import Timeline
from holdfast.operators.measures import (
    Following,
    LastKnown,
    Previous,
    RunningCount,
    RunningMax,
    RunningMin,
    RunningSum,
)
from tests.comparison import get_final_plan, sort_null_safe, rows
from tests.fleet import create_df

SCHEMA = "key string, seq bigint, value bigint"


def generate_random_log():
    rng = random.Random(7)
    keys = ["hot"] * 6 + ["warm", "warm", "cold", None]
    return [
        (rng.choice(keys), seq, rng.choice([None, None, None, *range(-2, 3)]))
        for seq in range(-20, 130)
    ]


def group_log_by_key(log_rows, descending=False):
    for _, key_rows in groupby(sort_null_safe(set(log_rows)), key=lambda row: row[0]):
        yield list(key_rows)[:: -1 if descending else 1]


@pytest.mark.parametrize("descending", [False, True])
def test_measures_match_per_key_reference_loop(either_spark, descending):
    log_rows = generate_random_log()
    expected = []
    for key_rows in group_log_by_key(log_rows, descending):
        values = [None, *[row[2] for row in key_rows], None]
        for index, row in enumerate(key_rows, start=1):
            non_null = [value for value in values[: index + 1] if value is not None]
            preceding_non_null = [
                value for value in values[:index] if value is not None
            ]
            extrema = max(non_null, default=None), min(preceding_non_null, default=None)
            expected.append(
                (
                    *row,
                    values[index - 1],
                    values[index + 1],
                    [None, *non_null][-1],
                    sum(non_null),
                    index,
                    *extrema,
                )
            )

    df = create_df(either_spark, SCHEMA, log_rows + log_rows[::4])
    timeline = Timeline.of(df, "key", "seq")
    scanned_df = (timeline.reversed() if descending else timeline).scan(
        df,
        distinct=True,
        previous=Previous("value"),
        following=Following("value"),
        known=LastKnown("value"),
        total=RunningSum("value"),
        place=RunningCount(),
        high=RunningMax("value"),
        low_before=RunningMin("value", before=True),
    )
    assert rows(Timeline.release(scanned_df)) == sort_null_safe(expected)


@pytest.mark.parametrize("places", [1, 2, 11])
def test_look_ahead_crosses_any_number_of_slices(slicing_spark, places):
    df = create_df(slicing_spark, SCHEMA, generate_random_log())
    expected = [
        (
            row[1],
            key_rows[index + places][1] if index + places < len(key_rows) else None,
        )
        for key_rows in group_log_by_key(generate_random_log())
        for index, row in enumerate(key_rows)
    ]
    result_df = Timeline.of(df, "key", "seq").look_ahead(
        df, places, "later", F.col("seq")
    )
    assert rows(result_df, "seq", "later") == sort_null_safe(expected)


def test_splits_hot_key_with_non_uniform_order_values(spark):
    df = spark.range(1_500_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "id * id * id AS seq"
    )
    slice_sizes_df = (
        Timeline.of(df, "key", "seq").scan(df).groupBy("key", "_hot", "_slice").count()
    )
    assert rows(slice_sizes_df.where("_hot").select("key").distinct()) == [(-1,)]
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 250_000


def test_balanced_keys_use_single_window_without_joins(spark):
    df = spark.range(300_000).selectExpr("id % 1000 AS key", "id AS seq")
    scanned_df = Timeline.of(df, "key", "seq").scan(
        df, distinct=True, previous=Previous("seq")
    )
    plan = get_final_plan(scanned_df.where("previous IS NULL"))
    assert (plan.count("Exchange"), plan.count("Window"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_deduplicates_heavily_repeated_rows_before_shuffle(slicing_spark):
    df = create_df(slicing_spark, SCHEMA, [("key", 1, 5)] * 40 + [("key", 2, 6)])
    timeline = Timeline.of(df, "key", "seq")
    assert timeline.cuts.piled
    assert rows(
        timeline.scan(df, distinct=True, total=RunningSum("value")), "seq", "total"
    ) == [(1, 5), (2, 11)]

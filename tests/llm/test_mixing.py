"""Test that source mixing reaches each source's target size to within one document."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.mixing import (
    NUM_SALTS,
    MixConfig,
    cycling_weights,
    mix,
    named_weights,
    plan_mix,
)
from tests.comparison import get_final_plan, rows
from tests.fleet import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def create_corpus(spark, sizes_by_source):
    doc_specs = [
        (size, source) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return create_df(
        spark,
        SCHEMA,
        [
            (doc_id, "w " * size, source)
            for doc_id, (size, source) in enumerate(doc_specs)
        ],
    )


def assert_systematic_sample(plan_rows):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        target = source_rows[0].target
        sampling_rate = source_rows[0].target / max(source_rows[0].source_size, 1)
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs_df = create_corpus(
        spark, {"B": [500] * 2, "a": [10], "z": [90], "é": [50] * 2, None: [400]}
    )
    plan_df = plan_mix(docs_df, MixConfig(cycling_weights(1, 2, 3)))
    targets = {
        source: round(target, 6) for source, target in rows(plan_df, "source", "target")
    }
    assert targets == {
        "B": round(1000 / 3, 6),
        "a": 30,
        "z": 270,
        "é": 300,
        None: round(2000 / 3, 6),
    }


def test_skewed_source_is_sampled_evenly_and_deterministically(spark, spark_with):
    rng = random.Random(4)
    sizes = {
        "hot": [7] * 1500 + [int(rng.paretovariate(1)) for _ in range(1500)],
        "rare": range(150),
        "none": [5],
    }
    config = MixConfig(named_weights({"hot": 1, "rare": 2}), share=0.9)
    plan_df = plan_mix(create_corpus(spark, sizes), config)
    assert_systematic_sample(plan_df.collect())
    assert rows(plan_df.where("source = 'none'"), "copies") == [(0,)]
    assert "Python" not in get_final_plan(plan_df)
    repartitioned_df = create_corpus(
        spark_with({"spark.sql.shuffle.partitions": "7"}), sizes
    ).repartition(5)
    assert rows(plan_mix(repartitioned_df, config)) == rows(plan_df)
    assert rows(
        plan_mix(repartitioned_df, MixConfig(config.weights, 0.9, seed=1))
    ) != rows(plan_df)


def test_mix_replicates_edge_case_rows_as_planned(spark):
    input_rows = (
        [(None, text, "odd") for text in EDGE_CASE_TEXTS]
        + [(1, "a b", None)] * 3
        + [(2, "w " * 100_000, "big"), (3, "", "mute")]
    )
    docs_df = with_conflicting_columns(create_df(spark, SCHEMA, input_rows))
    config = MixConfig(cycling_weights(1), share=2.0)
    plan_rows = check_and_drop_conflicting_columns(plan_mix(docs_df, config)).collect()
    assert_systematic_sample(plan_rows)
    assert {row.source: row.target for row in plan_rows} == {
        "odd": 18,
        None: 18,
        "mute": 0,
        "big": 2 * 100_012 - 36,
    }
    expected_counts = Counter(row[:3] for row in plan_rows for _ in range(row.copies))
    assert (
        Counter(rows(check_and_drop_conflicting_columns(mix(docs_df, config))))
        == expected_counts
    )


def test_empty_input_returns_no_rows_and_invalid_config_raises(spark):
    assert rows(mix(create_corpus(spark, {}), MixConfig(cycling_weights(1)))) == []
    with pytest.raises(ValueError, match="one copy"):
        MixConfig(cycling_weights(1), max_copies=0)


def test_sample_mix_targets_sum_to_total_word_count(spark, sample_dir):
    plan_df = queries.source_mix(spark, sample_dir(0.01))
    assert_agrees_with_sql(plan_df, "source_sizes", sample_dir(0.01))
    plan_rows = plan_df.collect()
    assert_systematic_sample(plan_rows)
    assert sum({row.source: row.target for row in plan_rows}.values()) == pytest.approx(
        sum(row.size for row in plan_rows)
    )


def test_copy_counts_match_sequential_systematic_sampling(spark):
    rng = random.Random(3)
    docs_df = create_corpus(
        spark, {source: [rng.randrange(12) for _ in range(90)] for source in "abc"}
    )
    row_hash = F.xxhash64(F.lit(0), *docs_df.columns, *map(F.isnull, docs_df.columns))
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(0), "source"), 11) / 2**53
    plan_df = plan_mix(docs_df, MixConfig(cycling_weights(1, 2, 5))).withColumns(
        {"draw": row_hash, "offset": offset}
    )
    running_totals = {}
    for row in sorted(
        plan_df.collect(), key=lambda row: (row.size, row.draw % NUM_SALTS, row.draw)
    ):
        prev_total = running_totals.get(row.source, row.offset)
        running_totals[row.source] = prev_total + row.target / row.source_size
        assert row.copies == math.floor(running_totals[row.source]) - math.floor(
            prev_total
        )

"""Test dual-tree assignment against brute force, and codebook fitting against Lloyd's algorithm and SQL."""

import math

import numpy as np
import pytest

from holdfast.llm import queries
from holdfast.llm.dual_tree import assign_to_codebooks
from holdfast.llm.vector_codes import (
    Codebooks,
    encode_vectors,
    fit_codebooks,
    refine_codebooks,
)
from tests.comparison import rows
from tests.fleet import create_df, write_rows
from tests.llm.corpus import (
    assert_agrees_with_sql,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def reference_assignment(subvectors, codebooks):
    distances = ((subvectors[:, :, None] - codebooks[:, None]) ** 2).sum(axis=3)
    membership = (
        distances.argmin(axis=2)[:, :, None] == np.arange(codebooks.shape[1])
    ).astype(np.int64)
    return (
        distances.argmin(axis=2),
        membership.transpose(0, 2, 1) @ subvectors,
        membership.sum(axis=1),
    )


@pytest.mark.parametrize("spread", [1, 3, 1000])
def test_dual_tree_matches_brute_force_across_sizes_and_ties(spread):
    rng = np.random.default_rng(spread)
    for num_vectors, num_entries, dim in [
        (1, 1, 1),
        (2, 64, 4),
        (17, 3, 2),
        (700, 1, 3),
        (1000, 64, 4),
        (333, 37, 9),
    ]:
        subvectors, codebooks = (
            rng.integers(-spread, spread, (3, count, dim))
            for count in (num_vectors, num_entries)
        )
        for actual, expected in zip(
            assign_to_codebooks(subvectors, codebooks),
            reference_assignment(subvectors, codebooks),
        ):
            assert np.array_equal(actual, expected)


def test_bounds_prune_most_distance_computations_and_all_for_identical_subvectors():
    rng = np.random.default_rng(0)
    subvectors = np.floor(rng.normal(0, 32, (2, 4096, 4))).astype(np.int64)
    assert (
        assign_to_codebooks(subvectors, subvectors[:, :64]).measured < 2 * 4096 * 64 / 3
    )
    assignment = assign_to_codebooks(
        np.repeat(subvectors[:, -1:], 4096, axis=1), subvectors[:, :64]
    )
    assert assignment.measured == 0 and assignment.counts.max() == 4096


def test_fit_matches_lloyd_with_malformed_and_duplicate_rows_across_partitionings(
    spark,
):
    rng = np.random.default_rng(1)
    valid_rows = [
        (n // 2, rng.normal(0, 1, 7).astype(np.float32).tolist()) for n in range(200)
    ]
    valid_rows += [(-1, []), (-2, [-0.001]), (None, [5.0] * 7), *valid_rows[:3]]
    invalid_rows = [
        (-9, None),
        *[
            (-9, [0.0, invalid] * 9)
            for invalid in (None, math.nan, math.inf, -math.inf)
        ],
    ]
    sorted_rows = sorted(valid_rows, key=lambda row: (row[0] is None, row[0], row[1]))
    scaled = np.floor(
        256 * np.array([vector + [0] * (8 - len(vector)) for _, vector in sorted_rows])
    ).astype(np.int64)
    subvectors = scaled.reshape(-1, 4, 2).transpose(1, 0, 2)
    expected = subvectors[:, :9]
    for _ in range(3):
        _, sums, counts = reference_assignment(subvectors, expected)
        expected = np.where(
            counts[:, :, None] > 0, sums // np.maximum(counts, 1)[:, :, None], expected
        )

    vectors = create_df(spark, VECTOR_SCHEMA, invalid_rows + valid_rows)
    for df in (
        vectors.coalesce(1),
        with_conflicting_columns(vectors).repartition(7, "vec_id"),
    ):
        codebooks = fit_codebooks(df, parts=4, entries=9, rounds=3)
        assert np.array_equal(codebooks.entries, expected)
    entry_ids = reference_assignment(subvectors, expected)[0]
    reconstructed = (
        np.take_along_axis(expected, entry_ids[:, :, None], axis=1)
        .transpose(1, 0, 2)
        .reshape(-1, 8)
    )
    encoded = check_and_drop_conflicting_columns(
        encode_vectors(with_conflicting_columns(vectors), codebooks)
    )
    encoded = encoded.withColumn("back", codebooks.decode("code"))
    codes = map(bytes, entry_ids.T.tolist())
    errors = ((scaled - reconstructed) ** 2).sum(axis=1).tolist()
    assert rows(encoded, "code", "error", "back") == sorted(
        zip(codes, errors, ((reconstructed + 0.5) / 256).tolist())
    )


def test_vector_codes_handles_empty_input_few_vectors_and_null_labels(spark, tmp_path):
    def run_query(name, values):
        records = [
            {"vec_id": n, "embedding": [x / 256] * 16, "label": None}
            for n, x in enumerate(values)
        ]
        write_rows(
            tmp_path / name / "embeddings.parquet",
            f"{VECTOR_SCHEMA}, label int",
            records,
        )
        return rows(
            queries.vector_codes(spark, str(tmp_path / name)),
            "vec_id",
            "code",
            "error",
            "label_error",
        )

    assert run_query("none", []) == []
    assert run_query("few", [5, 9, 5]) == [
        (0, "00" * 16, 0, 0),
        (1, "01" * 16, 0, 0),
        (2, "00" * 16, 0, 0),
    ]
    assert run_query("more", [*range(0, 640, 10), 633])[-2:] == [
        (63, "3f" * 16, 16, 80),
        (64, "3f" * 16, 64, 80),
    ]


def test_refining_saved_codebooks_matches_uninterrupted_fit(spark, out):
    embeddings = (
        np.random.default_rng(2).normal(0, 1, (120, 6)).astype(np.float32).tolist()
    )
    vectors = with_conflicting_columns(
        create_df(
            spark, VECTOR_SCHEMA, [*enumerate(embeddings), (-1, None), (-2, [math.nan])]
        )
    )
    partial_fit, full_fit = (
        fit_codebooks(vectors, parts=3, entries=5, rounds=rounds, scale=100)
        for rounds in (1, 2)
    )
    partial_fit.save(spark, out.location)
    refined = refine_codebooks(vectors, Codebooks.load(spark, out.location))
    assert np.array_equal(refined.entries, full_fit.entries) and not np.array_equal(
        refined.entries, partial_fit.entries
    )
    assert np.array_equal(
        refine_codebooks(vectors.limit(0), full_fit, rounds=1000).entries,
        full_fit.entries,
    )

    fit_codebooks(vectors.limit(0)).save(spark, out.location)
    assert Codebooks.load(spark, out.location).entries.shape == (16, 0, 1)


def test_fit_rejects_oversized_values_and_too_many_entries(spark):
    with pytest.raises(ValueError, match="too large"):
        fit_codebooks(create_df(spark, VECTOR_SCHEMA, [(1, [1e30])]))
    with pytest.raises(ValueError, match="entries from 1 to 256"):
        fit_codebooks(create_df(spark, VECTOR_SCHEMA, []), entries=257)


def test_vector_codes_matches_sql_on_sample_embeddings(spark, sample_dir):
    assert_agrees_with_sql(
        queries.vector_codes(spark, sample_dir(0.1)),
        "vector_code_errors",
        sample_dir(0.1),
    )

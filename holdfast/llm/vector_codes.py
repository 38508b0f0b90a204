"""Product quantization to one byte per subvector, with codebooks fitted by Lloyd's algorithm in integer arithmetic.

Each iteration is one scan. Tasks assign vectors in blocks using dual-tree search and emit one partial sum per centroid,
so vectors are never shuffled and duplicates cause no skew. Integer sums make results independent of partitioning.

A vector is *valid* unless it is null or has a null, infinite or NaN component. Rows with invalid vectors are dropped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.chunks import unflatten_bytes, concat_ranges, to_struct_array
from holdfast.llm.dual_tree import assign_to_codebooks
from holdfast.llm.frames import typed_literal, restore_columns, id_or_max, set_aside
from holdfast.sources.tables import Table

MAX_ENTRIES = 256
_BLOCK_COMPONENTS = 1 << 18


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Integer centroids (`entries`) with shape (subvector, centroid, component), in units of 1 / `scale`."""

    entries: np.ndarray
    scale: int

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "Codebooks":
        """Load the latest codebooks saved at `location`."""
        row = Table(spark, location).read().first()
        return cls(np.array(row.components, np.int64).reshape(row.shape), row.scale)

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the codebooks as a single-row table, so later jobs can decode existing codes and encode new vectors."""
        shape = typed_literal(list(self.entries.shape), "array<int>").alias("shape")
        components = typed_literal(
            self.entries.ravel().tolist(), "array<bigint>"
        ).alias("components")
        Table(spark, location).replace(
            spark.range(1).select(F.lit(self.scale).alias("scale"), shape, components)
        )

    def blocks(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Quantize valid vectors into bounded-size integer blocks with shape (subvector, vector, component)."""
        parts, _, width = self.entries.shape
        step = max(_BLOCK_COMPONENTS // (parts * width), 1)
        return (
            _quantize(vectors[row : row + step], parts, width, self.scale)
            for row in range(0, len(vectors), step)
        )

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code's centroids, using the midpoint of each component's quantization step."""
        table = typed_literal(
            ((self.entries + 0.5) / self.scale).tolist(), "array<array<array<double>>>"
        )

        def get_centroid(codebook: Column, index: Column) -> Column:
            return F.get(
                codebook,
                F.conv(F.hex(F.substring(code, index + 1, 1)), 16, 10).cast("int"),
            )

        return F.flatten(F.transform(table, get_centroid))


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    vector: str = "embedding",
    key: str = "vec_id",
) -> Codebooks:
    """Split valid vectors into `parts` equal contiguous subvectors and fit a codebook of `entries` centroids to each.

    A component x is quantized to floor(`scale` * x). Centroids are initialized from the vectors with the smallest keys,
    with nulls last and ties broken by vector value. Each iteration updates every centroid to the floored mean of its
    assigned subvectors, leaving centroids of empty clusters unchanged. Rows are not deduplicated.

    Vectors, including empty ones, are zero-padded to the maximum length rounded up to a multiple of `parts`. The number
    of centroids is capped at the number of vectors, which may be zero. No other columns are read.
    """
    if min(parts, entries, scale) < 1 or rounds < 0 or entries > MAX_ENTRIES:
        raise ValueError(
            f"parts and scale must be positive, rounds not negative, and entries from 1 to {MAX_ENTRIES}"
        )
    valid_df = vectors.select(
        id_or_max(key).alias("id"), F.col(vector).alias("vector")
    ).where(_is_valid_vector("vector"))
    seeds = (
        valid_df.orderBy("id", "vector")
        .limit(entries)
        .toArrow()["vector"]
        .combine_chunks()
    )
    width = math.ceil((valid_df.agg(F.max(F.size("vector"))).first()[0] or 1) / parts)
    codebooks = Codebooks(_quantize(seeds, parts, width, scale), scale)
    for _ in range(rounds if len(seeds) else 0):
        codebooks = _run_lloyd_iteration(valid_df.select("vector"), codebooks)
    return codebooks


def refine_codebooks(
    vectors: DataFrame, codebooks: Codebooks, rounds: int = 1, vector: str = "embedding"
) -> Codebooks:
    """Refine `codebooks` on all valid `vectors` for up to `rounds` more iterations, stopping early on convergence.

    Centroid indices are stable, but existing codes refer to the old centroids. Irregular and duplicate rows are handled
    as in `fit_codebooks`. Vectors longer than the codebook dimension raise an error. Empty input is a no-op.
    """
    if rounds < 0:
        raise ValueError(f"the number of rounds cannot be {rounds}")
    valid_df = vectors.select(F.col(vector).alias("vector")).where(
        _is_valid_vector("vector")
    )
    for _ in range(rounds if codebooks.entries.size else 0):
        previous = codebooks
        codebooks = _run_lloyd_iteration(valid_df, codebooks)
        if np.array_equal(previous.entries, codebooks.entries):
            break
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, vector: str = "embedding"
) -> DataFrame:
    """Return the rows with valid vectors, adding each vector's `code` and squared quantization `error`.

    A code has one byte per subvector: the index of the nearest centroid, with ties going to the lowest index. Duplicate
    rows get the same code, and short or empty vectors are zero-padded. A vector raises an error if it exceeds the
    codebook dimension or its distances would overflow 64 bits. Empty input produces empty output. Input columns are
    preserved unless an output column has the same name.
    """

    def encode_block(subvectors: np.ndarray) -> pa.Array:
        indices = assign_to_codebooks(subvectors, codebooks.entries).entry
        centroids = codebooks.entries[np.arange(len(subvectors))[:, None], indices]
        code = unflatten_bytes(
            indices.T.astype(np.uint8).ravel(),
            np.arange(0, indices.size + 1, len(subvectors)),
        )
        return to_struct_array(
            code=code, error=((subvectors - centroids) ** 2).sum(axis=(0, 2))
        )

    def encode(batch: pa.Array) -> pa.Array:
        if not codebooks.entries.size:
            raise ValueError(
                "these codebooks were fitted to no vector, and can encode none"
            )
        return pa.concat_arrays(
            [encode_block(subvectors) for subvectors in codebooks.blocks(batch)]
        )

    valid_df = set_aside(vectors, vector=F.col(vector)).where(
        _is_valid_vector("vector")
    )
    encoded = valid_df.withColumn(
        "result", F.arrow_udf(encode, "code binary, error bigint")("vector")
    )
    return restore_columns(encoded.select("*", "result.*"), vectors, "code", "error")


def _run_lloyd_iteration(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Update the centroids once. The driver collects at most one row per codebook component, for any input size."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((2, *codebooks.entries.shape), np.int64)
        for batch in batches:
            for subvectors in codebooks.blocks(batch["vector"]):
                assignment = assign_to_codebooks(subvectors, codebooks.entries)
                sums += assignment.sums
                counts += assignment.counts[:, :, None]
        non_empty = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": non_empty,
                "total": sums.ravel()[non_empty],
                "parts": counts.ravel()[non_empty],
            }
        )

    by_cell = vectors.mapInArrow(
        sum_partition, "cell bigint, total bigint, parts bigint"
    ).groupBy("cell")
    indices, totals, cluster_sizes = (
        column.to_numpy()
        for column in by_cell.agg(F.sum("total"), F.sum("parts")).toArrow().columns
    )
    centroids = codebooks.entries.copy()
    np.put(centroids, indices, totals // cluster_sizes)
    return replace(codebooks, entries=centroids)


def _is_valid_vector(vector: str) -> Column:
    # array_contains never returns false for an array that is null or contains a null, so those rows are dropped too.
    non_finite_checks = [
        F.array_contains(vector, F.lit(value).cast("float"))
        for value in (math.nan, math.inf, -math.inf)
    ]
    return ~(non_finite_checks[0] | non_finite_checks[1] | non_finite_checks[2])


def _quantize(vectors: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    dimension = parts * width
    components = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    if sizes.max(initial=0) > dimension:
        raise ValueError(
            f"a vector has {sizes.max()} components, but the codebooks only {dimension}"
        )
    if np.abs(components).max(initial=0) >= math.sqrt(2**59 / dimension):
        raise ValueError(
            f"a component is too large for exact 64-bit distances at a scale of {scale}"
        )
    quantized = np.zeros(len(vectors) * dimension, np.int64)
    quantized[concat_ranges(dimension * np.arange(len(vectors)), sizes)] = components
    return quantized.reshape(len(vectors), parts, width).transpose(1, 0, 2)

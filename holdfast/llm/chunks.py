"""Helpers for processing text with NumPy in chunks that fit in task memory and the CPU cache."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 256


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in text order. Each has a source `row` and a `code` that indexes into `vocabulary`."""

    row: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit, unless the session already sets it.

    Spark's default suits narrow rows. Text batches reach that limit, and each task holds several off-heap copies.
    The setting must stay in place because results are evaluated lazily, when the caller writes them.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def chunk_ranges(*columns: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices with about `limit` bytes of text each. Longer texts are never split."""
    sizes = np.full(len(columns[0]), _ROW_BYTES)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def map_chunks(
    func: Callable[..., pa.Array],
    dtype: str,
    *columns: Column | str,
    limit: int = CHUNK_BYTES
) -> Column:
    """Apply `func` to chunks of `columns` in an Arrow UDF. It must return one value of SQL type `dtype` per row."""

    def process_batch(*arrays: pa.Array) -> pa.Array:
        chunks = chunk_ranges(*arrays, limit=limit)
        return pa.concat_arrays(
            [func(*[array[rows] for array in arrays]) for rows in chunks]
        )

    limit_arrow_batch_size(SparkSession.active())
    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for each filter on its result.
    return F.arrow_udf(process_batch, dtype).asNondeterministic()(*columns)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets including the end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    code = encoded.indices.to_numpy()[non_empty].astype(np.int64)
    return TokenizedTexts(
        pc.list_parent_indices(token_lists).to_numpy()[non_empty],
        code,
        encoded.dictionary,
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and 64-bit hash of each `width`-word shingle. Shorter texts, even empty, yield one shingle."""
    words = split_words(texts)
    counts = np.bincount(words.row, minlength=len(texts))
    offsets = sizes_to_offsets(np.maximum(counts, width))
    padded = np.zeros(offsets[-1], np.uint64)
    word_hashes = pd.util.hash_array(
        words.vocabulary.to_numpy(zero_copy_only=False), categorize=False
    )
    padded[concat_ranges(offsets[:-1], counts)] = word_hashes[words.code]
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for pos in range(width):
        hashes = splitmix64(hashes + padded[pos : pos + len(hashes)])
    n_shingles = np.maximum(counts - width + 1, 1)
    return (
        np.repeat(np.arange(len(texts)), n_shingles),
        hashes[concat_ranges(offsets[:-1], n_shingles)],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with pseudorandom output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + sizes[i])` for every i."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    row: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group `values` into `n_rows` lists, one per row. The values must be sorted by `row`."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(row, minlength=n_rows)).astype(np.int32), values
    )

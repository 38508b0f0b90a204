"""Document fingerprints based on polynomial prefix hashes.

A single pass computes the hashes of all prefixes of a text, modulo each of three primes. Spans of any length can then
be compared in constant time, and the longest common extension of any two positions is found by binary search.
Positions are zero-based code point offsets, and null text is treated as empty. The bases are fixed, so fingerprints
can be stored and compared across runs, but they are not resistant to deliberately crafted collisions.
"""

from copy import copy
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.llm.chunks import (
    map_chunks,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    to_struct_array,
    run_start_mask,
    splitmix64,
)
from holdfast.llm.frames import text_or_empty

# The three largest primes below 2 ** 31, and an arbitrary base for each.
PRIMES = (2_147_483_647, 2_147_483_629, 2_147_483_587)
BASES = (911_382_323, 972_663_749, 1_540_483_477)
BLOCK = 32

_MODULI = np.array(PRIMES, np.uint64)[:, None]
_HASH_FILTER_SIZE = 1 << 20

# Start (inclusive) and end (exclusive) offsets, one pair per text.
TextRange = tuple[np.ndarray, np.ndarray]


class Spans(NamedTuple):
    """Spans of the texts at index `row` that match their paired texts at `other_start`, sorted by row and start."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    other_start: np.ndarray

    def covered(self, range_start: np.ndarray, range_end: np.ndarray) -> np.ndarray:
        """Count the code points of each text in [`range_start`, `range_end`) that are covered by a span."""
        previous_end = np.where(run_start_mask(self.row), 0, np.roll(self.end, 1))
        start, end = np.clip(
            [np.maximum(self.start, previous_end), self.end],
            range_start[self.row],
            range_end[self.row],
        )
        return np.bincount(self.row, end - start, len(range_start)).astype(np.int64)


class PrefixHashes:
    """Prefix hashes for a batch of texts: entry i is the sum of (code point j + 1) * base ** j over all j < i.

    Position arguments hold one value per text.
    """

    def __init__(self, texts: pa.Array):
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.origins = sizes_to_offsets(self.lengths)[:-1]
        self.powers = _powers(BASES, self.lengths.max(initial=0) + 1)
        codes = np.frombuffer(
            str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
        ) + np.uint64(1)
        positions = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        self.sums = np.zeros((len(PRIMES), len(codes) + 1), np.uint64)
        for sums, powers, prime in zip(self.sums, self.powers, PRIMES):
            np.cumsum(_mod_inplace(powers[positions] * codes, prime), out=sums[1:])

    def digests(self) -> pa.Array:
        """Return each text's length and full-text hashes, encoded as 32 hex digits."""
        parts = np.vstack(
            [self.lengths.astype(np.uint64), self._span(0, self.lengths)]
        ).T.astype(">u4")
        return pa.array(np.frombuffer(parts.tobytes().hex().encode(), "S32")).cast(
            pa.string()
        )

    def same(
        self,
        start: np.ndarray,
        other: "PrefixHashes",
        other_start: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        """Check whether spans of these texts equal spans of `other`, shifting each hash by the other span's start."""
        shifted_hashes = (
            self._span(start, length) * other.powers[:, other_start] % _MODULI
        )
        return (
            shifted_hashes
            == other._span(other_start, length) * self.powers[:, start] % _MODULI
        ).all(axis=0)

    def extension(
        self,
        start: np.ndarray,
        other: "PrefixHashes",
        other_start: np.ndarray,
        backward: bool,
    ) -> np.ndarray:
        """Return the length of the longest match starting at the two offsets, or ending before them if `backward`."""
        max_lengths = (
            (start, other_start)
            if backward
            else (self.lengths - start, other.lengths - other_start)
        )
        low = np.zeros_like(self.lengths)
        high = np.minimum(*max_lengths)
        while (low < high).any():
            middle = (low + high + 1) // 2
            is_match = self.same(
                start - middle * backward,
                other,
                other_start - middle * backward,
                middle,
            )
            low = np.where(is_match, middle, low)
            high = np.where(is_match, high, middle - 1)
        return low

    def spans_in(
        self,
        text_range: TextRange,
        other: "PrefixHashes",
        other_range: TextRange,
        block: int,
    ) -> Spans:
        """Find the first match in `other_range` for each block of `text_range`, and extend it in both directions.

        Contiguous matching blocks are extended only once, and spans contained in another span are dropped.
        """
        row, start, other_start = self._blocks_in(text_range, other, other_range, block)
        is_run_start = run_start_mask(
            row, other_start - start, start // block - np.arange(len(row))
        )
        row = row[is_run_start]
        start = start[is_run_start]
        other_start = other_start[is_run_start]
        extend = partial(
            self._take(row).extension, start, other._take(row), other_start
        )
        backward_length = extend(backward=True)
        forward_length = extend(backward=False)
        spans = np.stack(
            [
                row,
                start - backward_length,
                start + forward_length,
                other_start - backward_length,
            ]
        )
        spans = spans[
            :, np.lexsort((-(start + forward_length), start - backward_length, row))
        ]
        return Spans(
            *spans[
                :,
                run_start_mask(
                    np.maximum.accumulate(self.origins[spans[0]] + spans[2])
                ),
            ]
        )

    def _blocks_in(
        self,
        text_range: TextRange,
        other: "PrefixHashes",
        other_range: TextRange,
        block: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row and both start offsets of each matching block. One prime's hash prefilters the candidates."""
        row, start = _sliding_windows(*text_range, block, step=block)
        other_row, other_start = _sliding_windows(*other_range, block, step=1)
        hash_filter = np.zeros(_HASH_FILTER_SIZE, bool)
        hash_filter[
            self._hashes(0, row, start, block).view(np.int64) & (_HASH_FILTER_SIZE - 1)
        ] = True
        is_candidate = hash_filter[
            other._hashes(0, other_row, other_start, block).view(np.int64)
            & (_HASH_FILTER_SIZE - 1)
        ]
        other_row = other_row[is_candidate]
        other_start = other_start[is_candidate]
        match_index = pc.index_in(
            self._keys(row, start, block), other._keys(other_row, other_start, block)
        )
        has_match = np.asarray(match_index.is_valid())
        return (
            row[has_match],
            start[has_match],
            other_start[match_index.drop_null().to_numpy()],
        )

    def _keys(self, row: np.ndarray, start: np.ndarray, length: int) -> pa.Array:
        keys = splitmix64(row.astype(np.uint64))
        for prime_index in range(len(PRIMES)):
            keys = splitmix64(keys + self._hashes(prime_index, row, start, length))
        return pa.array(keys)

    def _hashes(
        self, prime_index: int, row: np.ndarray, start: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the position-independent hash of each span, modulo the selected prime."""
        offset = self.origins[row] + start
        sums = self.sums[prime_index]
        prime = PRIMES[prime_index]
        return _mod_inplace(
            _mod_inplace(sums[length:][offset] - sums[offset], prime)
            * self._inverses[prime_index][start],
            prime,
        )

    @cached_property
    def _inverses(self) -> np.ndarray:
        return _powers(
            tuple(pow(base, -1, prime) for base, prime in zip(BASES, PRIMES)),
            self.powers.shape[1],
        )

    def _take(self, rows: np.ndarray) -> "PrefixHashes":
        subset = copy(self)
        subset.lengths, subset.origins = self.lengths[rows], self.origins[rows]
        return subset

    def _span(self, start: np.ndarray | int, length: np.ndarray) -> np.ndarray:
        offset = self.origins + start
        return (self.sums[:, offset + length] - self.sums[:, offset]) % _MODULI


def fingerprint(text: Column | str) -> Column:
    """Return a deterministic fingerprint of the text as 32 hex digits."""
    return map_chunks(
        lambda texts: PrefixHashes(texts).digests(), "string", text_or_empty(text)
    )


def common_extension(
    left: Column | str, left_start: Column, right: Column | str, right_start: Column
) -> Column:
    """Return the length of the longest match starting at the two offsets, or null if either is null or out of range."""
    starts = (
        F.coalesce(start.cast("bigint"), F.lit(-1))
        for start in (left_start, right_start)
    )
    return map_chunks(
        _common_extension_batch,
        "bigint",
        text_or_empty(left),
        text_or_empty(right),
        *starts,
    )


def spans_equal(
    left: Column | str,
    left_start: Column,
    right: Column | str,
    right_start: Column,
    length: Column,
) -> Column:
    """Return whether two spans are equal, or null if an offset or `length` is null or a span is out of range."""
    numbers = (
        F.coalesce(number.cast("bigint"), F.lit(-1))
        for number in (left_start, right_start, length)
    )
    return map_chunks(
        _spans_equal_batch,
        "boolean",
        text_or_empty(left),
        text_or_empty(right),
        *numbers,
    )


def shared_spans(left: Column | str, right: Column | str, block: int = BLOCK) -> Column:
    """Return the spans of `left` that also occur in `right`, as `start`, `end` (exclusive) and `other_start`.

    Each span is at least `block` long and cannot be extended at either end. A common substring of twice that length
    is always found, but may be missing less than a block at its ends if part of it also occurs elsewhere. Null or
    empty text has no shared spans.
    """
    schema = "array<struct<start: bigint, end: bigint, other_start: bigint>>"
    return map_chunks(
        partial(_shared_spans_batch, _validate_block_size(block)),
        schema,
        text_or_empty(left),
        text_or_empty(right),
    )


def compare_texts(
    left: Column | str, right: Column | str, block: int = BLOCK
) -> Column:
    """Return a struct of both fingerprints, the non-overlapping common `prefix` and `suffix` lengths, and `likeness`.

    The edited range lies between the prefix and suffix. A text's coverage is its prefix, suffix and the `shared_spans`
    in that range, and the similarity score `likeness` is the smaller coverage divided by the longer text's length. It
    is 1 only for equal texts (including empty ones), stays high under scattered edits and moved passages, and is near
    0 for unrelated texts. Each row is compared independently and without truncation, so duplicate rows get the same
    result and other columns have no effect.
    """
    schema = "left string, right string, prefix bigint, suffix bigint, likeness double"
    return map_chunks(
        partial(_compare_texts_batch, _validate_block_size(block)),
        schema,
        text_or_empty(left),
        text_or_empty(right),
    )


def _validate_block_size(block: int) -> int:
    if block < 1:
        raise ValueError(f"a block must hold at least one code point, not {block}")
    return block


def _common_extension_batch(
    left_texts: pa.Array, right_texts: pa.Array, *starts: pa.Array
) -> pa.Array:
    left = PrefixHashes(left_texts)
    right = PrefixHashes(right_texts)
    start, other_start = (column.to_numpy() for column in starts)
    in_bounds = (
        (np.minimum(start, other_start) >= 0)
        & (start <= left.lengths)
        & (other_start <= right.lengths)
    )
    return pa.array(
        left.extension(
            start * in_bounds, right, other_start * in_bounds, backward=False
        ),
        mask=~in_bounds,
    )


def _spans_equal_batch(
    left_texts: pa.Array, right_texts: pa.Array, *numbers: pa.Array
) -> pa.Array:
    left = PrefixHashes(left_texts)
    right = PrefixHashes(right_texts)
    start, other_start, length = spans = np.stack(
        [column.to_numpy() for column in numbers]
    )
    in_bounds = (
        (spans >= 0).all(axis=0)
        & (length <= left.lengths - start)
        & (length <= right.lengths - other_start)
    )
    return pa.array(
        left.same(
            start * in_bounds, right, other_start * in_bounds, length * in_bounds
        ),
        mask=~in_bounds,
    )


def _shared_spans_batch(
    block: int, left_texts: pa.Array, right_texts: pa.Array
) -> pa.Array:
    left = PrefixHashes(left_texts)
    right = PrefixHashes(right_texts)
    zeros = np.zeros_like(left.lengths)
    row, start, end, other_start = left.spans_in(
        (zeros, left.lengths), right, (zeros, right.lengths), block
    )
    return to_list_array(
        row,
        to_struct_array(start=start, end=end, other_start=other_start),
        len(left_texts),
    )


def _compare_texts_batch(
    block: int, left_texts: pa.Array, right_texts: pa.Array
) -> pa.Array:
    left = PrefixHashes(left_texts)
    right = PrefixHashes(right_texts)
    min_length = np.minimum(left.lengths, right.lengths)
    max_length = np.maximum(left.lengths, right.lengths)
    start = np.zeros_like(min_length)
    prefix = left.extension(start, right, start, backward=False)
    suffix = np.minimum(
        left.extension(left.lengths, right, right.lengths, backward=True),
        min_length - prefix,
    )
    left_edit_range = prefix, left.lengths - suffix
    left_coverage = left.spans_in(
        left_edit_range, right, (prefix, right.lengths - suffix), block
    ).covered(*left_edit_range)
    # Only the smaller coverage is used, so skip the right-side search where the left coverage is zero.
    right_edit_range = prefix, np.where(
        left_coverage > 0, right.lengths - suffix, prefix
    )
    right_coverage = right.spans_in(
        right_edit_range, left, left_edit_range, block
    ).covered(*right_edit_range)
    shared_length = np.minimum(
        prefix + suffix + np.minimum(left_coverage, right_coverage), max_length - 1
    )
    similarity = np.where(
        prefix == max_length, 1.0, shared_length / np.maximum(max_length, 1)
    )
    return to_struct_array(
        left=left.digests(),
        right=right.digests(),
        prefix=prefix,
        suffix=suffix,
        likeness=similarity,
    )


def _sliding_windows(
    range_start: np.ndarray, range_end: np.ndarray, length: int, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and start offset of every window of size `length` and stride `step` that fits in each range."""
    counts = np.maximum((range_end - range_start - length) // step + 1, 0)
    starts = np.repeat(range_start - step * sizes_to_offsets(counts)[:-1], counts)
    starts += np.arange(0, step * len(starts), step)
    return np.repeat(np.arange(len(counts)), counts), starts


def _mod_inplace(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce `values` modulo `prime` in place. In NumPy, floor division by a constant is much faster than `%`."""
    values -= values // prime * prime
    return values


def _powers(bases: tuple[int, ...], count: int) -> np.ndarray:
    """Return the first `count` powers of each base, modulo the corresponding prime."""
    powers = np.ones((len(PRIMES), count), np.uint32)
    factor = np.array(bases, np.uint64)[:, None]
    num_computed = 1
    while num_computed < count:
        powers[:, num_computed : 2 * num_computed] = (
            powers[:, : min(num_computed, count - num_computed)] * factor % _MODULI
        )
        num_computed = 2 * num_computed
        factor = factor * factor % _MODULI
    return powers

"""All-pairs similarity search in buckets whose members are similar but do not all match, such as templated pages.

Each bucket is partitioned into blocks, and each pair of blocks that can hold members of different groups forms a tile.
A skewed bucket therefore produces more tiles rather than larger ones. Within a tile, members are compared by sketches
in which each bag element flips one bit (the bitmap filter of Sandes, Teodoro and Melo). Shared elements cancel out, so
the Hamming distance never exceeds the size of the bags' symmetric difference and the filter has no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.chunks import (
    map_chunks,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
)
from holdfast.operators.joins import lookup
from holdfast.session import materialize

_BITS_PER_ELEMENT = 4
# Sketch widths are powers of two in this range. An undersized sketch is still correct but prunes fewer pairs.
_SKETCH_BITS = (64, 1 << 18)
_WORDS_PER_BATCH = 1 << 17
# Prevents rounding errors from dropping pairs that lie exactly on the threshold.
_EPSILON = 1e-5
_PAIR_SCHEMA = "src binary, dst binary, src_group binary, dst_group binary"


def find_candidate_pairs(
    members: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return all distinct pairs of members that share a bucket, belong to different groups and meet `threshold`.

    The result may include false positives, so callers must verify it. Each member has a `node`, a group (`component`),
    a `bag` of distinct elements and its `buckets`. A task compares at most about two blocks of members at a time.
    """
    sketch = map_chunks(_build_sketches, "binary", "bag").alias("sketch")
    sketched = materialize(
        members.select(
            "node", "component", "buckets", F.size("bag").alias("size"), sketch
        )
    )
    rows = sketched.select("node", "component", F.explode("buckets").alias("bucket"))
    tiled = lookup(
        _assign_tiles(_filter_multi_group_buckets(rows), block_size),
        sketched.drop("buckets"),
        "node",
        "inner",
    )
    member = F.struct("node", "component", "is_left", "is_right", "size", "sketch")
    tiles = tiled.groupBy("tile").agg(F.collect_list(member))
    return tiles.mapInArrow(
        partial(_compare_sketches, threshold), _PAIR_SCHEMA
    ).distinct()


def _filter_multi_group_buckets(df: DataFrame) -> DataFrame:
    """Keep rows of multi-group buckets, adding the `largest` group and the count of other members (`outsiders`)."""
    group_sizes = df.groupBy("bucket", "component").count().groupBy("bucket")
    n_other = (F.sum("count") - F.max("count")).alias("outsiders")
    stats = group_sizes.agg(
        F.max(F.struct("count", "component")).alias("largest"), n_other
    ).where("outsiders > 0")
    return lookup(df, stats, "bucket", "inner")


def _assign_tiles(df: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each bucket into blocks and assign pairs of blocks to tiles.

    Major blocks hold the largest group and need no comparison with each other. Minor blocks hold the other members
    and are numbered first. Each minor block is the left side of one tile per later block, and is compared with
    itself in the tile it shares with the last block.
    """
    n_minor, n_major = (
        F.ceil(F.col(count_col) / block_size)
        for count_col in ("outsiders", "largest.count")
    )
    is_minor = F.col("component") != F.col("largest.component")
    salt = F.xxhash64("node")
    last = n_minor + n_major - 1
    block = F.when(is_minor, F.pmod(salt, n_minor)).otherwise(
        n_minor + F.pmod(salt, n_major)
    )
    other = F.col("other")
    other_blocks = F.sequence(F.lit(0), F.when(is_minor, last).otherwise(n_minor - 1))
    # Repartition before the explode to spread the rows of skewed buckets across tasks.
    paired = (
        df.repartition("node")
        .withColumn("other", F.explode(other_blocks))
        .where(block != other)
    )
    tile = F.xxhash64("bucket", F.least(block, other), F.greatest(block, other))
    is_right = (block > other) | (other == last)
    return paired.select(
        "node",
        tile.alias("tile"),
        (block < other).alias("is_left"),
        is_right.alias("is_right"),
    )


def _build_sketches(bags: pa.Array) -> pa.Array:
    sizes = bags.value_lengths().to_numpy().astype(np.int64)
    n_bits = 1 << np.ceil(
        np.log2(np.clip(_BITS_PER_ELEMENT * sizes, *_SKETCH_BITS))
    ).astype(np.int64)
    offsets = sizes_to_offsets(n_bits)
    hashes = splitmix64(bags.flatten().to_numpy().astype(np.uint64)).view(np.int64)
    bit_indices = np.repeat(offsets[:-1], sizes) + (
        hashes & np.repeat(n_bits - 1, sizes)
    )
    data = np.zeros(offsets[-1] // 8, np.uint8)
    np.bitwise_xor.at(data, bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8))
    return unflatten_bytes(data, offsets // 8)


class _Sketches:
    """Bitmap sketches and bag sizes for a batch of members, addressed by index."""

    def __init__(self, sketches: pa.Array, sizes: pa.Array):
        data, offsets = flatten_bytes(sketches)
        self.words = data.view(np.uint64)
        self.starts = offsets[:-1] // 8
        self.widths = np.diff(offsets) // 8
        self.sizes = sizes.to_numpy().astype(np.int64)

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a (2, n) array of the `left` and `right` member pairs that pass the bitmap filter for `threshold`."""
        pairs = [np.empty((2, 0), np.int64)]
        max_diff_ratio = (1 - threshold) / (1 + threshold)
        for left_ids, right_ids in product(self._by_width(left), self._by_width(right)):
            width = min(self.widths[left_ids[0]], self.widths[right_ids[0]])
            left_sketches = self._folded(left_ids, width)
            right_sketches = self._folded(right_ids, width)
            batch_size = max(_WORDS_PER_BATCH // right_sketches.size, 1)
            for rows in (
                slice(start, start + batch_size)
                for start in range(0, len(left_ids), batch_size)
            ):
                distance = np.bitwise_count(
                    left_sketches[rows, None] ^ right_sketches
                ).sum(axis=2, dtype=np.uint32)
                left_size = self.sizes[left_ids[rows], None]
                right_size = self.sizes[right_ids]
                max_distance = max_diff_ratio * (left_size + right_size) + _EPSILON
                left_idx, right_idx = np.nonzero(
                    np.maximum(distance, abs(left_size - right_size)) <= max_distance
                )
                pairs.append(np.stack([left_ids[rows][left_idx], right_ids[right_idx]]))
        return np.hstack(pairs)

    def _by_width(self, members: np.ndarray) -> list[np.ndarray]:
        widths = self.widths[members]
        return [members[widths == width] for width in set(widths.tolist())]

    def _folded(self, members: np.ndarray, width: int) -> np.ndarray:
        """XOR-fold equal-width sketches to `width` words, which is equivalent to building them at that width."""
        words = self.words[concat_ranges(self.starts[members], self.widths[members])]
        return np.bitwise_xor.reduce(words.reshape(len(members), -1, width), axis=1)


def _compare_sketches(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        node, component, is_left, is_right, size, sketch = batch[1].flatten().flatten()
        group = component.dictionary_encode().indices.to_numpy()
        sketches = _Sketches(sketch, size)
        is_left, is_right = np.array(is_left), np.array(is_right)
        for start, end in pairwise(
            sizes_to_offsets(batch[1].value_lengths().to_numpy())
        ):
            left, right = (
                start + np.flatnonzero(side[start:end]) for side in (is_left, is_right)
            )
            src, dst = pairs = sketches.close_pairs(left, right, threshold)
            src, dst = pairs[
                :, (group[src] != group[dst]) & (~is_left[dst] | (src < dst))
            ]
            if len(src):
                in_order = np.array(pc.less(node.take(src), node.take(dst)), bool)
                src, dst = np.where(in_order, src, dst), np.where(in_order, dst, src)
                columns = [
                    column.take(side)
                    for column in (node, component)
                    for side in (src, dst)
                ]
                yield pa.record_batch(columns, ["src", "dst", "src_group", "dst_group"])

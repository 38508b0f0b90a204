"""A Bloom filter made of built-in functions, to drop rows before costly work without shuffling them."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
# A block has eight 64-bit words, so the largest filter that is ever broadcast holds 64 MB.
BLOCK_WORDS = 8
MAX_BLOCKS = 1 << 20
# With fewer bits for each key, most other rows would pass as well.
MIN_USEFUL_BITS_PER_KEY = 4


def sieve(
    rows: DataFrame, wanted: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """The `rows` whose `key` may occur in `wanted`: all that do, and about one in a thousand of the others.

    A key sets one bit in each word of one block. The blocks are built by an aggregation and broadcast, so `rows`
    stay where they are. More keys than suit `max_blocks` let more rows pass, and far more let all of them pass.
    """
    if dict(rows.dtypes)[key] != dict(wanted.dtypes)[key]:
        raise TypeError(f"{key} must have the same type on both sides")
    keys = wanted.count()
    block_bits = 64 * BLOCK_WORDS
    if keys * MIN_USEFUL_BITS_PER_KEY > max_blocks * block_bits:
        return rows
    blocks = min(max(math.ceil(keys * BITS_PER_KEY / block_bits), 1), max_blocks)
    block = F.pmod(F.xxhash64(key), F.lit(blocks))
    draw = F.xxhash64(F.xxhash64(key))
    bits = {
        f"_word{word}": _bit_mask(F.shiftright(draw, 6 * word).bitwiseAND(63))
        for word in range(BLOCK_WORDS)
    }
    table = wanted.groupBy(block.alias("_block")).agg(
        *[F.bit_or(bit).alias(word) for word, bit in bits.items()]
    )
    is_set = [F.col(word).bitwiseAND(bit) != 0 for word, bit in bits.items()]
    return rows.join(
        F.broadcast(table),
        reduce(operator.and_, is_set, block == F.col("_block")),
        "left_semi",
    )


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place.cast("int"))

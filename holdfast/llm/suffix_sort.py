"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of the buckets within a single task.

Multikey quicksort orders the suffixes by their leading bytes. Suffixes still tied at the shallow depth have long
common prefixes and are sorted with blind tries, which branch only at mismatch positions. A symbol is eight
bytes, and each step is vectorized across all unresolved groups.
"""

import numpy as np

from holdfast.llm.chunks import run_start_mask, find_runs

SYMBOL_BYTES = 8
SHALLOW_SYMBOLS = 3


def pack_symbols(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes starting at each position into a uint64 that preserves lexicographic order."""
    return np.ndarray(len(data) - SYMBOL_BYTES + 1, ">u8", data, strides=1).astype(
        np.uint64
    )


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's rank in the suffix array, ordered by bucket and then by the first `depth` bytes.

    Suffixes in the same bucket must be contiguous. Each must have at least `depth` bytes, and `depth` must be at
    least eight. Suffixes that are equal up to that depth share their minimum rank.
    """
    symbols = pack_symbols(data)
    offsets = np.minimum(np.arange(0, depth, SYMBOL_BYTES), depth - SYMBOL_BYTES)
    ranks = np.repeat(*find_runs(buckets))
    tied = _multikey_quicksort(symbols, starts, ranks, offsets[:SHALLOW_SYMBOLS])
    if len(offsets) > SHALLOW_SYMBOLS:
        ranks[tied] = _blind_trie_ranks(
            symbols[starts[tied, None] + offsets[SHALLOW_SYMBOLS:]], ranks[tied]
        )
    return ranks


def _multikey_quicksort(
    symbols: np.ndarray, starts: np.ndarray, ranks: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Refine `ranks` in place by the symbols at `offsets`, and return the potentially tied suffixes, grouped by rank.

    Each group is partitioned three ways around a random pivot. Only the equal partition advances to the next symbol.
    """
    rng = np.random.default_rng(0)
    level = np.zeros(len(starts), np.int8)
    active = np.arange(len(starts))
    tied = [active[:0]]
    while len(active := _drop_singletons(active, ranks)):
        group_starts, sizes = find_runs(ranks[active])
        keys = symbols[starts[active] + offsets[level[active]]]
        pivots = np.repeat(keys[group_starts + rng.integers(sizes)], sizes)
        below, above = keys < pivots, keys > pivots
        n_below, n_above = (
            np.add.reduceat(mask, group_starts, dtype=np.int64)
            for mask in (below, above)
        )
        lesser = active[below]
        equal = active[keys == pivots]
        greater = active[above]
        ranks[equal] += np.repeat(n_below, sizes - n_below - n_above)
        ranks[greater] += np.repeat(sizes - n_above, n_above)
        level[equal] += 1
        at_max_depth = level[equal] == len(offsets)
        tied.append(equal[at_max_depth])
        active = np.concatenate([lesser, equal[~at_max_depth], greater])
    return np.concatenate(tied)


def _blind_trie_ranks(tails: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Break ties within each equal-rank group using the leaf order of a blind trie built top-down.

    Each node skips the common prefix of its suffixes and branches on the first mismatching symbol. A node
    with no mismatch is a leaf of identical suffixes.
    """
    active = np.arange(len(ranks))
    width = tails.shape[1]
    while len(active := _drop_singletons(active, ranks)):
        group_starts, sizes = find_runs(ranks[active])
        mismatches = tails[active] != np.repeat(
            tails[active[group_starts]], sizes, axis=0
        )
        first_mismatch = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), width
        )
        skip = np.repeat(np.minimum.reduceat(first_mismatch, group_starts), sizes)
        active = active[skip < width]
        skip = skip[skip < width]
        node = np.repeat(*find_runs(ranks[active]))
        edge = tails[active, skip]
        order = np.lexsort((edge, node))
        active = active[order]
        ranks[active] += np.repeat(*find_runs(node, edge[order])) - node
    return ranks


def _drop_singletons(active: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    is_group_start = run_start_mask(ranks[active])
    return active[~(is_group_start & np.roll(is_group_start, -1))]

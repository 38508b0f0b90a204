"""Exact top-k dot product search over a block-max inverted index (Ding and Suel, 2011)."""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from holdfast.llm.chunks import sizes_to_offsets, concat_ranges, find_runs

BLOCK_ITEMS = 256
# Terms that occur in more than this fraction of items are stored densely and scored by matrix multiplication.
_FREQUENT_TERM_RATIO = 1 / 16
_QUERY_BATCH_SIZE = 128


class Matches(NamedTuple):
    """The top `item`s for each query `row` by descending `score`, and the number of blocks scanned (`opened`)."""

    row: np.ndarray
    item: np.ndarray
    score: np.ndarray
    opened: int


class _PostingLists(NamedTuple):
    """Posting lists of rare terms, split into per-block segments. Term `t` has segments `first[t]:first[t + 1]`."""

    first: np.ndarray
    block: np.ndarray
    maximum: np.ndarray
    start: np.ndarray
    size: np.ndarray


class BlockMaxIndex:
    """An inverted index over sparse vectors with positive weights.

    The input has one (`item`, `term`, `weight`) per posting, and `terms` is the vocabulary size.

    Each posting list is partitioned into blocks by item ID, and each block stores its maximum weight. The maxima
    give an upper bound on the score of any item in a block, so blocks that cannot reach the current top k are
    skipped. Pruning is most effective when similar items have adjacent IDs.
    """

    def __init__(
        self,
        item: np.ndarray,
        term: np.ndarray,
        weight: np.ndarray,
        terms: int,
        block: int = BLOCK_ITEMS,
    ):
        order = np.argsort(term.astype(np.int64) << 32 | item)
        self.block_items = block
        self.blocks = int(item.max(initial=0)) // block + 1
        self.item = item[order].astype(np.min_scalar_type(self.blocks * block))
        self.weight = weight[order]
        self.lengths = np.bincount(term, minlength=terms).astype(np.int32)
        self.is_common = self.lengths > _FREQUENT_TERM_RATIO * self.blocks * block

    def search(
        self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, k: int
    ) -> Matches:
        """Return the top `k` items that share at least one term with each query.

        Queries use the same sparse format as items and must be sorted by `row`. Ties go to the lower item ID.
        """
        weight = weight.astype(np.float64)
        results = [Matches(row[:0], row[:0], weight[:0], 0)]
        for start, size in zip(*find_runs(row // _QUERY_BATCH_SIZE)):
            batch = slice(start, start + size)
            matches = self._search_together(
                row[batch] - row[start], term[batch], weight[batch], k
            )
            results.append(matches._replace(row=matches.row + row[start]))
        *columns, blocks_scanned = zip(*results)
        return Matches(*map(np.concatenate, columns), sum(blocks_scanned))

    def _search_together(
        self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, k: int
    ) -> Matches:
        (dense_index, dense_weights, dense_maxima), posting_lists = (
            self._common,
            self._lists,
        )
        n_queries = row[-1] + 1
        n_items = self.blocks * self.block_items
        is_common = self.is_common[term]
        dense_queries = np.zeros((n_queries, dense_weights.shape[1]))
        dense_queries[row[is_common], dense_index[term[is_common]]] = weight[is_common]
        first = posting_lists.first[term]
        bounds = dense_queries @ dense_maxima
        query_segments = {}
        counts = posting_lists.first[term + 1] - first
        for start, size in zip(*find_runs(row)):
            span = slice(start, start + size)
            segment = concat_ranges(first[span], counts[span])
            query_weight = weight[span].repeat(counts[span])
            query_segments[row[start]] = (
                segment,
                (block := posting_lists.block.take(segment)),
                query_weight,
            )
            bounds[row[start]] += np.bincount(
                block, query_weight * posting_lists.maximum.take(segment), self.blocks
            )

        scores = np.zeros((n_queries, n_items))
        threshold = np.zeros((n_queries, 1))
        unread = bounds > 0
        block_rank = np.argsort(np.argsort(-bounds, axis=1), axis=1)
        rank_limit = 1
        while (
            to_scan := unread & (bounds >= threshold) & (block_rank < rank_limit)
        ).any():
            for block in np.flatnonzero(to_scan.any(axis=0)):
                active = np.flatnonzero(to_scan[:, block])
                scores.reshape(n_queries, self.blocks, -1)[active, block] = (
                    dense_queries[active] @ dense_weights[block]
                )
            for query in np.flatnonzero(to_scan.any(axis=1)):
                segment, block, query_weight = query_segments[query]
                selected = to_scan[query].take(block).nonzero()[0]
                self._add_pieces(
                    scores[query], segment.take(selected), query_weight.take(selected)
                )
            threshold = _kth_score_lower_bound(scores, k)
            unread = unread & ~to_scan
            rank_limit = 16 * rank_limit

        row, item = np.nonzero((scores >= threshold) & (scores > 0))
        starts, sizes = find_runs(row)
        top_k = np.lexsort((-scores[row, item], row))[
            concat_ranges(starts, np.minimum(sizes, k))
        ]
        return Matches(
            row[top_k],
            item[top_k],
            scores[row[top_k], item[top_k]],
            int(((bounds > 0) & ~unread).sum()),
        )

    def _add_pieces(
        self, scores: np.ndarray, segment: np.ndarray, query_weight: np.ndarray
    ) -> None:
        sizes = self._lists.size.take(segment).astype(np.intp)
        postings = concat_ranges(self._lists.start.take(segment), sizes)
        products = query_weight.repeat(sizes)
        products *= self.weight.take(postings)
        scores += np.bincount(self.item.take(postings), products, len(scores))

    @cached_property
    def _common(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each common term's dense index, the weights by (block, index, item), and the maxima by (index, block)."""
        terms = np.flatnonzero(self.is_common)
        postings = concat_ranges(
            sizes_to_offsets(self.lengths)[terms], self.lengths[terms]
        )
        dense_weights = np.zeros((self.blocks, len(terms), self.block_items))
        block, offset = np.divmod(self.item[postings], self.block_items)
        dense_weights[
            block, np.repeat(np.arange(len(terms)), self.lengths[terms]), offset
        ] = self.weight[postings]
        return np.cumsum(self.is_common) - 1, dense_weights, dense_weights.max(axis=2).T

    @cached_property
    def _lists(self) -> _PostingLists:
        term = np.repeat(np.arange(len(self.lengths), dtype=np.int32), self.lengths)
        start, size = find_runs(term, block := self.item // self.block_items)
        is_rare = ~self.is_common[term[start]]
        maximum = np.maximum.reduceat(self.weight, start)
        start = start[is_rare].astype(np.int32)
        size = size[is_rare].astype(self.item.dtype)
        first = sizes_to_offsets(np.bincount(term[start], minlength=len(self.lengths)))
        return _PostingLists(first, block[start], maximum[is_rare], start, size)


def _kth_score_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's `k`-th highest score. Reducing to pairwise maxima loosens it only slightly."""
    while scores.shape[1] >= 8 * k and scores.shape[1] % 2 == 0:
        scores = np.maximum(*np.split(scores, 2, axis=1))
    return np.sort(scores, axis=1)[:, -k:][:, :1]

"""Assignment of a block's subvectors to their nearest codebook entries by dual k-d tree traversal.

Each subspace has a query tree over the subvectors and a reference tree over the entries. All trees are traversed
together, level by level. A node pair is pruned when its bounding boxes prove that another entry is nearer to all of
its subvectors. A query node with one candidate entry left is assigned in bulk and adds its cached sum; distances are
computed only for unresolved leaves. All arithmetic is on integers, so the result matches a brute-force search
exactly. See Kanungo et al. (2002) and Curtin (2017).
"""

from typing import NamedTuple

import numpy as np

from holdfast.llm.chunks import find_runs

LEAF_SIZE = 16
_NO_ENTRY = np.iinfo(np.int64).max


class Assignment(NamedTuple):
    """Each subvector's nearest `entry`, per-entry `sums` and `counts`, and the number of distances `measured`."""

    entry: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    measured: int


class _TreeLevel(NamedTuple):
    """The nodes at one depth: their bounding boxes, point `sums` and `counts`, and minimum point ID (`least`)."""

    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray
    counts: np.ndarray
    least: np.ndarray


class _KDForest:
    """One balanced k-d tree per subspace, over points of shape (subspace, point, dimension).

    Node `i` of a level has children `2i` and `2i + 1`, with one root per subspace. Point IDs (`number`) run across
    all subspaces. Leaves are padded with duplicate points, which have zero weight and IDs of `total` or higher.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        n_trees, n_points, n_dims = points.shape
        depth = ((n_points - 1) // leaf_size).bit_length()
        padded = np.arange(-(-n_points >> depth) << depth)
        self.total = n_trees * n_points
        self.number = (
            np.arange(n_trees)[:, None] * n_points
            + padded % n_points
            + self.total * (padded >= n_points)
        )
        self.points = np.ascontiguousarray(
            points[:, padded % n_points].transpose(2, 0, 1)
        )
        self.levels = []
        for level in range(depth + 1):
            (n_nodes, size), valid = self.number.shape, self.number < self.total
            low = self.points.min(axis=2)
            high = self.points.max(axis=2)
            sums = (self.points * valid).sum(axis=2)
            self.levels.append(
                _TreeLevel(low, high, sums, valid.sum(axis=1), self.number.min(axis=1))
            )
            if level < depth:
                split_coords = self.points[
                    (high - low).argmax(axis=0), np.arange(n_nodes)
                ]
                order = (
                    np.argpartition(split_coords, size // 2, axis=1)
                    + size * np.arange(n_nodes)[:, None]
                )
                order = order.reshape(2 * n_nodes, -1)
                self.number, self.points = self.number.take(order), self.points.reshape(
                    n_dims, -1
                ).take(order, axis=1)


def assign_to_codebooks(
    points: np.ndarray, codebooks: np.ndarray, leaf_size: int = LEAF_SIZE
) -> Assignment:
    """Assign each subvector to its nearest codebook entry. Ties go to the lower entry index.

    `points` has shape (subspace, vector, dimension) and `codebooks` has shape (subspace, entry, dimension).
    """
    query_trees = _KDForest(points, leaf_size)
    ref_trees = _KDForest(codebooks, 1)
    entries = np.ascontiguousarray(codebooks.reshape(ref_trees.total, -1).T)
    assignments = np.zeros_like(query_trees.number)
    sums = np.zeros_like(entries)
    counts = np.zeros(ref_trees.total, np.int64)

    def accumulate(
        entry: np.ndarray, partial_sums: np.ndarray, partial_counts: np.ndarray
    ) -> None:
        for totals, increment in zip([*sums, counts], [*partial_sums, partial_counts]):
            np.add.at(totals, entry, increment)

    node = ref_node = np.arange(len(points))
    query_depth = len(query_trees.levels) - 1
    ref_depth = len(ref_trees.levels) - 1
    for depth in range(max(query_depth, ref_depth) + 1):
        if 0 < depth <= ref_depth:
            ref_node, node = _expand_child_pairs(ref_node, node)
        if 0 < depth <= query_depth:
            node, ref_node = _expand_child_pairs(node, ref_node)
            order = np.argsort(node, kind="stable")
            node, ref_node = node[order], ref_node[order]
        nodes = query_trees.levels[min(depth, query_depth)]
        refs = ref_trees.levels[min(depth, ref_depth)]
        is_candidate = _may_be_nearest(nodes, node, refs, ref_node, entries)
        node, ref_node = node[is_candidate], ref_node[is_candidate]
        if depth >= ref_depth:
            is_resolved = np.bincount(node)[node] == 1
            resolved_nodes, entry = node[is_resolved], refs.least[ref_node[is_resolved]]
            assignments.reshape(len(nodes.least), -1)[resolved_nodes] = entry[:, None]
            accumulate(
                entry, nodes.sums[:, resolved_nodes], nodes.counts[resolved_nodes]
            )
            node, ref_node = node[~is_resolved], ref_node[~is_resolved]

    entry, leaves = ref_trees.levels[-1].least[ref_node], np.unique(node)
    ref_coords = entries.take(entry, axis=1, mode="wrap")
    distances = sum(
        (coord[node] - ref_coord[:, None]) ** 2
        for coord, ref_coord in zip(query_trees.points, ref_coords)
    )
    assignments[leaves] = _find_nearest_entries(node, distances, entry[:, None])
    valid = query_trees.number[leaves] < query_trees.total
    accumulate(assignments[leaves][valid], query_trees.points[:, leaves][:, valid], 1)

    valid = query_trees.number < query_trees.total
    nearest = np.empty(query_trees.total, np.int64)
    nearest[query_trees.number[valid]] = assignments[valid] % codebooks.shape[1]
    reshaped = (
        nearest.reshape(points.shape[:2]),
        sums.T.reshape(codebooks.shape),
        counts.reshape(codebooks.shape[:2]),
    )
    return Assignment(*reshaped, distances.size)


def _expand_child_pairs(
    node: np.ndarray, paired_node: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return (2 * node[:, None] + np.arange(2)).ravel(), np.repeat(paired_node, 2)


def _may_be_nearest(
    nodes: _TreeLevel,
    node: np.ndarray,
    refs: _TreeLevel,
    ref_node: np.ndarray,
    entries: np.ndarray,
):
    """Check for each pair whether an entry of `ref_node` can beat the best candidate anywhere in the box of `node`.

    The best candidate is the entry nearest to the box's centre among the first entries of the paired reference nodes.
    In each dimension, the squared distance to a reference box minus that to the best candidate is concave, so its
    minimum lies at one end of the query node's box.
    """
    low = nodes.low.take(node, axis=1)
    high = nodes.high.take(node, axis=1)
    first_entry = refs.least[ref_node]
    centre_distances = (
        (2 * entries.take(first_entry, axis=1, mode="wrap") - low - high) ** 2
    ).sum(axis=0)
    best_entry = np.repeat(
        _find_nearest_entries(node, centre_distances, first_entry), find_runs(node)[1]
    )
    best_coords = entries.take(best_entry, axis=1, mode="wrap")
    ref_box = refs.low.take(ref_node, axis=1), refs.high.take(ref_node, axis=1)
    margin = np.minimum(
        *[
            (end.clip(*ref_box) - end) ** 2 - (best_coords - end) ** 2
            for end in (low, high)
        ]
    ).sum(axis=0)
    return (margin < 0) | ((margin == 0) & (first_entry <= best_entry))


def _find_nearest_entries(
    node: np.ndarray, distances: np.ndarray, entry: np.ndarray
) -> np.ndarray:
    """Return the nearest entry for each run of pairs with the same node. Ties go to the lower entry index."""
    starts, sizes = find_runs(node)
    is_nearest = distances == np.repeat(
        np.minimum.reduceat(distances, starts), sizes, axis=0
    )
    return np.minimum.reduceat(np.where(is_nearest, entry, _NO_ENTRY), starts)

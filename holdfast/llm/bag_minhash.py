"""BagMinHash (Ertl, 2018): signature components collide with probability equal to the weighted Jaccard similarity.

Each element has one Poisson process per level of a fixed weight grid, with the level's step size as its rate.
Each point of a level covered by the element's weight is assigned to a random component, which keeps the minimum.
The levels are the leaves of a tree of merged processes. A process is split only while it overlaps the weight and
its next point could still lower a component, so most processes are never sampled.
"""

from typing import NamedTuple

import numpy as np

from holdfast.llm.chunks import splitmix64

# Weights up to 64 are exact. Larger weights are rounded down with a relative error below 1/64.
WEIGHT_GRID = np.concatenate([np.arange(64.0), 64 * (1 + 1 / 64) ** np.arange(1120)])
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class _Processes(NamedTuple):
    """Poisson processes over the levels in (`low`, `high`], each with its next `point` and its RNG `state`."""

    bag: np.ndarray
    reach: np.ndarray
    low: np.ndarray
    high: np.ndarray
    point: np.ndarray
    state: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*[column[indices] for column in self])


def compute_signatures(
    bag: np.ndarray, element: np.ndarray, weight: np.ndarray, n_bags: int, size: int
) -> np.ndarray:
    """Compute a signature of `size` 32-bit components per bag from its distinct 64-bit elements and their weights."""
    minima = np.full((n_bags, size), np.inf)
    level = (np.searchsorted(WEIGHT_GRID, weight, side="right") - 1).astype(np.int16)
    state = splitmix64(element + _SPLITMIX_GAMMA)
    max_level = np.full_like(level, len(WEIGHT_GRID) - 1)
    pending = _Processes(
        bag,
        level,
        np.zeros_like(level),
        max_level,
        _exponential(state) / WEIGHT_GRID[-1],
        state,
    )
    while len(pending.bag):
        pending = _split_processes(pending)
        is_leaf = pending.high - pending.low == 1
        _sample_points(pending.where(is_leaf), minima)
        pending = pending.where(
            ~is_leaf & (pending.point < minima.max(axis=1)[pending.bag])
        )
    return minima.astype(np.float32).view(np.uint32)


def _split_processes(parents: _Processes) -> _Processes:
    """Split each process in two and return the children that overlap the element's weight.

    One child inherits the parent's point and the other samples a later one. The tree is skewed to keep the lowest
    levels near the root, since most elements only cover those levels.
    """
    split = np.minimum(2 * parents.low + 1, (parents.low + parents.high) // 2)
    low_weight = WEIGHT_GRID[parents.low]
    split_weight = WEIGHT_GRID[split]
    high_weight = WEIGHT_GRID[parents.high]
    draws = splitmix64(parents.state + _SPLITMIX_GAMMA)
    in_lower = _uniform(draws) * (high_weight - low_weight) < split_weight - low_weight

    def build_child(
        side: int, low: np.ndarray, high: np.ndarray, inherits_point: np.ndarray
    ) -> _Processes:
        overlaps = low < parents.reach
        child = parents._replace(low=low, high=high, state=draws).where(overlaps)
        state = splitmix64(child.state + np.uint64(side))
        interarrival = _exponential(state) / (
            WEIGHT_GRID[child.high] - WEIGHT_GRID[child.low]
        )
        return child._replace(
            point=child.point + interarrival * ~inherits_point[overlaps], state=state
        )

    children = build_child(1, parents.low, split, in_lower), build_child(
        2, split, parents.high, ~in_lower
    )
    return _Processes(*map(np.concatenate, zip(*children)))


def _sample_points(leaves: _Processes, minima: np.ndarray) -> None:
    """Sample leaf processes in growing batches, updating `minima` in place until no point can lower a component."""
    size, batch_size = minima.shape[1], 1
    bag = leaves.bag
    point = leaves.point
    state = leaves.state
    rate = WEIGHT_GRID[leaves.high] - WEIGHT_GRID[leaves.low]
    while len(bag):
        draws = splitmix64(
            state
            + _SPLITMIX_GAMMA * np.arange(1, batch_size + 1, dtype=np.uint64)[:, None]
        )
        points = np.cumsum(np.vstack([point, _exponential(draws) / rate]), axis=0)
        component = (draws.astype(np.uint32).astype(np.int64) * size) >> 32
        np.minimum.at(
            minima.reshape(-1), (bag * size + component).ravel(), points[:-1].ravel()
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[bag])
        bag = bag[active]
        point = points[-1, active]
        state = draws[-1, active]
        rate = rate[active]
        batch_size += batch_size // 2 + 1


def _uniform(draws: np.ndarray) -> np.ndarray:
    return ((draws >> np.uint64(32)).astype(np.int64) + 0.5) / 2**32


def _exponential(draws: np.ndarray) -> np.ndarray:
    return -np.log(_uniform(draws))

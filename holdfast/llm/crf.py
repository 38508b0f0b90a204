"""A linear-chain conditional random field with binary labels (0 and 1).

Sequences are concatenated and processed as a batch, with `pos` giving each item's position within its sequence.
The recurrences run as parallel prefix scans, so the number of steps is logarithmic in the longest sequence length.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 200
_TOLERANCE = 1e-4


class ChainModel(NamedTuple):
    """CRF parameters. Each item labelled 1 scores `features @ weights`, and `transitions` scores adjacent labels."""

    weights: np.ndarray
    transitions: np.ndarray


def viterbi(model: ChainModel, features: np.ndarray, pos: np.ndarray) -> np.ndarray:
    """Return the highest-scoring labelling of each sequence. Ties go to label 0."""
    scores = _sweep(_emissions(model, features), model.transitions, pos, np.maximum)
    # Row i holds the backpointers from item i + 1 to item i. Composing them backtracks all paths at once.
    labels = (scores[:, :, None] + model.transitions).argmax(axis=1)
    remaining = _positions_from_end(pos)
    labels[remaining == 0] = scores[remaining == 0].argmax(axis=1)[:, None]
    stride = 1
    while len(indices := np.flatnonzero(remaining >= stride)):
        labels[indices] = np.take_along_axis(
            labels[indices], labels[indices + stride], axis=1
        )
        stride *= 2
    return labels[:, 0]


def fit(
    prior: ChainModel,
    features: np.ndarray,
    labels: np.ndarray,
    pos: np.ndarray,
    strength: float,
) -> ChainModel:
    """Maximize the conditional log-likelihood of `labels`, with an L2 penalty of `strength` centred on `prior`.

    The objective is concave. BFGS with backtracking line search runs until the expected improvement is negligible.
    """
    initial = np.concatenate([prior.weights, prior.transitions.ravel()])

    def unpack_model(params: np.ndarray) -> ChainModel:
        return ChainModel(params[:-4], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = log_likelihood(unpack_model(params), features, labels, pos)
        return value - strength / 2 * np.sum(
            (params - initial) ** 2
        ), gradient - strength * (params - initial)

    params, (value, gradient), identity = (
        initial,
        objective(initial),
        np.eye(len(initial)),
    )
    inverse_hessian = identity / strength
    for _ in range(_MAX_STEPS):
        step = inverse_hessian @ gradient
        if step @ gradient < _TOLERANCE:
            break
        while (trial := objective(params + step))[0] < value:
            step /= 2
        gradient_diff = gradient - trial[1]
        projection = identity - np.outer(step, gradient_diff) / (step @ gradient_diff)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ gradient_diff)
        params, (value, gradient) = params + step, trial
    return unpack_model(params)


def log_likelihood(
    model: ChainModel, features: np.ndarray, labels: np.ndarray, pos: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log-likelihood and its gradient (observed minus expected counts) for weights, then transitions."""
    emissions = _emissions(model, features)
    remaining = _positions_from_end(pos)
    dst = np.flatnonzero(pos)
    forward = _sweep(emissions, model.transitions, pos, np.logaddexp)
    backward = _sweep(
        emissions[::-1], model.transitions.T, remaining[::-1], np.logaddexp
    )[::-1]
    node_marginals = _softmax(forward + backward - emissions)
    edge_marginals = _softmax(
        (
            forward[dst - 1, :, None] + model.transitions + backward[dst, None, :]
        ).reshape(-1, 4)
    )
    observed = np.bincount(2 * labels[dst - 1] + labels[dst], minlength=4)
    score = emissions[:, 1] @ labels + observed @ model.transitions.ravel()
    gradient = np.concatenate(
        [
            features.T @ (labels - node_marginals[:, 1]),
            observed - edge_marginals.sum(axis=0),
        ]
    )
    return score - np.logaddexp(*forward[remaining == 0].T).sum(), gradient


def _emissions(model: ChainModel, features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.zeros(len(features)), features @ model.weights])


def _sweep(
    emissions: np.ndarray, transitions: np.ndarray, pos: np.ndarray, combine: Callable
) -> np.ndarray:
    """Run the forward recurrence, using `combine` to reduce the scores of all paths ending at each item and label."""
    span_scores = emissions[:, None, :] + transitions * (pos > 0)[:, None, None]
    stride = 1
    while len(indices := np.flatnonzero(pos >= stride)):
        left, right = span_scores[indices - stride], span_scores[indices]
        span_scores[indices] = combine(
            *[left[:, :, label, None] + right[:, None, label, :] for label in (0, 1)]
        )
        stride *= 2
    return span_scores[:, 0, :]


def _positions_from_end(pos: np.ndarray) -> np.ndarray:
    lengths = np.diff(np.flatnonzero(pos == 0), append=len(pos))
    return np.repeat(lengths, lengths) - pos - 1


def _softmax(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))

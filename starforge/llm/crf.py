"""A linear-chain conditional random field with two tags: 0 outside a span and 1 inside."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 60
_MAX_STEP_SIZE = 1.0
# Stop training early once every gradient component, measured in token counts, is below this.
_GRADIENT_TOLERANCE = 0.1
_FEATURE_PENALTY, _MOVE_PENALTY = 0.05, 0.5


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: sorted ``features``, their tag 1 ``weights``, and transitions (``moves``).

    Every sequence implicitly starts and ends in tag 0, so a span costs the same at any position.
    """

    features: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return each token's emission score for tag 1, given one row of features per token."""
        return lookup_sorted(features, self.features, self.weights).sum(axis=1)


def lookup_sorted(
    queries: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up the value of each query in the sorted ``keys``, defaulting to 0 if missing."""
    if not len(keys):
        return np.zeros(queries.shape)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], 0)


def compute_pairwise_marginals(
    emissions: np.ndarray, is_start: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return marginals where ``[i, j, t]`` is P(token ``t - 1`` has tag ``i``, ``t`` has ``j``).

    Sequences are concatenated, and ``is_start`` marks the first token of each. These tokens ignore
    the previous tag, so a single forward-backward pass handles all sequences.
    """
    potentials = np.repeat(np.exp(transitions[:, :, None]), len(emissions), axis=2)
    potentials[:, :, is_start] = np.exp(transitions[0, :, None])
    potentials[:, :, np.roll(is_start, -1)] *= np.exp(transitions[:, :1])
    potentials[:, 1] *= np.exp(emissions)
    forward, backward = _run_forward_backward(potentials)
    return _normalize(forward[:, None] * potentials * backward)


def fit_crf(
    features: np.ndarray, tags: np.ndarray, is_start: np.ndarray
) -> LinearChainCRF:
    """Maximize the L2-regularized likelihood of ``tags``, given a row of ``features`` per token.

    Only features observed with tag 1 get a weight, so unseen words are treated as ordinary tokens.
    """
    vocab = np.unique(features[tags == 1])
    feature_ids = lookup_sorted(features, vocab, np.arange(1, len(vocab) + 1)).astype(
        np.int64
    )
    token_indices, feature_ids = (
        np.nonzero(feature_ids)[0],
        feature_ids[feature_ids > 0] - 1,
    )
    is_end = np.roll(is_start, -1)
    prev_tags = np.where(is_start, 0, np.roll(tags, 1))
    observed_counts = np.bincount(
        np.append(2 * prev_tags + tags, 2 * tags[is_end]), minlength=4
    )

    def get_transitions(params: np.ndarray) -> np.ndarray:
        """Return transition scores. The last parameter is a bias on all transitions to tag 1."""
        return params[-5:-1].reshape(2, 2) + (0, params[-1])

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        emissions = np.bincount(token_indices, params[feature_ids], len(tags))
        marginals = compute_pairwise_marginals(
            emissions, is_start, get_transitions(params)
        )
        start_counts = marginals[:, :, is_start].sum(axis=2)
        expected_counts = marginals.sum(axis=2) - start_counts
        expected_counts[0] += start_counts.sum(axis=0)
        expected_counts[:, 0] += marginals[:, :, is_end].sum(axis=(0, 2))
        transition_grad = expected_counts.ravel() - observed_counts
        errors = marginals[:, 1].sum(axis=0) - tags
        feature_grad = np.bincount(feature_ids, errors[token_indices], len(vocab))
        return (
            np.hstack((feature_grad, transition_grad, errors.sum()))
            + penalties * params
        )

    penalties = np.repeat([_FEATURE_PENALTY, _MOVE_PENALTY, 0], [len(vocab), 4, 1])
    init_params = np.append(
        np.zeros(len(vocab) + 4), np.log((tags.sum() + 0.01) / (len(tags) + 1))
    )
    params = _minimize_lbfgs(compute_gradient, init_params)
    return LinearChainCRF(vocab, params[:-5], get_transitions(params))


def _minimize_lbfgs(
    grad_fn: Callable[[np.ndarray], np.ndarray], params: np.ndarray
) -> np.ndarray:
    """Minimize a convex function with L-BFGS, halving any step that overshoots."""
    grad, history = grad_fn(params), deque(maxlen=10)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(grad).max() < _GRADIENT_TOLERANCE:
            break
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        for step, grad_diff in list(history)[-1:]:
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction += step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )
        step = direction / max(np.abs(direction).max() / _MAX_STEP_SIZE, 1)
        while step @ (next_grad := grad_fn(params + step)) > abs(step @ grad):
            step = step / 2
        params, grad, grad_diff = params + step, next_grad, next_grad - grad
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    return params


def _run_forward_backward(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages on either side of each potential, up to scale.

    Adjacent potentials are multiplied pairwise and the shorter chain is solved recursively, so the
    number of array operations is logarithmic in the chain length.
    """
    length = potentials.shape[2]
    if length < 2:
        return np.ones((2, length)), np.ones((2, length))
    if length % 2:
        potentials = np.dstack((potentials, np.eye(2)))
    left = potentials[:, :, 0::2]
    right = potentials[:, :, 1::2]
    alpha, beta = _run_forward_backward(
        _normalize(left[:, :1] * right[0] + left[:, 1:] * right[1])
    )
    forward, backward = np.empty((2, 2, potentials.shape[2]))
    forward[:, 0::2], backward[:, 1::2] = alpha, beta
    forward[:, 1::2] = _normalize(alpha[0] * left[0] + alpha[1] * left[1])
    backward[:, 0::2] = _normalize(right[:, 0] * beta[0] + right[:, 1] * beta[1])
    return forward[:, :length], backward[:, :length]


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=tuple(range(values.ndim - 1)))

"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for batches of sequences.

Sequences are concatenated, with ``lengths`` defining their boundaries. Each time step is vectorized across the batch
with NumPy, so Python only loops over the positions of the longest sequence.
"""

from itertools import pairwise

import numpy as np

from playframe.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Decode the best label path for each sequence. ``emissions`` has one row per token; the lowest label wins ties."""
    order, steps = _order_by_position(lengths)
    scores = np.ascontiguousarray(emissions[order].T)
    for prev, curr in steps:
        scores[:, curr] += (scores[:, None, prev] + transitions[:, :, None]).max(axis=0)
    for prev, curr in reversed(steps):
        scores[:, prev] += transitions[:, scores[:, curr].argmax(axis=0)]
    labels = np.empty(len(order), np.int8)
    labels[order] = scores.argmax(axis=0)
    return labels


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    order, steps = _order_by_position(lengths)
    exp_emit = np.exp(emissions - emissions.max(axis=1, keepdims=True))[order]
    exp_trans = np.exp(transitions)
    alpha = _normalize_probabilities(exp_emit)
    beta = np.ones_like(exp_emit)
    expected_counts = np.zeros_like(exp_trans)
    for prev, curr in steps:
        alpha[curr] = _normalize_probabilities(alpha[prev] @ exp_trans * exp_emit[curr])
    for prev, curr in reversed(steps):
        message = exp_emit[curr] * beta[curr]
        message /= (alpha[prev] @ exp_trans * message).sum(axis=1, keepdims=True)
        beta[prev] = message @ exp_trans.T
        expected_counts += alpha[prev].T @ message * exp_trans
    marginals = np.empty_like(exp_emit)
    marginals[order] = alpha * beta
    return marginals, expected_counts


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    penalty: float = 0.3,
    iterations: int = 60,
) -> tuple[np.ndarray, np.ndarray]:
    """Maximize the likelihood of ``labels`` under an L2 ``penalty`` with AdaGrad.

    ``features`` has one row of feature indices per token. Returns the emission weights, with ``shape``
    (n_features, n_labels), and the transition weights.
    """
    n_features, n_labels = shape
    non_initial_indices = np.flatnonzero(concat_ranges(0, lengths))
    observed_counts = np.zeros((n_labels, n_labels))
    np.add.at(
        observed_counts,
        (labels[non_initial_indices - 1], labels[non_initial_indices]),
        1,
    )
    one_hot_labels = np.eye(n_labels)[labels]
    columns = np.ascontiguousarray(features.T)

    parameters = np.zeros((n_features + n_labels, n_labels))
    weights = parameters[:n_features]
    transitions = parameters[n_features:]
    squared_grad_sum = np.ones_like(parameters)
    for _ in range(iterations):
        marginals, counts = compute_marginals(
            sum(weights.take(col, axis=0) for col in columns), transitions, lengths
        )
        errors = (marginals - one_hot_labels).T
        weight_grads = [
            np.bincount(columns.ravel(), np.tile(error, len(columns)), n_features)
            for error in errors
        ]
        gradient = (
            np.vstack([np.transpose(weight_grads), counts - observed_counts])
            + penalty * parameters
        )
        squared_grad_sum += gradient**2
        parameters -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return weights, transitions


def _order_by_position(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return a time-major token order, longest sequence first, and each step's (previous, current) slices into it."""
    sorted_indices = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(
        -lengths[sorted_indices], -np.arange(lengths.max(initial=0))
    )
    order = lengths_to_offsets(lengths)[sorted_indices][
        concat_ranges(0, n_active)
    ] + lengths_to_segment_ids(n_active)
    slices = [
        slice(start, end)
        for start, end in pairwise(lengths_to_offsets(n_active).tolist())
    ]
    return order, [
        (slice(prev.start, prev.start + curr.stop - curr.start), curr)
        for prev, curr in pairwise(slices)
    ]


def _normalize_probabilities(scores: np.ndarray) -> np.ndarray:
    return scores / scores.sum(axis=1, keepdims=True)

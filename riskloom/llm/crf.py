"""Batched inference for linear-chain conditional random fields (CRFs).

Emissions have one row per item and one column per label; ``transitions[a, b]`` scores label ``b`` after ``a``.
Each chain spans the items between two consecutive offsets and starts with an implicit transition from label 0.
Chains are sorted by length and batched, so each time step is vectorized over the chains that are still active.
"""

from collections.abc import Iterator

import numpy as np

_CHAINS_PER_BATCH = 1024


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the labels of each chain's highest-scoring path."""
    labels = np.zeros(len(emissions), np.int64)
    for steps in _iter_batched_steps(offsets):
        best_scores = [emissions[steps[0]].T + transitions[0, :, None]]
        for indices in steps[1:]:
            prev_scores = np.ascontiguousarray(best_scores[-1][:, None, : len(indices)])
            best_scores.append(
                (prev_scores + transitions[:, :, None]).max(axis=0)
                + emissions[indices].T
            )
        next_labels = np.empty(0, np.int64)
        for indices, scores in zip(reversed(steps), reversed(best_scores), strict=True):
            scores[:, : len(next_labels)] += transitions[:, next_labels]
            labels[indices] = next_labels = scores.argmax(axis=0)
    return labels


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-item label marginals and expected transition counts using scaled forward-backward."""
    weights = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    transition_weights = np.exp(transitions)
    forward = np.empty_like(weights)
    backward = np.ones_like(weights)
    counts = np.zeros_like(transition_weights)
    for steps in _iter_batched_steps(offsets):
        for step, indices in enumerate(steps):
            incoming = (
                forward[indices - 1] @ transition_weights
                if step
                else transition_weights[0]
            )
            weights[indices] /= (incoming * weights[indices]).sum(axis=1, keepdims=True)
            forward[indices] = incoming * weights[indices]
        for indices in reversed(steps[1:]):
            weighted_backward = weights[indices] * backward[indices]
            backward[indices - 1] = weighted_backward @ transition_weights.T
            counts += forward[indices - 1].T @ weighted_backward * transition_weights
        counts[0] += (forward[steps[0]] * backward[steps[0]]).sum(axis=0)
    return forward * backward, counts


def transition_counts(
    labels: np.ndarray, offsets: np.ndarray, n_labels: int
) -> np.ndarray:
    """Count the occurrences of each transition in the given label sequences."""
    prev_labels = np.append(0, labels)
    prev_labels[offsets] = 0
    return np.bincount(
        prev_labels[:-1] * n_labels + labels, minlength=n_labels**2
    ).reshape(n_labels, n_labels)


def _iter_batched_steps(offsets: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Yield the item indices at every time step for each batch of chains, longest chains first."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    for batch_start in range(0, len(order), _CHAINS_PER_BATCH):
        chains = order[batch_start : batch_start + _CHAINS_PER_BATCH]
        starts, active_counts = offsets[chains], np.searchsorted(
            -lengths[chains], -np.arange(lengths[chains[0]])
        )
        yield [
            starts[:count] + step for step, count in enumerate(active_counts.tolist())
        ]

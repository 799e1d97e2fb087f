"""A linear-chain conditional random field (CRF) over emission scores.

``transitions[a, b]`` scores the transition from tag ``a`` to tag ``b``. Tag 0 is the outside tag.
"""

import numpy as np


def nll_gradients(
    emissions: np.ndarray, transitions: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood's gradients with respect to emissions and transitions.

    ``emissions`` and the one-hot ``targets`` have axes (position, tag, window).
    """
    exp_emit = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_trans = np.exp(transitions)
    forward = exp_emit.copy()
    backward = exp_emit.copy()
    for pos in range(1, len(exp_emit)):
        forward[pos] *= exp_trans.T @ forward[pos - 1]
        forward[pos] /= forward[pos].sum(axis=0)
        backward[-1 - pos] *= exp_trans @ backward[-pos]
        backward[-1 - pos] /= backward[-1 - pos].sum(axis=0)

    marginals = backward.copy()
    marginals[1:] *= exp_trans.T @ forward[:-1]
    totals = marginals.sum(axis=1, keepdims=True)
    expected_counts = exp_trans * _count_transitions(
        forward[:-1], backward[1:] / totals[1:]
    )
    return marginals / totals - targets, expected_counts - _count_transitions(
        targets[:-1], targets[1:]
    )


def _count_transitions(from_tags: np.ndarray, to_tags: np.ndarray) -> np.ndarray:
    return (from_tags @ to_tags.swapaxes(1, 2)).sum(axis=0)


def dominance_margins(transitions: np.ndarray) -> np.ndarray:
    """Return the margin by which tag 0 must outscore each tag to win for any neighbouring tags."""
    incoming = transitions - transitions[:, :1]
    outgoing = transitions - transitions[0]
    return incoming.max(axis=0) + outgoing.max(axis=1)


def viterbi_decode(
    positions: np.ndarray, emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the best path's tags at the sorted positions, assuming tag 0 everywhere else.

    ``emissions`` has one row per position. The Viterbi algorithm is vectorised across all runs of
    consecutive positions.
    """
    starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
    lengths = np.diff(starts, append=len(positions))
    longest_first = np.argsort(-lengths)
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

    path_scores = emissions.astype(np.float64)
    path_scores[starts] += transitions[0]
    for step in range(1, len(active_counts)):
        rows = starts[: active_counts[step]] + step
        path_scores[rows] += (path_scores[rows - 1, :, None] + transitions).max(axis=1)

    tags = np.zeros(len(positions), np.intp)
    next_tags = np.zeros(len(starts), np.intp)
    for step, count in reversed(list(enumerate(active_counts))):
        rows = starts[:count] + step
        next_tags[:count] = (
            path_scores[rows] + transitions.T[next_tags[:count]]
        ).argmax(axis=1)
        tags[rows] = next_tags[:count]
    return tags

"""Vectorized forward-backward algorithm for batches of linear chains with binary labels."""

from __future__ import annotations

import numpy as np

from recordlake.llm.arrays import offsets_to_segment_ids
from recordlake.llm.training import sigmoid


def compute_marginals(
    log_odds: np.ndarray, coupling: float, offsets: np.ndarray
) -> np.ndarray:
    """Return each node's marginal probability of label 1 over all labellings of its chain.

    A labelling's score is the sum of ``log_odds`` over nodes labelled 1, plus ``coupling`` for each adjacent pair
    with equal labels. With binary labels, any transition matrix reduces to this form by adjusting the log odds.
    """
    chain_ids = offsets_to_segment_ids(offsets)
    node_ids = np.arange(len(log_odds))
    forward = _compute_forward_messages(
        log_odds, coupling, node_ids - offsets[chain_ids]
    )
    backward = _compute_forward_messages(
        log_odds[::-1], coupling, (offsets[chain_ids + 1] - 1 - node_ids)[::-1]
    )[::-1]
    return sigmoid(forward + log_odds + backward)


def _compute_forward_messages(
    log_odds: np.ndarray, coupling: float, positions: np.ndarray
) -> np.ndarray:
    """Return the forward message each node receives from its predecessors, as log odds.

    Each step along a chain is a 2 x 2 matrix. Their cumulative products are computed with a parallel prefix scan
    (recursive doubling), so a chain of a million nodes needs 20 passes over the array instead of a million.
    """
    p_one = sigmoid(log_odds)
    p_zero = sigmoid(-log_odds)
    p_stay = sigmoid(coupling)
    p_switch = sigmoid(-coupling)
    matrices = np.stack(
        [p_stay * p_one, p_switch * p_zero, p_switch * p_one, p_stay * p_zero]
    )
    active, stride = np.flatnonzero(positions), 1
    while len(active):
        (a, b, c, d), (e, f, g, h) = matrices.take(active, axis=1), matrices.take(
            active - stride, axis=1
        )
        product = np.stack([a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h])
        matrices[:, active] = product / product.sum(axis=0)
        stride *= 2
        active = active[positions[active] >= stride]
    messages = np.log((matrices[0] + matrices[1]) / (matrices[2] + matrices[3]))
    return np.where(positions > 0, np.roll(messages, 1), 0.0)

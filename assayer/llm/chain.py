"""Forward-backward algorithm for a two-tag linear-chain model, vectorized across sequences.

Messages are prefix products of 2 x 2 matrices. A parallel prefix scan computes them all in linear
work and a logarithmic number of array operations, for sequences of any length.
"""

import numpy as np


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal probability of tag 1, and the expected transition counts.

    ``scores`` holds each token's log potential for tag 1 relative to tag 0, ``transitions[a, b]``
    is the log potential of tag ``b`` following tag ``a``, and ``start_mask`` marks the first token
    of each sequence.
    """
    if not len(scores):
        return np.zeros(0), np.zeros((2, 2))
    emissions = np.stack([np.ones(len(scores)), np.exp(np.clip(scores, -50, 50))])
    exp_transitions = np.exp(transitions)
    end_mask = np.roll(start_mask, -1)
    forward = _propagate_messages(
        _build_step_matrices(emissions, exp_transitions, start_mask)
    )
    backward = _propagate_messages(
        _build_step_matrices(emissions[:, ::-1], exp_transitions.T, end_mask[::-1])
    )[:, ::-1]

    beliefs = forward * backward / emissions
    prev_forward = forward[:, :-1]
    next_backward = backward[:, 1:]
    weights = ~start_mask[1:] / (
        (exp_transitions.T @ prev_forward) * next_backward
    ).sum(axis=0)
    return beliefs[1] / beliefs.sum(axis=0), exp_transitions * (
        (prev_forward * weights) @ next_backward.T
    )


def _build_step_matrices(
    emissions: np.ndarray, exp_transitions: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Build each token's transfer matrix. Identical rows at a sequence start reset the message."""
    return np.where(start_mask, 1.0, exp_transitions[:, :, None]) * emissions


def _propagate_messages(step_matrices: np.ndarray) -> np.ndarray:
    """Compute the normalized tag distribution after each step with a recursive prefix scan."""
    n_steps = step_matrices.shape[2]
    messages = np.empty((2, n_steps))
    messages[:, 0] = step_matrices[0, :, 0]
    if n_steps > 1:
        even = step_matrices[:, :, : n_steps - 1 : 2]
        odd = step_matrices[:, :, 1::2]
        pair_products = even[:, :1] * odd[0] + even[:, 1:] * odd[1]
        messages[:, 1::2] = _propagate_messages(
            pair_products / pair_products.sum(axis=(0, 1))
        )
        prev_messages = messages[:, 1 : n_steps - 1 : 2]
        messages[:, 2::2] = (
            prev_messages[0] * step_matrices[0, :, 2::2]
            + prev_messages[1] * step_matrices[1, :, 2::2]
        )
    return messages / messages.sum(axis=0)

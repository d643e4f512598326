"""Batched forward-backward inference for a linear-chain conditional random field (CRF).

Arrays have shape (labels, positions). Sequences are concatenated along the position axis, and
``is_first`` marks the start of each one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

CHUNK_LENGTH = 128
_TOLERANCE = 1e-6


class Beliefs(NamedTuple):
    """Forward (``up_to``) and backward (``onward``) beliefs and the marginals at each position.

    Both beliefs include the position's own potential.
    """

    up_to: np.ndarray
    onward: np.ndarray
    marginals: np.ndarray


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> Beliefs:
    """Compute per-position beliefs and marginals from log-space ``scores`` and ``transitions``."""
    potentials = np.exp(scores - scores.max(axis=0), dtype=np.float32)
    transition_weights = np.exp(transitions - transitions.max(), dtype=np.float32)
    is_last = np.roll(is_first, -1)
    forward_messages = _propagate_messages(potentials, transition_weights.T, is_first)
    backward_messages = _propagate_messages(
        potentials[:, ::-1], transition_weights, is_last[::-1]
    )[:, ::-1]
    forward_beliefs = forward_messages * potentials
    marginals = forward_beliefs * backward_messages
    return Beliefs(
        forward_beliefs,
        potentials * backward_messages,
        marginals / marginals.sum(axis=0),
    )


def compute_expected_transitions(
    beliefs: Beliefs, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute the expected transition count for each pair of labels."""
    transition_weights = np.exp(transitions - transitions.max())
    target_positions = np.flatnonzero(~is_first)
    forward = beliefs.up_to[:, target_positions - 1]
    backward = beliefs.onward[:, target_positions]
    return transition_weights * (
        forward / (forward * (transition_weights @ backward)).sum(axis=0) @ backward.T
    )


def _propagate_messages(
    potentials: np.ndarray, transition_weights: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute the message that each position receives from the previous one.

    Positions are split into chunks that are processed in lockstep, so one long sequence is as fast
    as many short ones. A chunk is recomputed whenever its incoming message changes.
    """
    num_labels, num_positions = potentials.shape
    num_chunks = -(-num_positions // CHUNK_LENGTH)
    padded = np.pad(
        potentials, ((0, 0), (0, -num_positions % CHUNK_LENGTH)), constant_values=1
    )
    potentials = padded.reshape(num_labels, num_chunks, CHUNK_LENGTH).transpose(2, 0, 1)
    start_mask = (
        np.pad(is_first, (0, -num_positions % CHUNK_LENGTH))
        .reshape(num_chunks, CHUNK_LENGTH)
        .T
    )
    messages = np.empty((num_labels, num_chunks, CHUNK_LENGTH), np.float32)
    incoming = np.ones((num_labels, num_chunks + 1), np.float32)
    stale = np.arange(num_chunks)
    while len(stale):
        buffer = potentials.take(stale, 2)
        reset_mask = start_mask[:, stale]
        message = incoming[:, stale]
        for position in range(CHUNK_LENGTH):
            message[:, reset_mask[position]] = 1
            belief = message * buffer[position]
            buffer[position] = message
            message = transition_weights @ (belief / belief.sum(axis=0))
        messages[:, stale] = buffer.transpose(1, 2, 0)
        changed = (np.abs(message - incoming[:, stale + 1]) > _TOLERANCE * message).any(
            axis=0
        )
        incoming[:, stale + 1] = message
        stale = stale[changed & (stale + 1 < num_chunks)] + 1
    return messages.reshape(num_labels, -1)[:, :num_positions]

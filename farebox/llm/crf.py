"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

import itertools
from typing import NamedTuple

import numpy as np

from farebox.llm import arrays


class Posterior(NamedTuple):
    """Per-position label marginals and expected transition counts summed over all sequences."""

    marginals: np.ndarray
    transition_counts: np.ndarray


def compute_potentials(scores: np.ndarray) -> np.ndarray:
    """Convert scores indexed by (position, label) to potentials indexed by (label, position)."""
    scores_by_label = np.ascontiguousarray(scores.T)
    return np.exp(np.maximum(scores_by_label - scores_by_label.max(axis=0), -30))


def forward_backward(
    potentials: np.ndarray,
    transitions: np.ndarray,
    offsets: np.ndarray,
    stride: int = 64,
) -> Posterior:
    """Compute the label posterior for the sequences delimited by `offsets`.

    `transitions` holds scores indexed by (from, to). Sequences may have any length, including
    zero. `stride` affects only performance; see `_compute_messages`.
    """
    exp_transitions = np.exp(transitions)
    forward = potentials * _compute_messages(
        potentials, exp_transitions, offsets, stride
    )
    backward = _compute_messages(
        potentials[:, ::-1].copy(),
        exp_transitions.T,
        offsets[-1] - offsets[::-1],
        stride,
    )
    backward = backward[:, ::-1]
    marginals = forward * backward

    from_weights = forward[:, :-1]
    to_weights = (potentials * backward)[:, 1:]
    in_same_sequence = arrays.concat_ranges(0, np.diff(offsets))[1:] > 0
    scales = in_same_sequence / (exp_transitions.T @ from_weights * to_weights).sum(
        axis=0
    )
    return Posterior(
        marginals / marginals.sum(axis=0),
        (from_weights * scales) @ to_weights.T * exp_transitions,
    )


def _compute_messages(
    potentials: np.ndarray,
    exp_transitions: np.ndarray,
    offsets: np.ndarray,
    stride: int,
) -> np.ndarray:
    """Return the normalised forward messages of each sequence, indexed by (label, position).

    A sweep starts from a uniform message at every `stride`-th position, and a single matrix product
    advances all sweeps. Each sweep overwrites the next one's messages until they agree within
    floating-point tolerance, since all later messages would also agree. The effect of the initial
    message decays quickly, so long sequences usually need few more iterations than short ones.
    """
    messages = np.full_like(potentials, 1 / len(potentials))
    positions = arrays.concat_ranges(0, np.diff(offsets))
    has_next = np.roll(positions, -1) > 0
    cursors = np.flatnonzero(positions % stride == 0)
    tolerance = 8 * np.finfo(potentials.dtype).eps
    for step in itertools.count(1):
        cursors = cursors[has_next[cursors]]
        if not len(cursors):
            return messages
        updates = exp_transitions.T @ (
            messages.take(cursors, axis=1) * potentials.take(cursors, axis=1)
        )
        updates /= updates.sum(axis=0)
        cursors = cursors + 1
        if step >= stride:
            has_changed = (
                abs(updates - messages.take(cursors, axis=1)) > tolerance * updates
            ).any(axis=0)
            cursors = cursors[has_changed]
            updates = updates[:, has_changed]
        messages[:, cursors] = updates

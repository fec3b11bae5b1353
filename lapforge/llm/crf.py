"""A linear-chain conditional random field (CRF) for BIO tagging (Lafferty et al., 2001).

Sequences are concatenated: ``features`` has one row per template and one column per token, and ``offsets`` holds the
sequence boundaries. Every sequence starts from an implicit OUTSIDE tag, and INSIDE never follows OUTSIDE.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lapforge.llm.numerics import Adam

OUTSIDE, BEGIN, INSIDE = range(3)

_TRANSITION_MASK = np.array([[0, 0, -np.inf], [0, 0, 0], [0, 0, 0]])


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with per-tag feature ``weights`` and a matrix of tag-to-tag scores, ``transitions``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag for each token."""
        return np.stack(
            [tag_weights.take(features).sum(axis=0) for tag_weights in self.weights],
            axis=1,
        )

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most probable tags using Viterbi decoding.

        Most tokens score so high for OUTSIDE that no optimal path can tag them otherwise. These tokens split the
        sequence, so running Viterbi only on the short segments between them finds the same path.
        """
        is_candidate = self._may_be_tagged(features, offsets)
        # Extend each segment by one token so that its score includes the transition back to OUTSIDE.
        positions = np.flatnonzero(is_candidate | np.roll(is_candidate, 1))
        is_segment_start = (np.diff(positions, prepend=-2) > 1) | np.isin(
            positions, offsets
        )
        segment_offsets = np.append(np.flatnonzero(is_segment_start), len(positions))
        tags = np.full(features.shape[1], OUTSIDE, np.int8)
        tags[positions] = viterbi(
            self.emissions(features[:, positions]), self.transitions, segment_offsets
        )
        return tags

    @cached_property
    def _advantage(self) -> np.ndarray:
        """The maximum margin of each feature's BEGIN or INSIDE weight over its OUTSIDE weight."""
        return (self.weights[BEGIN:].max(axis=0) - self.weights[OUTSIDE]).astype(
            np.float32
        )

    def _may_be_tagged(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that an optimal path could tag as BEGIN or INSIDE.

        A token is tagged only if relabeling it and the rest of its span as OUTSIDE would not improve the score.
        Some span starting at that token must therefore have enough margin to cover the transitions at both ends.
        """
        relative_transitions = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        max_transition = relative_transitions[BEGIN:, BEGIN:].max()
        slack = 3 * np.ptp(self.transitions) + 1e-2
        prefix_sums = np.append(
            0,
            np.cumsum(
                self._advantage.take(features).sum(axis=0) + max_transition,
                dtype=np.float64,
            ),
        )
        suffix_max = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        return suffix_max - prefix_sums[:-1] >= -slack


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tags for all sequences in one batch. Ties go to the lowest tag, so OUTSIDE first."""
    masked_transitions = transitions + _TRANSITION_MASK
    timesteps = list(_steps(offsets))
    scores = np.empty(emissions.shape)
    backpointers = np.zeros(emissions.shape, np.int8)
    for step, positions in enumerate(timesteps):
        if step == 0:
            scores[positions] = masked_transitions[OUTSIDE] + emissions[positions]
        else:
            paths = scores[positions - 1, :, None] + masked_transitions
            scores[positions], backpointers[positions] = paths.max(axis=1) + emissions[
                positions
            ], paths.argmax(axis=1)
    tags = scores.argmax(axis=1)
    for positions in reversed(timesteps[1:]):
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags


def marginals(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag probabilities and expected transition counts with the forward-backward algorithm."""
    exp_transitions = np.exp(transitions + _TRANSITION_MASK)
    exp_emissions = np.exp(
        np.maximum(emissions - emissions.max(axis=1, keepdims=True), -200)
    )
    timesteps = list(_steps(offsets))
    prev_alpha = np.zeros(exp_emissions.shape)
    alpha = np.empty(exp_emissions.shape)
    beta = np.ones(exp_emissions.shape)
    for step, positions in enumerate(timesteps):
        prev_alpha[positions] = alpha[positions - 1] if step else np.eye(3)[OUTSIDE]
        alpha[positions] = _normalize_rows(
            prev_alpha[positions] @ exp_transitions * exp_emissions[positions]
        )
    for positions in reversed(timesteps[1:]):
        beta[positions - 1] = _normalize_rows(
            (exp_emissions[positions] * beta[positions]) @ exp_transitions.T
        )
    weighted_beta = exp_emissions * beta
    weighted_beta /= (prev_alpha @ exp_transitions * weighted_beta).sum(
        axis=1, keepdims=True
    )
    return (
        prev_alpha @ exp_transitions * weighted_beta,
        prev_alpha.T @ weighted_beta * exp_transitions,
    )


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    feature_count: int,
    steps: int,
    ridge: float,
) -> LinearChainCRF:
    """Maximize the conditional likelihood of ``tags`` under a Gaussian prior with precision ``ridge``."""
    feature_ids, features = np.unique(features, return_inverse=True)
    parameters = np.zeros((3, len(feature_ids) + 3))
    model = LinearChainCRF(parameters[:, :-3], parameters[:, -3:])
    optimizer = Adam(parameters, momentum=0.7, memory=0.8)
    targets = np.eye(3)[tags]
    prev_targets = np.roll(targets, 1, axis=0)
    prev_targets[offsets[offsets < len(tags)]] = np.eye(3)[OUTSIDE]
    for step in range(steps):
        probabilities, expected_transitions = marginals(
            model.emissions(features), model.transitions, offsets
        )
        residuals = probabilities - targets
        # Most tokens are soon predicted correctly with high confidence, so skip their negligible gradients.
        active = np.flatnonzero(np.abs(residuals).sum(axis=1) > 1e-6)
        indices = features[:, active].ravel()
        weight_grads = [
            np.bincount(indices, np.tile(res, len(features)), len(feature_ids))
            for res in residuals[active].T
        ]
        gradient = (
            np.hstack([weight_grads, expected_transitions - prev_targets.T @ targets])
            + ridge * parameters
        )
        optimizer.step(gradient, 0.3 * (1 - step / steps))
    weights = np.zeros((3, feature_count), np.float32)
    weights[:, feature_ids] = model.weights
    return LinearChainCRF(weights, model.transitions.copy())


def _steps(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the token positions for each timestep: the first token of every sequence, then the second, and so on."""
    positions, ends = offsets[:-1], offsets[1:]
    while len(active := np.flatnonzero(positions < ends)):
        positions, ends = positions[active], ends[active]
        yield positions
        positions = positions + 1


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=1, keepdims=True)

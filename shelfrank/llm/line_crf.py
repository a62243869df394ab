"""A linear-chain conditional random field (Lafferty et al. 2001) with two labels, content and boilerplate."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_TRAINING_STEPS = 200
_LEARNING_RATE = 0.3
_PRIOR_PRECISION = 0.1


@dataclass(frozen=True)
class LineModel:
    """A CRF that scores ``features @ weights`` per content line, minus ``switch_cost`` per label change."""

    weights: tuple[float, ...]
    switch_cost: float

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the content lines in each document's highest-scoring labelling. Ties resolve to content.

        Document ``i`` spans lines ``offsets[i]`` to ``offsets[i + 1]``, end exclusive.
        """
        scores = (features * self.weights).sum(axis=1).tolist()
        labels = [
            label
            for start, stop in pairwise(offsets.tolist())
            for label in self._viterbi(scores[start:stop])
        ]
        return np.array(labels, bool)

    def _viterbi(self, scores: list[float]) -> list[bool]:
        # With two labels, the trellis reduces to one margin per line: the score of the best path ending in content
        # minus that of the best path ending in boilerplate.
        cost, margins, message = self.switch_cost, [], 0.0
        for score in scores:
            margin = score + message
            margins.append(margin)
            message = max(margin, -cost) - max(margin - cost, 0.0)
        labels, threshold = [], 0.0
        for margin in reversed(margins):
            labels.append(margin >= threshold)
            threshold = -cost if labels[-1] else cost
        return labels[::-1]


def forward_backward(
    scores: np.ndarray, switch_cost: float
) -> tuple[np.ndarray, float]:
    """Run the forward-backward algorithm on equal-length chains, with ``scores`` of shape (line, chain).

    Returns:
        Each line's marginal probability of being content, and the expected number of label changes across all chains.
    """

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds, -switch_cost) - np.logaddexp(
            log_odds - switch_cost, 0
        )

    forward, backward = scores.copy(), scores.copy()
    for line in range(1, len(scores)):
        forward[line] += compute_message(forward[line - 1])
        backward[-line - 1] += compute_message(backward[-line])
    before, after = forward[:-1], backward[1:]
    switch_log_odds = (
        np.logaddexp(before, after) - switch_cost - np.logaddexp(before + after, 0)
    )
    return _sigmoid(forward + backward - scores), _sigmoid(switch_log_odds).sum()


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_crf(features: np.ndarray, is_content: np.ndarray) -> LineModel:
    """Fit the CRF with Adam, maximising the conditional likelihood of labelled chains under a Gaussian prior.

    Args:
        features: Feature array of shape (line, chain, feature).
        is_content: Label array of shape (line, chain).
    """
    n_switches = np.count_nonzero(is_content[1:] != is_content[:-1])
    parameters, first_moment, second_moment = np.zeros((3, features.shape[2] + 1))
    for step in range(1, _TRAINING_STEPS + 1):
        content_probs, expected_switches = forward_backward(
            features @ parameters[:-1], parameters[-1]
        )
        gradient = np.append(
            np.tensordot(is_content - content_probs, features),
            expected_switches - n_switches,
        )
        gradient -= _PRIOR_PRECISION * parameters
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        parameters += _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return LineModel(tuple(parameters[:-1].tolist()), float(parameters[-1]))

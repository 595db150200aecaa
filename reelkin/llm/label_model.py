"""Combine the votes of noisy labelling functions without ground truth (Ratner et al., 2016).

A labelling function votes 1, -1, or 0 to abstain. Votes are assumed conditionally independent given
the true label, and each is correct with probability equal to its function's accuracy. Accuracies
are estimated by expectation-maximisation from the agreement between overlapping functions.

The class prior is fixed as uniform. If it were fitted too, the model could explain away a rare
class by treating every function that only votes for that class as wrong.
"""

from typing import NamedTuple

import numpy as np

# Initial accuracy, and the prior that estimates shrink towards when there are few votes.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 5
_PRIOR_GOOD_PROBABILITY = 0.8
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


class LabelModel(NamedTuple):
    """The estimated accuracy of each labelling function."""

    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(label = 1) per row of votes, or ``_PRIOR_GOOD_PROBABILITY`` if all abstain."""
        log_odds = votes @ np.log(self.accuracies / (1 - self.accuracies))
        return np.where(votes.any(axis=1), logistic(log_odds), _PRIOR_GOOD_PROBABILITY)


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model from the distinct vote patterns and their counts."""
    model = LabelModel(np.full(patterns.shape[1], _PRIOR_ACCURACY))
    for _ in range(_MAX_ITERATIONS):
        expected_positives = counts * model.posterior(patterns)
        expected_correct = expected_positives @ (patterns > 0) + (
            counts - expected_positives
        ) @ (patterns < 0)
        accuracies = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (patterns != 0) + _PRIOR_VOTES
        )
        max_change = np.abs(accuracies - model.accuracies).max()
        model = LabelModel(accuracies)
        if max_change < _TOLERANCE:
            break
    return model


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)

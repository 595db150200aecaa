"""Gradient-boosted trees on small integer features, evaluated as a column expression.

Trees are fitted to the logistic loss by Newton steps on histograms (Friedman, 2001; Chen and
Guestrin, KDD 2016). The caller is responsible for limiting the size of the labelled sample.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

N_LEVELS = 64


class Split(NamedTuple):
    """An internal tree node. Rows with feature <= threshold go to ``low``. Leaves are floats."""

    feature: int
    threshold: int
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble, with a logistic calibration from margins to probabilities."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return each row's raw margin, the sum of its leaf values over all trees."""
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each row."""
        return _sigmoid(self.slope * self.margins(features) + self.intercept)

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability as an expression over a feature array column."""
        margin = sum(_tree_to_column(tree, features) for tree in self.trees)
        return 1 / (1 + exp(-self.slope * margin - self.intercept))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return the model calibrated on held-out rows by Platt scaling (Platt, 1999)."""
        n_pos, n_neg = labels.sum(), (~labels).sum()
        if not (n_pos and n_neg):
            return self
        targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        inputs = np.column_stack([self.margins(features), np.ones(len(labels))])
        coefs = np.zeros(2)
        for _ in range(30):
            probs = _sigmoid(inputs @ coefs)
            hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
            coefs += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return BoostedTrees(self.trees, *coefs.tolist())


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 48,
    max_depth: int = 4,
    learning_rate: float = 0.4,
    reg_lambda: float = 1.0,
) -> BoostedTrees:
    """Fit each tree to the residuals of the previous ones. Features must be below ``N_LEVELS``."""

    def grow_tree(
        rows: np.ndarray, grad: np.ndarray, hess: np.ndarray, depth: int
    ) -> Split | float:
        split = _find_best_split(rows, grad, hess, reg_lambda) if depth else None
        if split is None:
            return round(
                float(learning_rate * grad.sum() / (hess.sum() + reg_lambda)), 6
            )
        is_low = rows[:, split[0]] <= split[1]
        children = (
            grow_tree(rows[m], grad[m], hess[m], depth - 1) for m in (is_low, ~is_low)
        )
        return Split(*split, *children)

    trees, margins = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = _sigmoid(margins)
        trees.append(
            grow_tree(features, labels - probs, probs * (1 - probs), max_depth)
        )
        margins += _predict_tree(trees[-1], features)
    return BoostedTrees(tuple(trees))


def _find_best_split(
    rows: np.ndarray, grad: np.ndarray, hess: np.ndarray, reg_lambda: float
) -> tuple[int, int] | None:
    """Return the (feature, threshold) with the highest gain, if that exceeds ``reg_lambda``.

    ``grad`` and ``hess`` hold the negative gradient and the Hessian of the loss for each row.
    """
    n_features = rows.shape[1]
    bins = (rows + N_LEVELS * np.arange(n_features)).ravel()

    def cumulative_histogram(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(bins, np.repeat(values, n_features), n_features * N_LEVELS)
        return sums.reshape(n_features, N_LEVELS).cumsum(axis=1)

    def score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum * grad_sum / (hess_sum + reg_lambda)

    g_low = cumulative_histogram(grad)
    h_low = cumulative_histogram(hess)
    g_total, h_total = grad.sum(), hess.sum()
    gains = (
        score(g_low, h_low)
        + score(g_total - g_low, h_total - h_low)
        - score(g_total, h_total)
    )
    return divmod(int(gains.argmax()), N_LEVELS) if gains.max() > reg_lambda else None


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(
        is_low, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_column(tree: Split | float, features: Column) -> Column:
    if not isinstance(tree, Split):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, _tree_to_column(tree.low, features)).otherwise(
        _tree_to_column(tree.high, features)
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)

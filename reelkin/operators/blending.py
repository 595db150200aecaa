"""A linear blend of the neighbour-based and factor-model predictions."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop

_INPUT_COLUMNS = ("cf_prediction", "als_prediction")


@dataclass(frozen=True)
class Blend:
    """Coefficients of ``intercept + cf_weight * cf_prediction + als_weight * als_prediction``."""

    intercept: float = 0.0
    cf_weight: float = 1.0
    als_weight: float = 0.0

    def prediction(self) -> Column:
        """Return the blended prediction, without clamping."""
        cf, als = map(col, _INPUT_COLUMNS)
        return self.intercept + self.cf_weight * cf + self.als_weight * als


def fit_blend(scored: DataFrame) -> Blend:
    """Fit a blend by least squares, falling back to the neighbour-based prediction on empty input.

    Spark aggregates the means and covariances, leaving a 2x2 linear system to solve on the driver.
    """
    columns = (*_INPUT_COLUMNS, "rating")
    n_rows, means, covariances = scored.agg(
        count("*"),
        array(*map(avg, columns)),
        array(*(array(*(covar_pop(x, y) for y in columns)) for x in _INPUT_COLUMNS)),
    ).first()
    if n_rows == 0:
        return Blend()
    equations = np.array(covariances)
    weights = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-12)[0]
    return Blend(float(means[-1] - weights @ means[:-1]), *map(float, weights))

"""Tests for blending CF and ALS predictions, plus a synthetic low-rank ratings fixture."""

from dataclasses import replace

import numpy as np
import pytest
from reelkin.functions.stars import rmse
from reelkin.operators.blending import Blend, fit_blend
from reelkin.sources.tables import PAIRS_SCHEMA
from tests.helpers import make_df

SCHEMA = f"{PAIRS_SCHEMA}, rating double"


@pytest.fixture(scope="module")
def planted(spark):
    """Return train and holdout splits of a rank-3 rating matrix with IDs that exceed 32 bits."""
    rng = np.random.default_rng(2)
    ratings = 3 + 0.8 * rng.normal(size=(80, 2)) @ rng.normal(size=(2, 50))
    rows = [
        (2**33 * u - 5, -(2**34) * m, float(value))
        for (u, m), value in np.ndenumerate(ratings)
    ]
    holdout_mask = rng.random(len(rows)) < 0.2
    return tuple(
        make_df(
            spark,
            [
                row
                for row, is_held_out in zip(rows, holdout_mask)
                if is_held_out == is_holdout_split
            ],
            SCHEMA,
        )
        for is_holdout_split in (False, True)
    )


@pytest.mark.parametrize(
    "inputs",
    [
        [(1.0, 2.0), (2.0, 1.0), (4.0, 5.0), (3.0, 3.5)],
        [(1.0, 2.0), (2.0, 4.0)],
        [(3.0, 3.0)],
    ],
    ids=["general", "collinear", "single row"],
)
def test_blend_fits_linear_relationship_exactly(spark, inputs):
    rows = [(cf, als, 0.5 + 0.7 * cf + 0.2 * als) for cf, als in inputs]
    scored_df = make_df(
        spark, rows, "cf_prediction double, als_prediction double, rating double"
    )
    blended_df = scored_df.withColumn("prediction", fit_blend(scored_df).prediction())
    assert blended_df.agg(rmse()).first()[0] < 1e-9


def test_blend_falls_back_to_cf_prediction_on_empty_input(spark):
    empty_df = make_df(
        spark, [], "cf_prediction double, als_prediction double, rating double"
    )
    assert fit_blend(empty_df) == Blend(intercept=0.0, cf_weight=1.0, als_weight=0.0)

"""Tests for bootstrap confidence intervals on RMSE gains and conformal prediction intervals."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelkin.operators.uncertainty import (
    conformal_margins,
    bootstrap_rmse_gains,
    with_intervals,
)
from reelkin.plans.evaluation import rmse_significance
from reelkin.plans.evaluation_sql import PRESET_COMPARISON
from tests.helpers import as_dict, assert_close, make_df, run_sql


def test_confidence_interval_matches_user_level_bootstrap(spark):
    rng = np.random.default_rng(0)
    users = np.repeat(np.arange(50), rng.geometric(0.2, 50))
    model_errors = rng.normal(0, 1, len(users))
    baseline_errors = model_errors + rng.normal(0, 0.5, 50)[users]
    schema = "user_id bigint, own double, other double"
    scored_df = make_df(
        spark, zip(users, model_errors, baseline_errors), schema
    ).withColumn("rating", lit(0.0))
    user_sums = np.array(
        [
            np.bincount(users, values)
            for values in (None, model_errors**2, baseline_errors**2)
        ]
    )
    n, model_sse, baseline_sse = user_sums[:, rng.integers(0, 50, (50_000, 50))].sum(
        axis=2
    )
    percentiles = np.percentile(
        np.sqrt(baseline_sse / n) - np.sqrt(model_sse / n), [0.5, 6, 94, 99.5]
    )

    gains = as_dict(bootstrap_rmse_gains(scored_df, "own", ["other"]), 1)

    n_scored, n_users, gain, low, high = gains["other"]
    assert (n_scored, n_users) == (len(users), 50)
    assert gain == pytest.approx(
        np.sqrt(np.mean(baseline_errors**2)) - np.sqrt(np.mean(model_errors**2))
    )
    assert (
        percentiles[0] <= low <= percentiles[1]
        and percentiles[2] <= high <= percentiles[3]
    )
    assert_close(
        as_dict(bootstrap_rmse_gains(scored_df.repartition(7), "own", ["other"]), 1),
        gains,
    )


def test_gains_match_rmse_differences_between_presets(spark, awkward_dir):
    methods = {
        row["method"]: row
        for row in run_sql(awkward_dir, PRESET_COMPARISON).to_pylist()
    }
    positive = methods.pop("positive")
    gains_df = rmse_significance(spark, awkward_dir)
    expected = {
        m: (row["n_scored"], row["rmse"] - positive["rmse"])
        for m, row in methods.items()
    }
    assert_close(
        as_dict(gains_df.filter("low <= high")["rival", "n_scored", "gain"], 1),
        expected,
    )


def test_conformal_margin_matches_expected_error_quantile(spark, any_group_size):
    sizes = {0: 8, 1: 9, 4: 19, 25: 200}
    rows = [
        (i, k, k, 3 + i // 2 / 100, 3.0)
        for k, size in sizes.items()
        for i in range(size)
    ]
    schema = "user_id bigint, movie_id bigint, n_neighbors bigint, rating double, prediction double"

    margins_df = conformal_margins(make_df(spark, rows, schema))

    assert_close(
        as_dict(margins_df, 1),
        {0: (8, None), 1: (9, 0.04), 3: (19, 0.08), 20: (200, 0.9)},
    )
    predictions_df = make_df(spark, [(0, k, k, None, 4.5) for k in (0, 2, 99)], schema)
    intervals_df = with_intervals(predictions_df, margins_df)[
        "movie_id", "n_calibration", "low", "high"
    ]
    assert_close(
        as_dict(intervals_df, 1), {0: (8, 0, 5), 2: (0, 0, 5), 99: (200, 3.6, 5)}
    )

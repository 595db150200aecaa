"""Tests that approximate queries stay within tolerance of the exact results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from reelkin.operators import overlap, shortlists
from reelkin.operators.evaluation import in_sample
from reelkin.operators.overlap import OverlapThresholds
from reelkin.operators.similarity import candidate_neighbors, nearest, user_similarities
from reelkin.operators.sketches import monthly_growth
from reelkin.plans import common_sql
from reelkin.plans.common import load_holdout_matrix
from reelkin.plans.evaluation import sampled_rmse_estimate
from reelkin.plans.predictions_sql import USER_CF_TWO_STAGE_JOB
from reelkin.plans.preparation import approx_monthly_counts
from reelkin.plans.similarities import approx_top_k_neighbors
from reelkin.plans.weights import approx_weight_quantiles
from tests.helpers import as_dict, assert_same_rows, make_rating_matrix, run_sql


def test_approx_neighbors_have_high_recall_and_exact_similarities(spark, larger_dir):
    exact = run_sql(
        larger_dir,
        f"WITH {common_sql.HOLDOUT}, {common_sql.similarities()} FROM similarities",
    )
    positive = defaultdict(dict)
    for row in exact.to_pylist():
        if row["weight"] > 0:
            positive[row["user_id"]][row["neighbor_id"]] = row["weight"]
    top_k = {
        user: sorted(values.values(), reverse=True)[:10]
        for user, values in positive.items()
    }

    approximate = approx_top_k_neighbors(spark, larger_dir).collect()

    assert all(
        math.isclose(r.similarity, positive[r.user_id][r.neighbor_id])
        for r in approximate
    )
    hits = sum(row.similarity >= top_k[row.user_id][-1] - 1e-9 for row in approximate)
    assert hits >= 0.9 * sum(map(len, top_k.values()))


@pytest.mark.parametrize(
    "limits", [OverlapThresholds(), OverlapThresholds(crowded_above=64, tile_size=16)]
)
def test_recall_stays_high_with_many_popular_movies(spark, limits):
    rng = np.random.default_rng(0)
    affinity = rng.normal(size=(200, 3)) @ rng.normal(size=(3, 120)) / 2
    stars = np.clip(
        np.round(2 * (3 + affinity + rng.normal(0, 0.4, affinity.shape))) / 2, 0.5, 5
    )
    rated = rng.random(stars.shape) < np.where(np.arange(120) < 10, 0.7, 0.12)
    matrix = make_rating_matrix(
        spark, {(int(u), int(m)): stars[u, m] for u, m in np.argwhere(rated)}
    )
    exact = as_dict(nearest(user_similarities(matrix)), 2)

    approximate = nearest(candidate_neighbors(matrix, limits=limits))

    assert len(as_dict(approximate, 2).keys() & exact.keys()) >= 0.9 * len(exact)


def test_approx_search_shuffles_fewer_pairs(spark, larger_dir, monkeypatch):
    matrix = load_holdout_matrix(spark, larger_dir)
    add_carried = overlap._add_carried
    captured_dfs = []

    def spy_add_carried(sums, *args):
        captured_dfs.append(sums.filter("n_shared >= 3"))
        return add_carried(sums, *args)

    monkeypatch.setattr(overlap, "_add_carried", spy_add_carried)
    user_similarities(matrix)
    candidate_neighbors(matrix)

    exact, approximate = captured_dfs
    assert approximate.count() < 0.55 * exact.count()
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs]
    assert plans[1].count("Exchange") == plans[0].count("Exchange")


@pytest.mark.parametrize("n_carried", [0, 1, 3])
def test_shortlists_from_stripes_and_pair_sums_match(spark, monkeypatch, n_carried):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(shortlists, "_TERMS_PER_PIECE", 50)
    cell_ids = session.range(60 * 40).filter("pmod(hash(id), 5) < 2")
    cells = cell_ids.selectExpr(
        "(id DIV 40 - 30) * 300000000000000000 AS id",
        "id % 40 AS feature",
        "double(pmod(hash(id, 1), 5) - 2) AS value",
        "0 AS standing",
    )
    stripes = overlap._build_stripes(cells, [""], 3)
    spec = shortlists.ShortlistSpec(3, 4, n_carried)
    sums = overlap._sum_pair_terms(overlap._striped_terms(stripes, [""]))

    candidates = as_dict(shortlists.shortlist_stripes(stripes, spec), 2)

    assert candidates == as_dict(shortlists.shortlist_sums(sums, spec), 2)
    assert 100 < len(candidates) < sums.count()


def test_monthly_counts_are_within_five_percent(spark):
    ratings = spark.range(150_000).selectExpr(
        "id DIV 2 AS user_id",
        "id % 999 AS movie_id",
        "timestamp_seconds(id * 36) AS rated_at",
    )
    january, february, march = sorted(monthly_growth(ratings).collect())
    assert [month.n_rows for month in (january, february, march)] == [
        74_400,
        67_200,
        8_400,
    ]
    assert february[2:] == pytest.approx((33_600, 999, 70_800), rel=0.05)
    assert march.approx_users_to_date == pytest.approx(75_000, rel=0.05)


def test_monthly_counts_skip_incomplete_rows(spark, awkward_dir):
    exact = run_sql(
        awkward_dir,
        """SELECT date_trunc('month', rated_at)::DATE AS month, count(*) AS n_rows,
                  count(DISTINCT user_id) AS approx_users, count(DISTINCT movie_id) AS approx_movies
           FROM ratings WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows(
        approx_monthly_counts(spark, awkward_dir).drop("approx_users_to_date"), exact
    )


def test_percentile_rank_error_is_within_tolerance(spark, larger_dir):
    weights = run_sql(larger_dir, f"WITH {common_sql.WEIGHTS} FROM weights")[
        "weight"
    ].to_numpy()
    rows = approx_weight_quantiles(spark, larger_dir).collect()
    assert sorted(row.pct for row in rows) == [1, 5, 10, 25, 50, 75, 90, 95, 99]
    for pct, n_weights, estimate in rows:
        assert n_weights == len(weights) and estimate in weights
        assert np.mean(weights < estimate) <= pct / 100 + 0.001
        assert np.mean(weights <= estimate) >= pct / 100 - 0.001


def test_sampled_mse_matches_exact_mse_of_unbiased_sample(spark, larger_dir):
    population = run_sql(larger_dir, USER_CF_TWO_STAGE_JOB)
    sample = (
        spark.createDataFrame(population)
        .repartition(3)
        .filter(in_sample(0.1))
        .collect()
    )

    estimate = sampled_rmse_estimate(spark, larger_dir).first()

    assert (estimate.n_scored, estimate.n_sampled) == (population.num_rows, len(sample))
    assert abs(len(sample) - population.num_rows / 10) < 4 * math.sqrt(
        population.num_rows / 10
    )
    assert estimate.mse == pytest.approx(
        np.mean([(r.rating - r.prediction) ** 2 for r in sample])
    )

"""Reference SQL for the queries that evaluate and tune neighbour-based prediction."""

from reelkin.plans.common_sql import (
    ACCURACY,
    BUCKETS,
    HOLDOUT,
    RANKING_METRICS,
    RECOMMENDATION_LISTS,
    NEAREST_NEIGHBORS,
    RMSE,
    WEIGHTS,
    centering,
    distinct_pairs_cte,
    current,
    predicted,
    similarities,
)

_SCORED = f"{HOLDOUT}, {WEIGHTS}, {predicted('weights', 'weight >= 0.1')}"


def _sweep_sql(weights_table: str, label_column: str, rules: dict) -> str:
    """Build SQL that scores each rule separately and unions the accuracy metrics."""
    return "\nUNION ALL ".join(
        f"(WITH {predicted(weights_table, rule)} SELECT {label!r} AS {label_column}, {ACCURACY} FROM predicted)"
        for label, rule in rules.items()
    )


def _shrinkage_sql(shrinkage: int) -> str:
    return f"""(
WITH shrunk AS (
  SELECT user_id, neighbor_id, weight * n_shared / (n_shared + {shrinkage}) AS weight
  FROM similarities s WHERE s.weight >= 0.1),
{predicted("shrunk", "true")}
SELECT {shrinkage} AS shrinkage, {ACCURACY} FROM predicted)"""


def _fold_sql(number: int) -> str:
    return f"""(
WITH train AS (SELECT * FROM dealt WHERE fold <> {number}),
validation AS (SELECT * FROM dealt WHERE fold = {number}),
{centering()}, {similarities()}, {predicted("similarities", "weight >= 0.1")}
SELECT {number} AS fold, {ACCURACY} FROM predicted)"""


def _bias_iteration_ctes(number: int) -> str:
    return f"""
movies_{number} AS MATERIALIZED (
  SELECT movie_id, sum(residual - user_bias) / (count(*) + 5) AS movie_bias
  FROM residuals JOIN users_{number - 1} USING (user_id) GROUP BY movie_id),
users_{number} AS MATERIALIZED (
  SELECT user_id, sum(residual - movie_bias) / (count(*) + 5) AS user_bias
  FROM residuals JOIN movies_{number} USING (movie_id) GROUP BY user_id)"""


PRESET_COMPARISON = f"WITH {HOLDOUT}, {similarities(3)} " + _sweep_sql(
    "similarities",
    "method",
    {
        "positive": "n_shared >= 4 AND weight >= 0.1",
        "signed": "weight <> 0",
        "strong": "n_shared >= 4 AND weight > 0.5",
        "user_mean": "false",
    },
)

WEIGHT_FLOOR_SWEEP = f"WITH {HOLDOUT}, {WEIGHTS} " + _sweep_sql(
    "weights",
    "floor_pct",
    {pct: f"weight > 0 AND weight >= {pct} / 100" for pct in range(0, 100, 10)},
)

MIN_OVERLAP_SWEEP = f"WITH {HOLDOUT}, {similarities(3)} " + _sweep_sql(
    "similarities",
    "min_shared",
    {
        min_shared: f"weight >= 0.1 AND n_shared >= {min_shared}"
        for min_shared in (3, 4, 5, 8, 12, 20)
    },
)

NEIGHBOR_COUNT_SWEEP = (
    f"WITH {HOLDOUT}, {similarities()}, {NEAREST_NEIGHBORS} "
    + _sweep_sql(
        "nearest_users", "k", {k: f"rank <= {k}" for k in (5, 10, 20, 50, 100)}
    )
)

SHRINKAGE_SWEEP = f"""
WITH {HOLDOUT}, {similarities()}
{" UNION ALL ".join(map(_shrinkage_sql, (0, 2, 5, 10, 25, 100)))}"""

USER_CF_CROSS_VALIDATION = f"""
WITH {current()},
dealt AS (
  SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY rated_at, movie_id) - 1) % 5 AS fold
  FROM kept)
{" UNION ALL ".join(map(_fold_sql, range(5)))}"""

TEMPORAL_BACKTEST = f"""
WITH earlier AS (SELECT * FROM ratings WHERE rated_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'),
{current("earlier", "train")}, {current()},
validation AS (SELECT * FROM kept ANTI JOIN train USING (user_id, movie_id)),
{centering()}, {similarities()}, {predicted("similarities", "weight >= 0.1")}
SELECT date_trunc('month', make_timestamp(epoch_us(rated_at)))::DATE AS month,
       count(*) AS n_test, {ACCURACY}
FROM validation LEFT JOIN predicted USING (user_id, movie_id, rating, rated_at) GROUP BY ALL"""

HOLDOUT_COVERAGE = f"""
WITH {_SCORED}, {distinct_pairs_cte("holdout_pairs")},
outcomes AS (
  SELECT user_id, CASE
    WHEN user_id NOT IN (SELECT user_id FROM train) THEN 'unknown_user'
    WHEN rating IS NULL THEN 'unrated'
    WHEN movie_id NOT IN (SELECT movie_id FROM train) THEN 'unknown_movie'
    WHEN n_neighbors = 0 THEN 'no_neighbor'
    ELSE 'supported' END AS outcome
  FROM requested LEFT JOIN predicted USING (user_id, movie_id))
SELECT outcome, count(user_id) AS n_pairs, count(DISTINCT user_id) AS n_users
FROM unnest(['unknown_user', 'unrated', 'unknown_movie', 'no_neighbor', 'supported']) t(outcome)
LEFT JOIN outcomes USING (outcome) GROUP BY outcome"""

RANKING_QUALITY = f"""
WITH {HOLDOUT}, {WEIGHTS}, {RECOMMENDATION_LISTS},
{RANKING_METRICS}"""

ERROR_BY_SUPPORT = f"""
WITH {_SCORED}
SELECT list_max([s FOR s IN [0, 1, 2, 3, 5, 10, 20] IF s <= n_neighbors]) AS support_from,
       count(*) AS n_scored, {RMSE} AS rmse,
       sqrt(avg(pow(rating - user_mean, 2))) AS mean_only_rmse
FROM predicted GROUP BY support_from"""

ABSOLUTE_ERROR_HISTOGRAM = f"""
WITH {_SCORED}, {BUCKETS}
SELECT bucket, label, count(prediction) AS n,
       count(prediction) / nullif((SELECT count(*) FROM predicted), 0) AS share
FROM buckets LEFT JOIN predicted ON bucket = least(floor(round(abs(rating - prediction), 9)), 4)
GROUP BY bucket, label"""

RATING_CONFUSION_MATRIX = f"""
WITH {_SCORED},
cells AS (SELECT r::INT AS rating_bucket, unnest([0, 1, 2, 3, 4]) AS prediction_bucket
          FROM range(5) t(r))
SELECT rating_bucket, prediction_bucket, count(prediction) AS n
FROM cells LEFT JOIN predicted
  ON rating_bucket = least(floor(rating), 4)
 AND prediction_bucket = least(floor(round(prediction, 9)), 4)
GROUP BY ALL"""

WORST_PREDICTED_MOVIES = f"""
WITH {_SCORED},
movies AS (
  SELECT movie_id, count(*) AS n_scored, sum(pow(rating - prediction, 2)) AS squared_error,
         {RMSE} AS rmse
  FROM predicted GROUP BY movie_id)
SELECT row_number() OVER (ORDER BY round(squared_error, 9) DESC, movie_id)::INT AS rank, *
FROM movies QUALIFY rank <= 100"""

BIAS_BASELINE_FIT = f"""
WITH {HOLDOUT}, {distinct_pairs_cte("holdout_pairs")},
residuals AS MATERIALIZED (
  SELECT user_id, movie_id, rating - avg(rating) OVER () AS residual FROM train),
users_0 AS (SELECT user_id, 0 AS user_bias FROM means),
{",".join(map(_bias_iteration_ctes, range(1, 11)))},
biases AS (
  SELECT user_id, movie_id, coalesce(user_bias, 0) AS user_bias,
         coalesce(movie_bias, 0) AS movie_bias, (SELECT avg(rating) FROM train) AS overall
  FROM requested LEFT JOIN users_10 USING (user_id) LEFT JOIN movies_10 USING (movie_id))
SELECT * EXCLUDE (overall),
       if(overall IS NULL, NULL, least(5, greatest(0, overall + user_bias + movie_bias)))
         AS prediction
FROM biases"""

NEIGHBOR_INFLUENCE = f"""
WITH {_SCORED},
others AS (
  SELECT gone.user_id, gone.movie_id, gone.neighbor_id,
         sum(other.weight * other.deviation) / sum(other.weight) AS moved
  FROM terms gone LEFT JOIN terms other
    ON other.user_id = gone.user_id AND other.movie_id = gone.movie_id
   AND other.neighbor_id <> gone.neighbor_id
  GROUP BY ALL),
compared AS (
  SELECT *, if(moved IS NULL, user_mean, least(5, greatest(0, user_mean + moved))) AS instead
  FROM others JOIN predicted USING (user_id, movie_id))
SELECT neighbor_id, count(*) AS n_pairs, count(DISTINCT user_id) AS n_users,
       avg(abs(prediction - instead)) AS mean_shift,
       sum(pow(rating - instead, 2) - pow(rating - prediction, 2)) AS error_saved
FROM compared GROUP BY neighbor_id"""

_SUPPORT_BAND = (
    "list_max([s FOR s IN [0, 1, 2, 3, 5, 10, 20] IF s <= n_neighbors]) AS support_from"
)

PREDICTION_INTERVALS = f"""
WITH {_SCORED}, {distinct_pairs_cte("probe_pairs")}, {centering(suffix="_asked")},
{predicted("weights", "weight >= 0.1", "requested", "_asked")},
margins AS (
  SELECT {_SUPPORT_BAND}, count(*) AS n,
         list_sort(list(abs(rating - prediction)))[ceil(9 * (count(*) + 1) / 10)::BIGINT] AS margin
  FROM predicted GROUP BY support_from)
SELECT user_id, movie_id, prediction, support_from, coalesce(n, 0) AS n_calibration, margin,
       greatest(0, prediction - margin) AS low, least(5, prediction + margin) AS high
FROM (SELECT *, {_SUPPORT_BAND} FROM predicted_asked) LEFT JOIN margins USING (support_from)"""

HISTORY_REPLAY_JOB = f"""
WITH {WEIGHTS},
versions AS (
  SELECT user_id, movie_id, rated_at AS since, max(rating) AS rating,
         lead(rated_at, 1, 'infinity') OVER (PARTITION BY user_id, movie_id ORDER BY rated_at)
           AS replaced_at
  FROM ratings WHERE COLUMNS(*) IS NOT NULL GROUP BY user_id, movie_id, rated_at),
firsts AS (
  SELECT user_id, movie_id, min(since) AS rated_at, arg_min(rating, since) AS rating
  FROM versions GROUP BY ALL),
own AS (
  SELECT f.*, count(v.rating) AS n_prior, avg(v.rating) AS user_mean
  FROM firsts f LEFT JOIN versions v
    ON v.user_id = f.user_id AND since < rated_at AND rated_at <= replaced_at
  GROUP BY ALL),
terms AS (
  SELECT f.user_id, f.movie_id, neighbor_id, weight,
         max(v.rating) FILTER (v.movie_id = f.movie_id) - avg(v.rating) AS deviation
  FROM firsts f JOIN weights USING (user_id) JOIN versions v
    ON v.user_id = neighbor_id AND since < rated_at AND rated_at <= replaced_at
  WHERE weight >= 0.1 GROUP BY ALL HAVING deviation IS NOT NULL)
SELECT own.*, coalesce(n, 0) AS n_neighbors,
       if(n > 0 AND n_prior > 0, least(5, greatest(0, user_mean + moved)), user_mean) AS prediction
FROM own LEFT JOIN (
  SELECT user_id, movie_id, count(*) AS n, sum(weight * deviation) / sum(weight) AS moved
  FROM terms GROUP BY ALL) USING (user_id, movie_id)"""

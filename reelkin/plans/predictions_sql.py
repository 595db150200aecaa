"""Reference SQL for the queries that predict ratings and recommend movies."""

from reelkin.plans.common_sql import (
    BUCKETS,
    HOLDOUT,
    RECOMMENDATION_LISTS,
    NEAREST_NEIGHBORS,
    NO_HOLDOUT,
    WEIGHTS,
    distinct_pairs_cte,
    prediction_cte,
    predicted,
    similarities,
)
from reelkin.plans.loading_sql import LOADED_PROBES, LOADED_WEIGHTS
from reelkin.plans.similarities_sql import MOVIE_SIMILARITIES, build_text_holdout_ctes


def _build_predictions_sql(keep_undated: bool, rule: str) -> str:
    return f"""
WITH {build_text_holdout_ctes(keep_undated)}, {LOADED_WEIGHTS}, {predicted("loaded_weights", rule)}
SELECT user_id, movie_id, rating, prediction FROM predicted"""


def _build_report_sql(predictions_sql: str) -> str:
    return f"""
WITH scored AS (
  SELECT pow(rating - prediction, 2) AS miss, floor(round(prediction, 9)) AS whole,
         if(whole BETWEEN 0 AND 5, least(whole, 4), 0)::INT AS bucket
  FROM ({predictions_sql})),
{BUCKETS}
SELECT bucket, label, count(miss) AS n, (SELECT count(*) FROM scored) AS n_scored,
       (SELECT avg(miss) FROM scored) AS mse, (SELECT sqrt(avg(miss)) FROM scored) AS rmse
FROM buckets LEFT JOIN scored USING (bucket) GROUP BY bucket, label"""


USER_CF_POSITIVE_JOB = _build_predictions_sql(keep_undated=False, rule="weight >= 0.1")
USER_CF_SIGNED_JOB = _build_predictions_sql(keep_undated=True, rule="weight <> 0")
USER_CF_STRONG_JOB = _build_predictions_sql(keep_undated=False, rule="weight > 0.5")
USER_CF_REPORT_JOB = _build_report_sql(USER_CF_POSITIVE_JOB)
USER_CF_SIGNED_REPORT_JOB = _build_report_sql(USER_CF_SIGNED_JOB)

USER_CF_FRESH_WEIGHTS_JOB = f"""
WITH {build_text_holdout_ctes(keep_undated=False)}, {similarities()},
{predicted("similarities", "weight >= 0.1")}
SELECT user_id, movie_id, rating, prediction FROM predicted"""

_PROBE_TRACE_CTES = f"""
{build_text_holdout_ctes(keep_undated=True)}, {LOADED_WEIGHTS}, {LOADED_PROBES},
{predicted("loaded_weights", "weight <> 0", "loaded_probes")}"""

PROBE_TRACE_JOB = f"WITH {_PROBE_TRACE_CTES} SELECT * EXCLUDE (n_lines) FROM predicted"
PROBE_TRACE_NEIGHBORS = (
    f"WITH {_PROBE_TRACE_CTES} SELECT * FROM terms SEMI JOIN means USING (user_id)"
)

USER_CF_TWO_STAGE_JOB = f"""
WITH {HOLDOUT}, {similarities()}, {predicted("similarities", "weight >= 0.1")}
SELECT user_id, movie_id, rating, prediction FROM predicted"""

KNN_PREDICT = f"""
WITH {HOLDOUT}, {similarities()}, {NEAREST_NEIGHBORS}, {predicted("nearest_users", "rank <= 10")}
SELECT user_id, movie_id, rating, prediction, n_neighbors FROM predicted"""

MOVIE_CF_PREDICT = f"""
WITH {HOLDOUT}, {MOVIE_SIMILARITIES},
terms AS (
  SELECT v.user_id, v.movie_id, s.similarity AS weight, c.deviation
  FROM validation v
  JOIN centered c ON c.user_id = v.user_id
  JOIN movie_similarities s ON s.movie_id = v.movie_id AND s.similar_movie_id = c.movie_id
  WHERE round(s.similarity, 12) >= 0.1),
{prediction_cte()}
SELECT user_id, movie_id, rating, prediction, n_neighbors FROM predicted"""

COLD_START_PREDICT = f"""
WITH {NO_HOLDOUT}, {WEIGHTS}, {distinct_pairs_cte("probe_pairs")},
{predicted("weights", "weight >= 0.1", "requested")},
movies AS (SELECT movie_id, avg(rating) AS movie_mean FROM kept GROUP BY movie_id)
SELECT user_id, movie_id,
       coalesce(p.prediction, movie_mean, (SELECT avg(rating) FROM kept)) AS prediction,
       CASE WHEN n_neighbors > 0 THEN 'neighbors' WHEN n_neighbors = 0 THEN 'user_mean'
            WHEN movie_mean IS NOT NULL THEN 'movie_mean' ELSE 'global_mean' END AS source
FROM requested LEFT JOIN predicted p USING (user_id, movie_id) LEFT JOIN movies USING (movie_id)"""

NEIGHBOR_CONTRIBUTIONS = f"""
WITH {HOLDOUT}, {WEIGHTS}, {distinct_pairs_cte("probe_pairs")},
{predicted("weights", "weight <> 0", "requested")}
SELECT *,
       weight * deviation / sum(abs(weight)) OVER (PARTITION BY user_id, movie_id) AS contribution
FROM terms SEMI JOIN means USING (user_id)"""

USER_CF_TOP_N = (
    f"WITH {NO_HOLDOUT}, {WEIGHTS}, {RECOMMENDATION_LISTS} SELECT * FROM lists"
)

RECOMMENDATION_EXPOSURE = f"""
WITH {NO_HOLDOUT}, {WEIGHTS}, {RECOMMENDATION_LISTS},
movies AS (SELECT movie_id, count(*) AS n_raters FROM kept GROUP BY movie_id)
SELECT movie_id, n_raters, count(rank) AS n_recommended, count(*) FILTER (rank = 1) AS n_first,
       avg(rank) AS mean_rank
FROM movies LEFT JOIN lists USING (movie_id) GROUP BY ALL"""

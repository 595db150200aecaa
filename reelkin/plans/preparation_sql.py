"""Reference SQL for the queries that clean, split, profile and maintain the ratings."""

from reelkin.plans.common_sql import HOLDOUT, RATINGS_AND_FEED, current, split
from reelkin.plans.loading_sql import LOADED_RATINGS

RATING_CLEANING_REPORT = """
WITH outcomes AS (
  SELECT user_id, 1 AS one, CASE
    WHEN user_id IS NULL OR movie_id IS NULL THEN 'null_id'
    WHEN rating IS NULL THEN 'null_rating'
    WHEN rated_at IS NULL THEN 'null_time'
    WHEN row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_at) > 1 THEN 'repeat'
    WHEN rank() OVER (
      PARTITION BY user_id, movie_id, rating IS NULL, rated_at IS NULL
      ORDER BY rated_at DESC, rating DESC) > 1 THEN 'superseded'
    ELSE 'kept' END AS outcome
  FROM ratings)
SELECT outcome, count(one) AS n_rows, count(DISTINCT user_id) AS n_users
FROM unnest(['null_id', 'null_rating', 'null_time', 'repeat', 'superseded', 'kept']) t(outcome)
LEFT JOIN outcomes USING (outcome) GROUP BY outcome"""

HOLDOUT_SPLIT = f"""
WITH {HOLDOUT}
SELECT user_id, movie_id, rating, 'train' AS split FROM train
UNION ALL SELECT user_id, movie_id, rating, 'validation' FROM validation"""

TRAINING_MATRIX_SUMMARY = f"""
WITH {HOLDOUT}, movies AS (SELECT count(*) AS n FROM train GROUP BY movie_id)
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(*) AS n_ratings, count(*) / nullif(n_users * n_movies, 0) AS density,
       avg(rating) AS mean_rating,
       (SELECT coalesce(max(m.n_ratings), 0) FROM means m) AS max_user_ratings,
       (SELECT coalesce(max(n), 0) FROM movies) AS max_movie_ratings,
       (SELECT coalesce(sum(n * (n - 1) // 2), 0)::BIGINT FROM movies) AS n_co_ratings
FROM train"""

CENTERED_RATINGS = f"""
WITH {HOLDOUT} SELECT user_id, movie_id, rating, user_mean, deviation FROM centered"""

USER_PROFILES = f"""
WITH {HOLDOUT}
SELECT user_id, count(*) AS n_movies, user_mean, list(movie_id ORDER BY movie_id) AS movie_ids,
       list(deviation ORDER BY movie_id) AS deviations
FROM centered GROUP BY user_id, user_mean"""

USER_MEAN_EXPORT = f"WITH {current(keep_undated=True)}, {split()} SELECT * FROM means"

RATING_STORE_UPSERT = f"""
WITH {current()}, {current(RATINGS_AND_FEED, "merged")}
SELECT m.*, CASE
  WHEN k.rating IS NULL THEN 'inserted'
  WHEN k.rating <> m.rating OR k.rated_at <> m.rated_at THEN 'updated'
  ELSE 'unchanged' END AS status
FROM merged m LEFT JOIN kept k USING (user_id, movie_id)"""

HOLDOUT_BUILD_JOB = f"""
WITH {LOADED_RATINGS}, {current("loaded_ratings")},
divided AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC)
            <= count(*) OVER (PARTITION BY user_id) // 5 AS held_out
  FROM kept)
SELECT user_id, movie_id, rating, rated_at,
       count(*) FILTER (NOT held_out) OVER (PARTITION BY user_id) AS n_user_train,
       count(*) FILTER (NOT held_out) OVER (PARTITION BY movie_id) AS n_movie_train
FROM divided QUALIFY held_out"""

RATING_CORE_JOB = f"""
WITH RECURSIVE {current()},
waves AS (
  SELECT *, false AS settled FROM kept
  UNION ALL
  SELECT * EXCLUDE (settled, stays), bool_and(stays) OVER () FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id) >= 4
              AND count(*) OVER (PARTITION BY movie_id) >= 4 AS stays
    FROM waves WHERE NOT settled)
  QUALIFY stays)
SELECT * EXCLUDE (settled), dense_rank() OVER (ORDER BY user_id) AS user_index,
       dense_rank() OVER (ORDER BY movie_id) AS movie_index
FROM waves WHERE settled"""

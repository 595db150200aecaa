"""Shared common table expressions (CTEs) used to build the reference SQL for each query.

The SQL uses the DuckDB dialect and favours clear correctness over performance: it uses windows over
whole partitions and plain self-joins. The library never runs it; tests use it to verify results.
"""


def current(
    source: str = "ratings", cte_name: str = "kept", keep_undated: bool = False
) -> str:
    """Build a CTE that deduplicates ratings to the latest complete row per user and movie."""
    return f"""
{cte_name} AS (
  SELECT user_id, movie_id, rating, rated_at FROM {source}
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    AND ({keep_undated} OR rated_at IS NOT NULL)
  QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)"""


def centering(source: str = "train", suffix: str = "") -> str:
    """Build CTEs for per-user ``means`` and ``centered`` ratings with raw and scaled deviations."""
    return f"""
means{suffix} AS (
  SELECT user_id, count(*) AS n_ratings, sum(rating) AS rating_sum,
         sum(rating) / count(*) AS user_mean
  FROM {source} GROUP BY user_id),
centered{suffix} AS (
  SELECT user_id, movie_id, rating, user_mean, rating - user_mean AS deviation,
         n_ratings * rating - rating_sum AS scaled
  FROM {source} JOIN means{suffix} USING (user_id))"""


def split(pairs_table: str = "holdout_pairs") -> str:
    """Build CTEs that split ``kept`` into ``train`` and ``validation`` and center ``train``."""
    return f"""
train AS (SELECT * FROM kept ANTI JOIN {pairs_table} USING (user_id, movie_id)),
validation AS (SELECT * FROM kept SEMI JOIN {pairs_table} USING (user_id, movie_id)),
{centering()}"""


def similarities(min_shared: int = 4, suffix: str = "") -> str:
    """Build the user-user ``similarities`` CTE, with each pair in both directions."""
    return f"""
similarities{suffix} AS (
  SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS n_shared,
         sum(a.scaled * b.scaled) / sqrt(sum(a.scaled * a.scaled) * sum(b.scaled * b.scaled))
           AS weight
  FROM centered{suffix} a JOIN centered{suffix} b USING (movie_id)
  WHERE a.user_id <> b.user_id
  GROUP BY ALL
  HAVING count(*) >= {min_shared} AND sum(abs(a.scaled)) > 0 AND sum(abs(b.scaled)) > 0)"""


def predicted(
    weights_table: str, rule: str, pairs_table: str = "validation", suffix: str = ""
) -> str:
    """Build the ``terms`` and ``predicted`` CTEs using the neighbours that match ``rule``."""
    return f"""
terms{suffix} AS (
  SELECT p.user_id, p.movie_id, w.neighbor_id, w.weight, c.deviation
  FROM {pairs_table} p
  JOIN {weights_table} w ON w.user_id = p.user_id
  JOIN centered{suffix} c ON c.user_id = w.neighbor_id AND c.movie_id = p.movie_id
  WHERE {rule}),
{prediction_cte(pairs_table, suffix)}"""


def prediction_cte(pairs_table: str = "validation", suffix: str = "") -> str:
    """Build the ``predicted`` CTE, which aggregates ``terms`` to score pairs with a known user."""
    return f"""
predicted{suffix} AS (
  SELECT p.*, user_mean, coalesce(n, 0) AS n_neighbors, coalesce(moved, 0) AS numerator,
         coalesce(total, 0) AS weight_sum,
         if(n > 0, least(5, greatest(0, user_mean + moved / total)), user_mean) AS prediction
  FROM {pairs_table} p
  JOIN means{suffix} USING (user_id)
  LEFT JOIN (
    SELECT user_id, movie_id, count(*) AS n, sum(weight * deviation) AS moved,
           sum(abs(weight)) AS total
    FROM terms{suffix} GROUP BY ALL) USING (user_id, movie_id))"""


def distinct_pairs_cte(source: str) -> str:
    """Build the ``requested`` CTE of distinct, non-null (user, movie) pairs in ``source``."""
    return f"""
requested AS (
  SELECT DISTINCT user_id, movie_id FROM {source}
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"""


HOLDOUT = f"{current()}, {split()}"
NO_HOLDOUT = f"{current()}, {centering('kept')}"

WEIGHTS = """
weights AS (
  SELECT user_id, neighbor_id, max(weight) AS weight FROM neighbor_weights
  WHERE isfinite(weight) AND user_id <> neighbor_id GROUP BY ALL)"""

NEAREST_NEIGHBORS = """
nearest_users AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id ORDER BY round(weight, 9) DESC, neighbor_id)::INT AS rank
  FROM similarities WHERE round(weight, 9) > 0)"""

RECOMMENDATION_LISTS = """
candidates AS (
  SELECT w.user_id, c.movie_id, count(*) AS n_neighbors,
         least(5, greatest(0, any_value(m.user_mean) + sum(weight * deviation) / sum(weight)))
           AS prediction
  FROM weights w
  JOIN means m ON m.user_id = w.user_id
  JOIN centered c ON c.user_id = w.neighbor_id
  WHERE weight >= 0.1 GROUP BY ALL),
lists AS (
  SELECT user_id,
         row_number() OVER (
           PARTITION BY user_id ORDER BY round(prediction, 9) DESC, n_neighbors DESC, movie_id
         )::INT AS rank,
         movie_id, prediction, n_neighbors
  FROM candidates ANTI JOIN centered USING (user_id, movie_id)
  QUALIFY rank <= 10)"""

BUCKETS = """
buckets(bucket, label) AS (
  VALUES (0, '>=0 and <1'), (1, '>=1 and <2'), (2, '>=2 and <3'), (3, '>=3 and <4'), (4, '>=4'))"""

RATINGS_AND_FEED = """(
  SELECT user_id, movie_id, rating, rated_at FROM ratings
  UNION ALL SELECT user_id, movie_id, rating, rated_at FROM rating_feed)"""

RMSE = "sqrt(avg(pow(rating - prediction, 2)))"
ACCURACY = (
    "count(prediction) AS n_scored, count(*) FILTER (n_neighbors > 0) AS n_supported, "
    f"{RMSE} AS rmse"
)


# Final CTE and SELECT that evaluate the ranked ``lists`` against relevant holdout ratings (>= 4).
RANKING_METRICS = """
hits AS (
  SELECT user_id, count(*) AS n_relevant, count(rank) AS n_hits,
         coalesce(sum(1 / log2(rank + 1)), 0) AS gain
  FROM validation SEMI JOIN means USING (user_id) LEFT JOIN lists USING (user_id, movie_id)
  WHERE rating >= 4 GROUP BY user_id)
SELECT user_id, n_relevant, n_hits, n_hits / 10 AS precision_at_10,
       n_hits / n_relevant AS recall_at_10,
       gain / list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(10, n_relevant))])
         AS ndcg_at_10
FROM hits"""

"""SQL statements for the similarity queries."""

from reelkin.plans.common_sql import (
    HOLDOUT,
    NEAREST_NEIGHBORS,
    NO_HOLDOUT,
    RATINGS_AND_FEED,
    centering,
    distinct_pairs_cte,
    current,
    similarities,
    split,
)
from reelkin.plans.loading_sql import LOADED_HOLDOUT, LOADED_RATINGS


def build_text_holdout_ctes(keep_undated: bool) -> str:
    """Build the CTEs that load text input, apply the holdout split and mean-center the ratings."""
    latest_ratings_cte = current("loaded_ratings", keep_undated=keep_undated)
    return f"{LOADED_RATINGS}, {LOADED_HOLDOUT}, {latest_ratings_cte}, {split('loaded_holdout')}"


def _build_precompute_sql(keep_undated: bool, min_shared: int) -> str:
    return f"""
WITH {build_text_holdout_ctes(keep_undated)}, {similarities(min_shared)}
SELECT user_id, neighbor_id, n_shared, weight AS similarity FROM similarities"""


MOVIE_SIMILARITIES = """
movie_similarities AS (
  SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_shared,
         sum(a.deviation * b.deviation) / sqrt(sum(pow(a.deviation, 2)) * sum(pow(b.deviation, 2)))
           AS similarity
  FROM centered a JOIN centered b USING (user_id)
  WHERE a.movie_id <> b.movie_id
  GROUP BY ALL
  HAVING count(*) >= 4 AND sum(abs(a.deviation)) > 0 AND sum(abs(b.deviation)) > 0)"""

SIMILARITY_PRECOMPUTE_JOB = _build_precompute_sql(keep_undated=False, min_shared=4)
SIMILARITY_PRECOMPUTE_SIGNED_JOB = _build_precompute_sql(
    keep_undated=True, min_shared=3
)

SIMILARITY_INCREMENTAL_REFRESH = f"""
WITH {NO_HOLDOUT}, {similarities()},
{current(RATINGS_AND_FEED, "merged")}, {centering("merged", "_new")}, {similarities(4, "_new")}
SELECT user_id, neighbor_id,
       CASE WHEN o.weight IS NULL THEN 'insert' WHEN n.weight IS NULL THEN 'delete' ELSE 'update'
       END AS change,
       o.weight AS old_similarity, n.weight AS new_similarity
FROM similarities o FULL JOIN similarities_new n USING (user_id, neighbor_id)
WHERE user_id < neighbor_id AND coalesce(abs(o.weight - n.weight) > 1e-9, true)"""

TOP_K_NEIGHBORS = f"""
WITH {HOLDOUT}, {similarities()}, {NEAREST_NEIGHBORS}
SELECT user_id, rank, neighbor_id, n_shared, weight AS similarity
FROM nearest_users WHERE rank <= 10"""

MOVIE_NEIGHBORS = f"""
WITH {HOLDOUT}, {MOVIE_SIMILARITIES}
SELECT movie_id,
       row_number() OVER (
         PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id)::INT AS rank,
       similar_movie_id, n_shared, similarity
FROM movie_similarities WHERE round(similarity, 9) > 0 QUALIFY rank <= 10"""

DENSE_SIMILARITY_ROWS = f"""
WITH {HOLDOUT}, {similarities()}, {distinct_pairs_cte("audit_pairs")},
cells AS (
  SELECT user_id, unnest((SELECT list(user_id) FROM means)) AS neighbor_id
  FROM means SEMI JOIN requested USING (user_id)),
shared AS (
  SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS n
  FROM train a JOIN train b USING (movie_id)
  WHERE a.user_id IN (SELECT user_id FROM requested) GROUP BY ALL)
SELECT user_id, neighbor_id, coalesce(n, 0) AS n_shared, coalesce(weight, 0) AS similarity
FROM cells
LEFT JOIN shared USING (user_id, neighbor_id)
LEFT JOIN similarities USING (user_id, neighbor_id)
WHERE user_id <> neighbor_id"""

SIMILARITY_DISTRIBUTION = f"""
WITH {HOLDOUT}, {similarities()},
banded AS (
  SELECT round(weight, 9) AS s, CASE
    WHEN s < 0 THEN 'negative' WHEN s = 0 THEN 'zero' WHEN s < 0.1 THEN 'weak'
    WHEN s <= 0.5 THEN 'moderate' ELSE 'strong' END AS band
  FROM similarities),
counted AS (
  SELECT band, (SELECT count(*) * (count(*) - 1) FROM means) AS n_cells, count(s) AS n
  FROM unnest(['none', 'negative', 'zero', 'weak', 'moderate', 'strong']) t(band)
  LEFT JOIN banded USING (band) GROUP BY band)
SELECT band, n_pairs, n_pairs / nullif(n_cells, 0) AS share
FROM (SELECT *, if(band = 'none', n_cells - sum(n) OVER (), n)::BIGINT AS n_pairs FROM counted)"""

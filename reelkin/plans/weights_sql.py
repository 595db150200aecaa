"""SQL statements for the queries on the stored weights."""

from reelkin.plans.common_sql import (
    HOLDOUT,
    WEIGHTS,
    distinct_pairs_cte,
    current,
    similarities,
    split,
)

_CO_RATED = """
co_rated AS (
  SELECT w.user_id, w.neighbor_id, w.weight, a.movie_id,
         a.deviation AS user_deviation, b.deviation AS neighbor_deviation
  FROM weights w
  JOIN centered a ON a.user_id = w.user_id
  JOIN centered b ON b.user_id = w.neighbor_id AND b.movie_id = a.movie_id)"""

WEIGHT_TABLE_AUDIT = """
WITH classified AS (
  SELECT *, CASE
    WHEN user_id IS NULL OR neighbor_id IS NULL OR weight IS NULL THEN 'null'
    WHEN NOT isfinite(weight) THEN 'not_finite'
    WHEN user_id = neighbor_id THEN 'self'
    ELSE 'usable' END AS kind
  FROM neighbor_weights),
pairs AS (
  SELECT user_id, neighbor_id, max(weight) AS weight, count(DISTINCT weight) AS n_values
  FROM classified WHERE kind = 'usable' GROUP BY ALL),
raters AS (SELECT user_id FROM ratings WHERE user_id IS NOT NULL)
SELECT (SELECT count(*) FROM classified) AS n_rows,
       (SELECT count(*) FROM classified WHERE kind = 'null') AS n_null,
       (SELECT count(*) FROM classified WHERE kind = 'not_finite') AS n_not_finite,
       (SELECT count(*) FROM classified WHERE kind = 'self') AS n_self,
       (SELECT count(*) FROM classified WHERE kind = 'usable') AS n_usable,
       count(*) AS n_pairs,
       count(*) FILTER (p.n_values > 1) AS n_conflicting,
       count(*) FILTER (abs(p.weight) > 1) AS n_out_of_range,
       count(*) FILTER (r.weight IS NULL) AS n_one_way,
       count(*) FILTER (abs(p.weight - r.weight) > 1e-9) AS n_asymmetric,
       count(*) FILTER (p.user_id NOT IN (FROM raters) OR p.neighbor_id NOT IN (FROM raters))
         AS n_unknown_user
FROM pairs p LEFT JOIN pairs r ON r.user_id = p.neighbor_id AND r.neighbor_id = p.user_id"""

STORED_WEIGHT_DRIFT = f"""
WITH {HOLDOUT}, {WEIGHTS}, {similarities()}, {_CO_RATED},
shared AS (SELECT user_id, neighbor_id, count(*) AS n FROM co_rated GROUP BY ALL)
SELECT user_id, neighbor_id, w.weight, coalesce(n, 0) AS n_shared,
       coalesce(s.weight, 0) AS similarity,
       (w.weight >= 0.1) <> (similarity >= 0.1) AS crosses_floor
FROM weights w
LEFT JOIN shared USING (user_id, neighbor_id)
LEFT JOIN similarities s USING (user_id, neighbor_id)"""

CO_RATED_MOVIES = f"""
WITH {HOLDOUT}, {WEIGHTS}, {_CO_RATED} SELECT * EXCLUDE (weight) FROM co_rated WHERE weight > 0.5"""

NEIGHBOR_RULE_COUNTS = f"""
WITH {HOLDOUT}, {WEIGHTS},
usable AS (SELECT * FROM weights WHERE neighbor_id IN (SELECT user_id FROM means))
SELECT user_id, n_ratings, count(*) FILTER (weight <> 0) AS n_signed,
       count(*) FILTER (weight >= 0.1) AS n_positive, count(*) FILTER (weight > 0.5) AS n_strong
FROM means LEFT JOIN usable USING (user_id) GROUP BY ALL"""

PROBE_NEIGHBOR_EXPORT = f"""
WITH {current(keep_undated=True)}, {split()}, {WEIGHTS}, {distinct_pairs_cte("probe_pairs")}
SELECT * FROM weights SEMI JOIN requested USING (user_id) SEMI JOIN means USING (user_id)
WHERE weight > 0.5"""

NEIGHBOR_GROUPS = f"""
WITH RECURSIVE {WEIGHTS},
links AS (
  SELECT w.user_id, w.neighbor_id
  FROM weights w JOIN weights r ON r.user_id = w.neighbor_id AND r.neighbor_id = w.user_id
  WHERE w.weight > 0.5 AND r.weight > 0.5),
reached(user_id, origin) AS (
  SELECT user_id, user_id FROM links GROUP BY user_id HAVING user_id < min(neighbor_id)
  UNION
  SELECT neighbor_id, origin FROM reached JOIN links USING (user_id) WHERE origin < neighbor_id),
members AS (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id),
degrees AS (SELECT user_id, count(*) AS n_links FROM links GROUP BY user_id)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, n_links
FROM members JOIN degrees USING (user_id)"""

INDIRECT_NEIGHBORS = f"""
WITH RECURSIVE {WEIGHTS}, {distinct_pairs_cte("probe_pairs")},
walks(user_id, neighbor_id, hops, weight) AS (
  SELECT DISTINCT user_id, user_id, 0, 1::DOUBLE FROM requested
  UNION ALL
  SELECT p.user_id, w.neighbor_id, p.hops + 1, p.weight * least(w.weight, 1)
  FROM walks p JOIN weights w ON w.user_id = p.neighbor_id
  WHERE w.weight > 0.5 AND p.hops < 3)
SELECT user_id, neighbor_id, min(hops) AS hops, max(weight) AS weight
FROM walks WHERE user_id <> neighbor_id GROUP BY ALL"""

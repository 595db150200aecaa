"""Reference SQL for the audience queries."""

from reelkin.plans.common_sql import RANKING_METRICS, distinct_pairs_cte, current, split


def _rules_ctes(source: str) -> str:
    return f"""
likes AS MATERIALIZED (SELECT user_id, movie_id FROM {source} WHERE rating >= 4),
fans AS MATERIALIZED (
  SELECT movie_id, list(user_id) AS users FROM likes GROUP BY movie_id HAVING count(*) >= 10),
liked_sets(movie_ids, users) AS (
  SELECT [movie_id], users FROM fans
  UNION ALL
  SELECT list_append(movie_ids, movie_id), list(user_id)
  FROM (SELECT movie_ids, unnest(users) AS user_id FROM liked_sets) JOIN likes USING (user_id)
  WHERE movie_id > movie_ids[-1] GROUP BY movie_ids, movie_id HAVING count(*) >= 10),
counted AS (
  SELECT movie_ids AS liked_movie_ids, movie_id, n_liked, count(*) AS n_both
  FROM (SELECT movie_ids, len(users) AS n_liked, unnest(users) AS user_id FROM liked_sets)
  JOIN likes USING (user_id) WHERE NOT list_contains(movie_ids, movie_id) GROUP BY ALL),
rules AS (
  SELECT counted.*, n_both / n_liked AS confidence,
         confidence / (len(users) / (SELECT count(DISTINCT user_id) FROM likes)) AS lift
  FROM counted JOIN fans USING (movie_id) WHERE n_both >= 10 AND 2 * n_both >= n_liked)"""


ALSO_LIKED_RULES = (
    f"WITH RECURSIVE {current()}, {_rules_ctes('kept')} SELECT * FROM rules"
)

ALSO_LIKED_SUGGESTIONS = f"""
WITH RECURSIVE {current()}, {_rules_ctes("kept")}, {distinct_pairs_cte("probe_pairs")},
visitors AS (
  SELECT user_id, list(movie_id) AS liked FROM likes SEMI JOIN requested USING (user_id)
  GROUP BY user_id),
offers AS (
  SELECT * FROM visitors JOIN rules ON list_has_all(liked, liked_movie_ids)
  QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY confidence DESC, n_both DESC, liked_movie_ids) = 1)
SELECT user_id,
       row_number() OVER (
         PARTITION BY user_id ORDER BY confidence DESC, n_both DESC, movie_id)::INT AS rank,
       movie_id, liked_movie_ids, n_both, confidence
FROM offers ANTI JOIN kept USING (user_id, movie_id) QUALIFY rank <= 10"""

_TRAIN_RULE_MATCHES = f"""{current()}, {split()}, {_rules_ctes("train")},
applied AS (
  SELECT * FROM (SELECT user_id, list(movie_id) AS liked FROM likes GROUP BY user_id)
  JOIN rules ON list_has_all(liked, liked_movie_ids))"""

RULE_VALIDATION = f"""
WITH RECURSIVE {_TRAIN_RULE_MATCHES}
SELECT liked_movie_ids, movie_id, n_liked, n_both, confidence, lift,
       count(rating) AS n_tested, count(*) FILTER (rating >= 4) AS n_confirmed,
       avg((rating >= 4)::INT) AS holdout_confidence
FROM applied LEFT JOIN validation USING (user_id, movie_id) GROUP BY ALL"""

RULE_HOLDOUT_QUALITY = f"""
WITH RECURSIVE {_TRAIN_RULE_MATCHES},
offers AS (
  SELECT * FROM applied ANTI JOIN train USING (user_id, movie_id)
  QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY confidence DESC, n_both DESC) = 1),
lists AS (
  SELECT user_id, movie_id, row_number() OVER (
    PARTITION BY user_id ORDER BY confidence DESC, n_both DESC, movie_id) AS rank
  FROM offers),
{RANKING_METRICS}"""

MOVIE_CHART_JOB = f"""
WITH {current()}, {distinct_pairs_cte("probe_pairs")},
scores AS (
  SELECT movie_id, count(*) AS n_ratings,
         (sum(rating) + 5 * (SELECT avg(rating) FROM kept)) / (count(*) + 5) AS score
  FROM kept GROUP BY movie_id),
chart AS (
  SELECT movie_id,
         row_number() OVER (ORDER BY round(score, 9) DESC, n_ratings DESC, movie_id)
           AS chart_position,
         n_ratings, score
  FROM scores),
offers AS (SELECT * FROM (SELECT DISTINCT user_id FROM requested), chart)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY chart_position)::INT AS rank,
       movie_id, chart_position, n_ratings, score
FROM offers ANTI JOIN kept USING (user_id, movie_id) QUALIFY rank <= 10"""

NEXT_MOVIE_JOB = """
WITH visits AS (
  SELECT movie_id, lead(movie_id) OVER history AS next_movie_id,
         epoch_us(lead(rated_at) OVER history) - epoch_us(rated_at) AS pause
  FROM (SELECT DISTINCT user_id, movie_id, rated_at FROM ratings WHERE COLUMNS(*) IS NOT NULL)
  WINDOW history AS (PARTITION BY user_id ORDER BY rated_at, movie_id)),
steps AS (
  SELECT movie_id, next_movie_id, count(*) AS n_steps FROM visits
  WHERE pause <= 1800000000 AND movie_id <> next_movie_id GROUP BY ALL)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY n_steps DESC, next_movie_id)::INT AS rank,
       next_movie_id, n_steps, n_steps / sum(n_steps) OVER (PARTITION BY movie_id) AS share
FROM steps QUALIFY rank <= 10"""

"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

CONTAMINATION_REPORT = r"""
WITH texts AS (
  SELECT kind, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark)),
windows AS (
  SELECT id AS item_id, least(len(words), 13) AS n,
         unnest([array_to_string(words[i:i + 12], ' ')
                 FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
  FROM texts WHERE kind = 'item' AND len(words) > 0),
phrases AS (
  SELECT id, unnest(range(1, len(words) - n + 2)) AS start,
         unnest([array_to_string(words[i:i + n - 1], ' ')
                 FOR i IN range(1, len(words) - n + 2)]) AS phrase
  FROM texts, (SELECT DISTINCT n FROM windows) WHERE kind = 'document'),
hits AS (
  SELECT id, count(DISTINCT place) AS hit, count(DISTINCT item) AS found,
         string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM (SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS place
        FROM phrases JOIN windows USING (phrase))
  GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(found, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE kind = 'document'"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
  SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10"""

REPEATED_PASSAGES_REPORT = r"""
WITH words AS (
  SELECT doc_id, unnest(split) AS word, generate_subscripts(split, 1) AS place
  FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS split FROM documents)),
runs AS (
  SELECT *, count(*) OVER ahead AS n, string_agg(word, ' ') OVER ahead AS run FROM words
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
  SELECT *, n = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeated
  FROM runs),
marked AS (
  SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
  FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def _assignment_cte(number: int) -> str:
    return f"""
assigned_{number} AS MATERIALIZED (
  SELECT vec_id, cluster, sum((x - centre) * (x - centre))::BIGINT AS distance
  FROM components JOIN centroids_{number} USING (axis) GROUP BY vec_id, cluster
  QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""


def _iteration_cte(number: int) -> str:
    return f"""{_assignment_cte(number)},
centroids_{number + 1} AS MATERIALIZED (
  SELECT cluster, axis, coalesce((total - (total % n + n) % n) // n, centre) AS centre
  FROM centroids_{number} LEFT JOIN (
    SELECT cluster, axis, sum(x) AS total, count(*) AS n
    FROM assigned_{number} JOIN components USING (vec_id) GROUP BY ALL) USING (cluster, axis))"""


EMBEDDING_CLUSTERS = f"""
WITH components AS MATERIALIZED (
  SELECT vec_id, generate_subscripts(embedding, 1) AS axis,
         floor(1024 * unnest(embedding)::DOUBLE)::BIGINT AS x
  FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
centroids_0 AS MATERIALIZED (
  SELECT dense_rank() OVER (ORDER BY sha256('3:' || vec_id))::INT - 1 AS cluster, axis, x AS centre
  FROM components QUALIFY cluster < 8),
{",".join(map(_iteration_cte, range(10)))}, {_assignment_cte(10)}
SELECT vec_id, cluster, distance,
       sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM assigned_10 JOIN (
  SELECT cluster, sha256(string_agg(centre, ',' ORDER BY axis)) AS centroid_sha256
  FROM centroids_10 GROUP BY cluster) USING (cluster)"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE orders(filter_order) AS (
  SELECT '' UNION ALL
  SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
  WHERE NOT contains(filter_order, letter)),
steps AS (
  SELECT filter_order, step::INT AS step, filter_order[step] AS letter,
         string_split(filter_order, '')[:step - 1] AS earlier
  FROM orders, range(1, 6) numbers(step) WHERE length(filter_order) = 5),
texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
         regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents),
judged AS (
  SELECT doc_id, part, [letter FOR letter IN [
    if(len(words) < 200, 'A', NULL),
    if(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
    if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', NULL),
    if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
    if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)] IF letter IS NOT NULL] AS failed
  FROM texts),
outcomes AS (
  SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, earlier) AS gone
  FROM judged LEFT JOIN labels USING (doc_id), steps)
SELECT part, filter_order, step, count(*) FILTER (NOT fails AND NOT gone) AS kept,
       count(*) FILTER (fails AND NOT gone) AS removed,
       count(*) FILTER (fails AND gone) AS redundant,
       count(*) FILTER (failed = [letter]) AS unique_fails,
       count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
       count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM outcomes GROUP BY part, filter_order, step, letter"""

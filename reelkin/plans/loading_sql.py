"""Reference SQL for the queries that load and audit text files."""

_ID_PATTERN = "-?[0-9]{1,18}"
_DECIMAL_PATTERN = "-?[0-9]{1,9}(?:[.][0-9]+)?"
_SECONDS_PATTERN = "[0-9]{1,10}"
_WEIGHT_LINE_PATTERN = rf"\(\(({_ID_PATTERN}),({_ID_PATTERN})\),({_DECIMAL_PATTERN}(?:[eE][-+]?[0-9][0-9]?)?)\)"
_FIELDS = r"""list_transform(
    string_split(line, ','), lambda x: nullif(regexp_replace(x, '(?s)^"(.*)"$', '\1'), ''))"""


def _classify_lines_cte(source: str, field_patterns: list[str]) -> str:
    indexed_patterns = list(enumerate(field_patterns, start=1))
    return f"""
classified_{source} AS (
  SELECT *, CASE
    WHEN coalesce(line, '') = '' THEN 'blank'
    WHEN f[1] = 'userId' THEN 'header'
    WHEN {" OR ".join(f"NOT regexp_full_match(f[{i}], '{pattern}')" for i, pattern in indexed_patterns)}
      THEN 'malformed'
    WHEN {" OR ".join(f"f[{i}] IS NULL" for i, _ in indexed_patterns)} THEN 'unusable'
    ELSE 'good' END AS status
  FROM (SELECT *, {_FIELDS} AS f FROM {source}))"""


LOADED_RATINGS = f"""{_classify_lines_cte("rating_lines", [_ID_PATTERN, _ID_PATTERN, _DECIMAL_PATTERN, _SECONDS_PATTERN])},
loaded_ratings AS (
  SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS movie_id,
         TRY_CAST(f[3] AS DOUBLE) AS rating, try(to_timestamp(f[4]::BIGINT)) AS rated_at
  FROM classified_rating_lines WHERE status IN ('good', 'unusable'))"""

LOADED_HOLDOUT = f"""{_classify_lines_cte("holdout_lines", [_ID_PATTERN, _ID_PATTERN])},
loaded_holdout AS (
  SELECT f[1]::BIGINT AS user_id, f[2]::BIGINT AS movie_id, count(*) AS n_lines
  FROM classified_holdout_lines WHERE status = 'good' GROUP BY ALL)"""

LOADED_PROBES = f"""
probe_fields AS (SELECT file_name, line_no, {_FIELDS} AS f FROM probe_lines),
probe_headers AS (
  SELECT file_name, list_transform(f, lambda x: lower(x)) AS names,
         list_position(names, 'userid') AS u, list_position(names, 'movieid') AS m
  FROM probe_fields WHERE line_no = 1),
loaded_probes AS (
  SELECT f[u]::BIGINT AS user_id, f[m]::BIGINT AS movie_id, count(*) AS n_lines
  FROM probe_fields JOIN probe_headers USING (file_name)
  WHERE line_no <> 1 AND regexp_full_match(f[u], '{_ID_PATTERN}') AND regexp_full_match(f[m], '{_ID_PATTERN}')
  GROUP BY ALL)"""

LOADED_WEIGHTS = f"""
classified_similarity_lines AS (
  SELECT *, TRY_CAST(regexp_extract(line, '{_WEIGHT_LINE_PATTERN}', 1) AS BIGINT) AS user_id,
         TRY_CAST(regexp_extract(line, '{_WEIGHT_LINE_PATTERN}', 2) AS BIGINT) AS neighbor_id,
         TRY_CAST(regexp_extract(line, '{_WEIGHT_LINE_PATTERN}', 3) AS DOUBLE) AS weight,
         CASE WHEN coalesce(line, '') = '' THEN 'blank'
              WHEN NOT regexp_full_match(line, '{_WEIGHT_LINE_PATTERN}') THEN 'malformed'
              WHEN user_id = neighbor_id THEN 'unusable'
              ELSE 'good' END AS status
  FROM similarity_lines),
loaded_weights AS (
  SELECT user_id, neighbor_id, max(weight) AS weight, count(*) AS n_lines
  FROM classified_similarity_lines WHERE status = 'good' GROUP BY ALL)"""

RATINGS_CSV_LOAD = f"WITH {LOADED_RATINGS} SELECT * FROM loaded_ratings"
HOLDOUT_CSV_LOAD = f"WITH {LOADED_HOLDOUT} SELECT * FROM loaded_holdout"
PROBE_CSV_LOAD = f"WITH {LOADED_PROBES} SELECT * FROM loaded_probes"
SIMILARITY_TEXT_LOAD = f"WITH {LOADED_WEIGHTS} SELECT * FROM loaded_weights"

RATINGS_POSITIONAL_LOAD = f"""
SELECT line_id, split_part(line, ',', 1)::BIGINT AS user_id,
       split_part(line, ',', 2)::BIGINT AS movie_id, split_part(line, ',', 3)::DOUBLE AS rating
FROM rating_lines WHERE regexp_full_match(line, '{_ID_PATTERN},{_ID_PATTERN},{_DECIMAL_PATTERN},[^,]+,*')"""

RATINGS_HEADER_LOAD = f"""
WITH fields AS (SELECT *, {_FIELDS} AS f FROM rating_lines WHERE line <> ''),
headers AS (
  SELECT file_name, list_transform(f, lambda x: lower(x)) AS names,
         list_position(names, 'userid') AS u, list_position(names, 'movieid') AS m,
         list_position(names, 'rating') AS r, list_position(names, 'timestamp') AS t
  FROM fields WHERE line_no = 1)
SELECT line_id, f[u]::BIGINT AS user_id, f[m]::BIGINT AS movie_id, f[r]::DOUBLE AS rating,
       to_timestamp(f[t]::BIGINT) AS rated_at,
       list_count(f[:len(names)]) = len(names) AS is_complete
FROM fields JOIN headers USING (file_name)
WHERE u + m + r IS NOT NULL AND (
  regexp_full_match(f[u], '{_ID_PATTERN}') AND regexp_full_match(f[m], '{_ID_PATTERN}')
  AND regexp_full_match(f[r], '{_DECIMAL_PATTERN}') AND regexp_full_match(f[t], '{_SECONDS_PATTERN}')
) IS NOT FALSE"""

INPUT_FILE_AUDIT = f"""
WITH {LOADED_RATINGS}, {LOADED_HOLDOUT}, {LOADED_WEIGHTS}
SELECT source, file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'blank') AS n_blank,
       count(*) FILTER (status = 'header') AS n_header,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(*) FILTER (status = 'unusable') AS n_unusable,
       count(*) FILTER (status = 'good') AS n_good,
       min(line_no) FILTER (status = 'malformed') AS first_malformed_line
FROM (
  SELECT 'rating_lines' AS source, file_name, line_no, status FROM classified_rating_lines
  UNION ALL SELECT 'holdout_lines', file_name, line_no, status FROM classified_holdout_lines
  UNION ALL SELECT 'similarity_lines', file_name, line_no, status FROM classified_similarity_lines)
GROUP BY ALL"""

"""SQL statements for the final output tables of the streaming queries."""

from reelkin.plans.common_sql import (
    NO_HOLDOUT,
    RATINGS_AND_FEED,
    RMSE,
    WEIGHTS,
    distinct_pairs_cte,
    current,
    predicted,
)
from reelkin.plans.loading_sql import LOADED_RATINGS

_COMPLETE_EVENTS = "complete_events AS (SELECT DISTINCT * FROM rating_feed WHERE COLUMNS(*) IS NOT NULL)"

STREAM_RATING_FILE_INGEST = (
    f"WITH {LOADED_RATINGS}, {current('loaded_ratings')} SELECT * FROM kept"
)

STREAM_USER_MEANS = f"""
WITH {current(RATINGS_AND_FEED)}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS user_mean, max(rated_at) AS last_rated_at
FROM kept GROUP BY user_id"""

STREAM_PROBE_PREDICTIONS = f"""
WITH {NO_HOLDOUT}, {WEIGHTS}, {distinct_pairs_cte("probe_pairs")},
{predicted("weights", "weight <> 0", "requested")}
SELECT user_id, movie_id, prediction, n_neighbors FROM predicted"""

STREAM_DAILY_ERROR = f"""
WITH {NO_HOLDOUT}, {WEIGHTS}, {_COMPLETE_EVENTS}, {distinct_pairs_cte("complete_events")},
{predicted("weights", "weight >= 0.1", "requested")}
SELECT make_timestamp(epoch_us(received_at))::DATE AS day, count(*) AS n_events,
       count(prediction) AS n_scored, {RMSE} AS rmse
FROM complete_events LEFT JOIN predicted USING (user_id, movie_id) GROUP BY ALL"""

STREAM_MOVIE_ACTIVITY = f"""
WITH {_COMPLETE_EVENTS}
SELECT movie_id, make_timestamp(epoch_us(rated_at))::DATE AS day, count(*) AS n_events,
       avg(rating) AS mean_rating,
       count(*) FILTER (received_at > rated_at + INTERVAL 1 HOUR) AS n_late
FROM complete_events GROUP BY ALL"""

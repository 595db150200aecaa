"""Key columns shared across the library."""

RATING_KEY = ["user_id", "movie_id"]
WEIGHT_KEY = ["user_id", "neighbor_id"]
OTHER_KEY = {"user_id": "movie_id", "movie_id": "user_id"}

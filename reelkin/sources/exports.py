"""Text exports: tuple format for weights, predictions and means; CSV for ratings and pairs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, replace, unix_seconds

from reelkin.columns import RATING_KEY, WEIGHT_KEY
from reelkin.functions.text import TupleLayout, format_plain_decimal, tuple_text
from reelkin.sources.formats import CSV_COLUMN_NAMES

# The parsers accept at most nine integer digits, but the largest such value rounds up to ten digits.
_TEN_DIGITS = "1000000000.0"
_AS_NINE_DIGITS = "999999999.999999999"


@dataclass(frozen=True)
class TextFormat:
    """The nested tuple layout and sort columns of a text export."""

    layout: TupleLayout
    order: list[str]


WEIGHT_TEXT = TextFormat((("user_id", "neighbor_id"), "weight"), WEIGHT_KEY)
SIMILARITY_TEXT = TextFormat((("user_id", "neighbor_id"), "similarity"), WEIGHT_KEY)
SCORED_TEXT = TextFormat(
    (("user_id", "movie_id"), ("rating", "prediction")), RATING_KEY
)
PREDICTION_TEXT = TextFormat(("user_id", "movie_id", "prediction"), RATING_KEY)
USER_MEAN_TEXT = TextFormat(("user_id", "user_mean"), ["user_id"])


def export_text(df: DataFrame, text_format: TextFormat, path: str) -> None:
    """Write text files to a new directory, globally sorted when read in file name order.

    The sort samples its input first, so pass a materialized DataFrame that is cheap to read twice.
    """
    df.orderBy(text_format.order).select(tuple_text(text_format.layout)).write.text(
        path
    )


def export_ratings_csv(ratings: DataFrame, path: str) -> None:
    """Write ``userId,movieId,rating,timestamp`` files, each with its header, to a new folder.

    Times are whole seconds. Whatever a ratings reader has loaded, every one of them loads again.
    """
    rating_text = replace(
        format_plain_decimal(col("rating")), lit(_TEN_DIGITS), lit(_AS_NINE_DIGITS)
    )
    seconds = unix_seconds("rated_at")
    _export_csv(
        ratings.select(
            *RATING_KEY, rating_text.alias("rating"), seconds.alias("rated_at")
        ),
        path,
    )


def export_pairs_csv(pairs: DataFrame, path: str) -> None:
    """Write ``userId,movieId`` files, each with its header, to a new folder."""
    _export_csv(pairs.select(RATING_KEY), path)


def _export_csv(df: DataFrame, path: str) -> None:
    df.withColumnsRenamed(CSV_COLUMN_NAMES).write.csv(path, header=True)

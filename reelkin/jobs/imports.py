"""Jobs that ingest text files into typed tables and write rejected lines to ``quarantine``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from reelkin.columns import RATING_KEY
from reelkin.sources import formats, loaders
from reelkin.sources.tables import write_table
from reelkin.sources.workspace import scoped


@scoped
def import_ratings(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    positional: bool = False,
    by_header: bool = False,
) -> DataFrame:
    """Load ratings CSV files into the ``ratings`` table, one row per well-formed line.

    With ``positional``, lines must have exactly four unquoted fields and the timestamp is ignored.
    With ``by_header``, column positions are resolved from each file's header.
    """
    if positional and by_header:
        raise ValueError("Ratings are read either by position or by header.")
    line_parser = formats.parse_rating_csv
    if positional or by_header:
        line_parser = (
            formats.parse_named_ratings
            if by_header
            else formats.parse_positional_ratings
        )
    quarantine_path = f"{output_path}/quarantine"
    ratings = loaders.load_ratings(
        spark, input_path, quarantine_path, line_parser, store=False
    )
    return write_table(ratings, f"{output_path}/ratings")


@scoped
def import_holdout(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Load ``userId,movieId`` files into the table ``pairs``, one row per distinct pair."""
    pairs = loaders.load_pairs(spark, input_path, f"{output_path}/quarantine")
    return _write_pairs(pairs, output_path)


@scoped
def import_probes(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Load probe CSV files into the ``pairs`` table, resolving columns from each file's header."""
    quarantine_path = f"{output_path}/quarantine"
    pairs = loaders.load_pairs(
        spark, input_path, quarantine_path, formats.parse_probe_csv
    )
    return _write_pairs(pairs, output_path)


@scoped
def import_weights(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Load ``((user,neighbor),weight)`` files into the ``weights`` table."""
    weights = loaders.load_weights(spark, input_path, f"{output_path}/quarantine")
    return write_table(weights, f"{output_path}/weights")


def _write_pairs(pairs: DataFrame, output_path: str) -> DataFrame:
    pair_counts = pairs.groupBy(RATING_KEY).agg(count("*").alias("n_lines"))
    return write_table(pair_counts, f"{output_path}/pairs")

"""Helpers that load and clean the inputs for the operators."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.cleaning import clean_weights
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.presets import Preset, NeighborRule
from reelkin.session import run_concurrently
from reelkin.sources.formats import parse_named_ratings, parse_rating_csv
from reelkin.sources.loaders import load_pairs, load_ratings, load_weights
from reelkin.sources.tables import read_pairs, read_ratings, read_weights
from reelkin.sources.workspace import materialize


def read_matrix(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str | None,
    keep_undated: bool = False,
) -> RatingMatrix:
    """Build a rating matrix from a typed table, holding out any pairs at ``holdout_path``."""
    pairs = read_pairs(spark, holdout_path) if holdout_path else None
    return RatingMatrix.of(read_ratings(spark, ratings_path), pairs, keep_undated)


def read_neighbor_model(
    spark: SparkSession,
    ratings_path: str,
    weights_path: str,
    rule: NeighborRule | None,
    holdout_path: str | None = None,
) -> tuple[RatingMatrix, DataFrame]:
    """Return the matrix of timestamped ratings and the valid weights, filtered by any ``rule``."""
    weights = clean_weights(read_weights(spark, weights_path))
    matrix, filtered_weights = run_concurrently(
        spark,
        lambda: read_matrix(spark, ratings_path, holdout_path),
        lambda: materialize(rule.neighbors(weights) if rule else weights),
    )
    return matrix, filtered_weights


def load_text_matrix(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    output_path: str,
    preset: Preset,
    by_header: bool = False,
) -> RatingMatrix:
    """Build a rating matrix from ratings and holdout CSV files, quarantining malformed lines.

    With ``by_header``, a preset that drops undated ratings instead drops lines with an empty value
    in any of their own file's columns, so a file without a timestamp column is still used.
    """
    line_parser = parse_named_ratings if by_header else parse_rating_csv
    ratings, pairs = run_concurrently(
        spark,
        lambda: load_ratings(
            spark, ratings_path, f"{output_path}/quarantine/ratings", line_parser
        ),
        lambda: load_pairs(spark, holdout_path, f"{output_path}/quarantine/holdout"),
    )
    if by_header and not preset.keep_undated:
        ratings = ratings.filter("is_complete")
    return RatingMatrix.of(ratings, pairs, preset.keep_undated or by_header)


def load_text_weights(
    spark: SparkSession, weights_path: str, output_path: str, rule: NeighborRule
) -> DataFrame:
    """Load and materialize the text-file weights that pass ``rule``, quarantining bad lines."""
    weights = load_weights(spark, weights_path, f"{output_path}/quarantine/weights")
    return materialize(rule.neighbors(weights).drop("n_lines"))

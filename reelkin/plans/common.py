"""Input loaders shared by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.inputs import read_matrix, read_neighbor_model
from reelkin.operators.matrix import RatingMatrix
from reelkin.operators.presets import NeighborRule
from reelkin.sources.tables import TABLE_SCHEMAS, read_input


def table_paths(data_dir: str, *tables: str) -> list[str]:
    """Return the Parquet path of each table in the data directory."""
    return [f"{data_dir}/{name}.parquet" for name in tables]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from the data directory."""
    return read_input(spark, *table_paths(data_dir, name), TABLE_SCHEMAS[name])


def load_holdout_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    """Load the matrix of current ratings, split by the holdout pairs."""
    return read_matrix(spark, *table_paths(data_dir, "ratings", "holdout_pairs"))


def load_holdout_model(
    spark: SparkSession, data_dir: str, rule: NeighborRule | None
) -> tuple[RatingMatrix, DataFrame]:
    """Return the ``load_holdout_matrix`` result and stored weights, filtered by ``rule`` if set."""
    ratings_path, weights_path, holdout_path = table_paths(
        data_dir, "ratings", "neighbor_weights", "holdout_pairs"
    )
    return read_neighbor_model(spark, ratings_path, weights_path, rule, holdout_path)


def load_full_model(
    spark: SparkSession, data_dir: str
) -> tuple[RatingMatrix, DataFrame]:
    """Load the matrix of all current ratings and the stored weights of at least 0.1."""
    ratings_path, weights_path = table_paths(data_dir, "ratings", "neighbor_weights")
    return read_neighbor_model(spark, ratings_path, weights_path, NeighborRule.POSITIVE)

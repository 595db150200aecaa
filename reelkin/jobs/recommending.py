"""Job that publishes neighborhood-based recommendations."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.inputs import read_neighbor_model
from reelkin.operators.presets import NeighborRule
from reelkin.operators.recommendation import LIST_LENGTH, recommend
from reelkin.sources.tables import write_table
from reelkin.sources.workspace import scoped


@scoped
def recommend_movies(
    spark: SparkSession,
    ratings_path: str,
    weights_path: str,
    output_path: str,
    n: int = LIST_LENGTH,
    rule: NeighborRule = NeighborRule.POSITIVE,
) -> DataFrame:
    """Recommend the top unrated movies to every user, ranked by neighborhood-based prediction."""
    matrix, weights = read_neighbor_model(spark, ratings_path, weights_path, rule)
    return write_table(recommend(matrix, weights, n), output_path)

"""Queries on the stored table of user-to-user weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least, lit

from reelkin.columns import WEIGHT_KEY
from reelkin.jobs.preparation import export_probe_neighbors
from reelkin.operators.audits import (
    count_neighbors,
    measure_weight_drift,
    audit_weights,
)
from reelkin.operators.cleaning import distinct_users, clean_weights
from reelkin.operators.graph import (
    find_user_components,
    get_mutual_edges,
    strongest_paths,
)
from reelkin.operators.presets import NeighborRule
from reelkin.operators.similarity import co_ratings
from reelkin.operators.sketches import weight_percentiles
from reelkin.plans.common import load_holdout_model, table_paths, table
from reelkin.sources.workspace import new_output_path


def weight_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid weights, self-pairs, conflicts, asymmetric pairs and unknown-user pairs."""
    weights = table(spark, data_dir, "neighbor_weights")
    return audit_weights(weights, table(spark, data_dir, "ratings"))


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weight percentiles to help choose neighbor thresholds."""
    return weight_percentiles(clean_weights(table(spark, data_dir, "neighbor_weights")))


def stored_weight_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored weight with the similarity recomputed from the training ratings."""
    matrix, weights = load_holdout_model(spark, data_dir, rule=None)
    return measure_weight_drift(matrix, weights)


def co_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-rated movies and both users' deviations for each pair with a strong weight."""
    matrix, weights = load_holdout_model(spark, data_dir, NeighborRule.STRONG)
    co_rated = co_ratings(matrix, weights)
    return co_rated.select(
        *WEIGHT_KEY, "movie_id", "user_deviation", "neighbor_deviation"
    )


def neighbor_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's eligible neighbors per rule; users with none fall back to their mean."""
    matrix, weights = load_holdout_model(spark, data_dir, NeighborRule.SIGNED)
    return count_neighbors(matrix, weights)


def probe_neighbor_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strong neighbors of users in the probe set and export them as text."""
    input_paths = table_paths(
        data_dir, "ratings", "holdout_pairs", "probe_pairs", "neighbor_weights"
    )
    return export_probe_neighbors(
        spark, *input_paths, new_output_path(spark, "probe_neighbor_export")
    )


def neighbor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of users linked by strong weights in both directions."""
    return find_user_components(get_mutual_edges(_read_strong_weights(spark, data_dir)))


def indirect_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users within three strong-edge hops of each probe user, with the maximum path weight."""
    edges = _read_strong_weights(spark, data_dir).withColumn(
        "weight", least("weight", lit(1.0))
    )
    start_users = distinct_users(table(spark, data_dir, "probe_pairs"))
    return strongest_paths(edges, start_users, max_hops=3)


def _read_strong_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the strong weights, keeping the maximum per pair.

    Filtering before deduplication is safe: a pair's maximum is strong if any of its weights is.
    """
    return clean_weights(
        NeighborRule.STRONG.neighbors(table(spark, data_dir, "neighbor_weights"))
    )

"""Neighborhood-based jobs on text files: compute weights, predict ratings and explain predictions.

Every job writes rejected lines to ``quarantine`` in its output directory. Columns in ratings files
are resolved by position, or from each file's header if ``by_header`` is set.
"""

from pyspark.sql import DataFrame, SparkSession

from reelkin.columns import RATING_KEY
from reelkin.jobs.inputs import load_text_matrix, load_text_weights
from reelkin.jobs.reports import write_scored
from reelkin.operators.cleaning import distinct_pairs
from reelkin.operators.prediction import estimate, neighbor_terms, predict
from reelkin.operators.presets import POSITIVE, SIGNED, Preset
from reelkin.operators.similarity import symmetrize_pairs, user_similarities
from reelkin.session import run_concurrently
from reelkin.sources.exports import SIMILARITY_TEXT, export_text
from reelkin.sources.formats import parse_probe_csv
from reelkin.sources.loaders import load_pairs
from reelkin.sources.tables import write_table
from reelkin.sources.workspace import materialize, scoped


@scoped
def precompute_similarities(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    output_path: str,
    preset: Preset = POSITIVE,
    by_header: bool = False,
) -> DataFrame:
    """Compute pairwise user similarities from the training ratings and save them as weights.

    Writes both directions of each pair to the ``similarities`` table, and as sorted
    ``((user,neighbor),similarity)`` lines to ``weights_text``, which the other jobs can read.
    """
    matrix = load_text_matrix(
        spark, ratings_path, holdout_path, output_path, preset, by_header
    )
    pairs = symmetrize_pairs(user_similarities(matrix, preset.min_shared))
    similarities = write_table(pairs, f"{output_path}/similarities")
    export_text(similarities, SIMILARITY_TEXT, f"{output_path}/weights_text")
    return similarities


@scoped
def predict_holdout(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    weights_path: str,
    output_path: str,
    preset: Preset = POSITIVE,
    by_header: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Predict the held-out ratings from weight files, and write the predictions and a report.

    A pair is scored if it has a rating and its user has training ratings. See ``write_scored`` for
    the outputs.
    """
    matrix, weights = run_concurrently(
        spark,
        lambda: load_text_matrix(
            spark, ratings_path, holdout_path, output_path, preset, by_header
        ),
        lambda: load_text_weights(spark, weights_path, output_path, preset.rule),
    )
    return write_scored(predict(matrix, weights, matrix.scorable), output_path)


@scoped
def trace_probes(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    probe_path: str,
    weights_path: str,
    output_path: str,
    preset: Preset = SIGNED,
    by_header: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Predict the probe pairs, rated or not, and output the terms of each prediction.

    Writes and returns two tables: ``predictions`` has each pair's user mean, sums and prediction,
    and ``neighbors`` has the weight and deviation of each contributing neighbor.
    """
    quarantine_path = f"{output_path}/quarantine/probes"
    matrix, weights, probes = run_concurrently(
        spark,
        lambda: load_text_matrix(
            spark, ratings_path, holdout_path, output_path, preset, by_header
        ),
        lambda: load_text_weights(spark, weights_path, output_path, preset.rule),
        lambda: load_pairs(spark, probe_path, quarantine_path, parse_probe_csv),
    )
    targets = materialize(matrix.attach_mean(distinct_pairs(probes)))
    terms = neighbor_terms(matrix, weights, targets).select(
        *RATING_KEY, "neighbor_id", "weight", "deviation"
    )
    neighbors = write_table(terms, f"{output_path}/neighbors")
    predictions = estimate(targets, neighbors).select(
        *RATING_KEY, "user_mean", "n_neighbors", "numerator", "weight_sum", "prediction"
    )
    return write_table(predictions, f"{output_path}/predictions"), neighbors

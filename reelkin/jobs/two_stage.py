"""Two-stage neighbour-based prediction, with a persisted similarity table between the stages."""

from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from reelkin.jobs.inputs import read_matrix
from reelkin.jobs.reports import write_scored
from reelkin.operators.prediction import predict
from reelkin.operators.presets import POSITIVE, Preset
from reelkin.operators.similarity import to_directed_weights, user_similarities
from reelkin.sources.filesystem import compute_fingerprint
from reelkin.sources.tables import read_table
from reelkin.sources.versions import (
    get_or_create_result,
    find_cached_result,
    new_version,
)
from reelkin.sources.workspace import scoped

SIMILARITY_SCHEMA = (
    "user_id bigint, neighbor_id bigint, n_shared bigint, similarity double"
)


class Stage(StrEnum):
    """Which part of the job to run."""

    SIMILARITY = "similarity"
    PREDICTION = "prediction"
    BOTH = "both"


@scoped
def run_two_stage(
    spark: SparkSession,
    ratings_path: str,
    holdout_path: str,
    output_path: str,
    stage: Stage = Stage.BOTH,
    preset: Preset = POSITIVE,
) -> DataFrame:
    """Compute and persist user similarities from typed tables, then predict the held-out ratings.

    The stages write versions under ``similarities`` and ``predictions``, and the job returns the
    output of the last stage it ran. An interrupted job can be rerun: a similarity table is reused
    if it is complete and was built from the same inputs and settings.
    """
    cache_dir = f"{output_path}/similarities"
    cache_key = {
        "ratings": compute_fingerprint(spark, ratings_path),
        "holdout": compute_fingerprint(spark, holdout_path),
        "keep_undated": preset.keep_undated,
        "min_shared": preset.min_shared,
    }
    if stage == Stage.PREDICTION and not find_cached_result(
        spark, cache_dir, cache_key
    ):
        raise FileNotFoundError(
            f"{cache_dir} has no complete similarity table for these inputs."
        )

    matrix = read_matrix(spark, ratings_path, holdout_path, preset.keep_undated)
    similarities_path = get_or_create_result(
        spark,
        cache_dir,
        cache_key,
        lambda path: user_similarities(matrix, preset.min_shared).write.parquet(path),
    )
    similarities = read_table(spark, similarities_path, SIMILARITY_SCHEMA)
    if stage == Stage.SIMILARITY:
        return similarities

    weights = preset.rule.neighbors(to_directed_weights(similarities))
    with new_version(spark, f"{output_path}/predictions") as path:
        scored, _ = write_scored(predict(matrix, weights, matrix.scorable), path)
    return scored

"""Streaming job that serves prediction requests."""

from pyspark.sql import DataFrame, SparkSession

from reelkin.columns import RATING_KEY
from reelkin.operators.cleaning import distinct_pairs
from reelkin.operators.presets import NeighborRule
from reelkin.sources.tables import PAIRS_SCHEMA
from reelkin.sources.versions import VersionedTable
from reelkin.sources.workspace import materialize, scoped
from reelkin.streaming.frozen import FrozenModel
from reelkin.streaming.runner import Pace, run_batches, stream_table


@scoped
def answer_requests(
    spark: SparkSession,
    ratings_path: str,
    weights_path: str,
    requests_path: str,
    output_path: str,
    rule: NeighborRule = NeighborRule.SIGNED,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score incoming pairs using stored ratings and weights, and append them to ``predictions``.

    Requests are deduplicated by (user, movie) across batches. Users with no ratings are skipped.
    """
    model = FrozenModel(spark, ratings_path, weights_path, rule)
    schema = f"{PAIRS_SCHEMA}, prediction double, n_neighbors bigint"
    output_table = VersionedTable(
        spark, f"{output_path}/predictions", schema, RATING_KEY
    )

    def predict_batch(batch: DataFrame, version: int) -> None:
        pairs = materialize(distinct_pairs(batch))
        if output_table.has_version():
            pairs = materialize(
                pairs.join(output_table.lookup(pairs), RATING_KEY, "left_anti")
            )
        predictions = model.predict(pairs)
        output_table.commit(
            predictions.select(*RATING_KEY, "prediction", "n_neighbors"), version
        )

    run_batches(
        stream_table(spark, requests_path, PAIRS_SCHEMA, pace),
        predict_batch,
        output_path,
        pace,
    )
    return output_table.read()

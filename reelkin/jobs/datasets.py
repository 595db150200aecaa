"""Jobs that build experiment datasets from raw ratings: a holdout split or a dense k-core."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from reelkin.operators.cleaning import get_latest_ratings
from reelkin.operators.cores import MIN_RATINGS, compute_k_core
from reelkin.operators.splitting import (
    HOLDOUT_ONE_IN,
    held_out_support,
    hold_out_latest,
)
from reelkin.session import run_concurrently
from reelkin.sources.exports import export_pairs_csv, export_ratings_csv
from reelkin.sources.loaders import load_ratings
from reelkin.sources.tables import read_ratings, write_table
from reelkin.sources.workspace import materialize, scoped


@scoped
def build_holdout(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    one_in: int = HOLDOUT_ONE_IN,
) -> DataFrame:
    """Split ratings files into the training and holdout files that the prediction jobs read.

    The most recent 1/``one_in`` of each user's ratings are held out. ``holdout_csv`` contains these
    pairs and ``train_csv`` all other current ratings, both with a header in every file. The
    returned ``holdout`` table contains the held-out ratings with the training rating counts of
    their user and movie. Malformed lines go to ``quarantine``.

    To evaluate the neighborhood model, pass it the original ratings and ``holdout_csv``. The factor
    model trains on its entire input, so pass it ``train_csv``.
    """
    ratings = load_ratings(spark, ratings_path, f"{output_path}/quarantine")
    split = materialize(hold_out_latest(ratings, one_in))
    holdout, *_ = run_concurrently(
        spark,
        lambda: write_table(held_out_support(split), f"{output_path}/holdout"),
        lambda: export_pairs_csv(
            split.filter("held_out"), f"{output_path}/holdout_csv"
        ),
        lambda: export_ratings_csv(
            split.filter("NOT held_out"), f"{output_path}/train_csv"
        ),
    )
    return holdout


@scoped
def extract_core(
    spark: SparkSession,
    ratings_path: str,
    output_path: str,
    min_per_user: int = MIN_RATINGS,
    min_per_movie: int = MIN_RATINGS,
) -> DataFrame:
    """Extract the k-core of the latest ratings, where every user and movie meets a minimum count.

    Writes and returns ``ratings`` with contiguous 1-based user and movie indices, as dense matrix
    tools require. The ``users`` and ``movies`` tables map each index back to its id.
    """
    ratings = materialize(get_latest_ratings(read_ratings(spark, ratings_path)))
    core = write_table(
        compute_k_core(ratings, min_per_user, min_per_movie), f"{output_path}/ratings"
    )

    def write_index(entity: str) -> None:
        id_mapping = core.groupBy(f"{entity}_index", f"{entity}_id").agg(
            count("*").alias("n_ratings")
        )
        id_mapping.write.parquet(f"{output_path}/{entity}s")

    run_concurrently(spark, lambda: write_index("user"), lambda: write_index("movie"))
    return core

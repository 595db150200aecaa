"""Tests for vector search shuffle size when score bounds prune almost no shards."""

import numpy as np

from reelkin.operators.vector_search import VectorIndex
from reelkin.sources.workspace import materialize
from tests.helpers import as_dict, make_df
from tests.shuffles import count_shuffles


def test_query_is_not_replicated_per_scanned_shard(spark):
    rng = np.random.default_rng(6)
    items = rng.normal(size=(2_500, 64))
    queries = rng.normal(size=(300, 64))

    def materialize_vectors(vectors: np.ndarray, id_col: str):
        schema = f"{id_col} bigint, vector array<double>"
        return materialize(make_df(spark, enumerate(vectors.tolist()), schema))

    index = VectorIndex.of(materialize_vectors(items, "item_id"), 64)
    queries_df = materialize_vectors(queries, "query_id")
    excluded_df = make_df(spark, [], "query_id bigint, item_id bigint")

    with count_shuffles(spark) as shuffle_metrics:
        actual = as_dict(
            index.search(queries_df, 1, excluded_df).select("query_id", "item_id"), 1
        )

    assert actual == dict(enumerate((queries @ items.T).argmax(axis=1)))
    n_shard_groups = spark.sparkContext.defaultParallelism
    assert (
        0
        < shuffle_metrics.n_bytes
        < 3 * (items.nbytes + (n_shard_groups + 2) * queries.nbytes)
    )

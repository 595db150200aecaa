"""Tests that hot keys are balanced across tasks and iterative joins do not reshuffle ratings."""

from statistics import median

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from reelkin.columns import RATING_KEY
from reelkin.operators import graph, joins, recommendation
from reelkin.operators.layout import laid_out
from reelkin.operators.matrix import RatingMatrix
from reelkin.sources.workspace import materialize
from tests.helpers import as_dict
from tests.samples import BASE_TIMESTAMP

N_HOT_KEY_USERS = 30_000
N_TASKS = 8


def get_partition_sizes(df) -> list[int]:
    return list(as_dict(df.groupBy(spark_partition_id()).count(), 1).values())


def assert_balanced_partitions(sizes: list[int]) -> None:
    assert len(sizes) == N_TASKS and max(sizes) < 3 * median(sizes)


def matrix_from_df(df) -> RatingMatrix:
    return RatingMatrix.of(
        df.toDF(*RATING_KEY, "rating").withColumn("rated_at", lit(BASE_TIMESTAMP))
    )


@pytest.fixture
def tiled_joins(monkeypatch):
    """Record the output row count per partition for each tiled join."""
    partition_sizes = []

    def join_tiled_spy(left_df, right_df, join_key, _):
        joined_df = joins.join_tiled(left_df, right_df, join_key, N_TASKS)
        partition_sizes.append(get_partition_sizes(joined_df))
        return joined_df

    for module in (graph, recommendation):
        monkeypatch.setattr(module, "join_tiled", join_tiled_spy)
    return partition_sizes


@pytest.fixture
def fans(spark):
    return spark.range(100, 100 + N_HOT_KEY_USERS).selectExpr(
        "id user_id", "0L neighbor_id", "0.8D weight"
    )


def test_recommend_balances_partitions_for_hot_neighbor(spark, fans, tiled_joins):
    hot_user_ratings_df = spark.range(3).selectExpr("0L", "id", "double(id + 1)")
    matrix = matrix_from_df(
        hot_user_ratings_df.union(fans.selectExpr("user_id", "0L", "3D"))
    )

    recommendations_df = recommendation.recommend(matrix, materialize(fans))

    assert as_dict(recommendations_df.groupBy("rank", "movie_id").count(), 2) == {
        (1, 2): N_HOT_KEY_USERS,
        (2, 1): N_HOT_KEY_USERS,
    }
    assert_balanced_partitions(*tiled_joins)


def test_strongest_paths_balances_partitions_for_hot_neighbor(spark, fans, tiled_joins):
    edges_df = fans.union(spark.range(1, 4).selectExpr("0L", "id", "0.5D"))

    paths_df = graph.strongest_paths(edges_df, fans.select("user_id"), max_hops=2)

    counts = as_dict(paths_df.groupBy("hops", "weight").count(), 2)
    assert counts == {(1, 0.8): N_HOT_KEY_USERS, (2, 0.4): 3 * N_HOT_KEY_USERS}
    assert_balanced_partitions(*tiled_joins)


def test_recommend_avoids_join_explosion_with_two_hot_neighbors(spark):
    """Joining either neighbour's full history to every user would produce half a billion rows."""
    first_neighbor_df = spark.range(99_990).selectExpr("0L", "id", "double(id % 5 + 1)")
    second_neighbor_df = spark.range(99_990).selectExpr(
        "1L", "id", "double(id % 3 + 1)"
    )
    user_ratings_df = spark.range(2, 5_002).selectExpr("id", "14L", "1D")
    weights_df = user_ratings_df.selectExpr(
        "id user_id", "explode(array(0L, 1L)) neighbor_id", "0.5D weight"
    )

    matrix = matrix_from_df(
        first_neighbor_df.union(second_neighbor_df).union(user_ratings_df)
    )
    recommendations_df = recommendation.recommend(matrix, materialize(weights_df), n=2)

    counts = as_dict(
        recommendations_df.groupBy(
            "rank", "movie_id", "prediction", "n_neighbors"
        ).count(),
        4,
    )
    assert counts == {(1, 29, 2.5, 2): 5_000, (2, 44, 2.5, 2): 5_000}


def test_prepartitioned_ratings_are_balanced_and_not_reshuffled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", N_TASKS)
    ratings_df = session.range(9_000).selectExpr(
        "id user_id", "id % 2 movie_id", "3D rating"
    )
    biases_df = materialize(session.range(2).selectExpr("id movie_id", "id / 10 bias"))

    with laid_out(materialize(ratings_df), "movie_id", lane_size=100) as join_on_movie:
        joined_df = join_on_movie(biases_df)
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        partition_sizes = get_partition_sizes(joined_df)

    assert (
        "Exchange"
        not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    )
    assert sum(partition_sizes) == 9_000
    assert_balanced_partitions(partition_sizes)

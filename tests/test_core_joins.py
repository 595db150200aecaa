"""Tests that k-core pruning holds only nodes in memory, never the ratings."""

from reelkin.operators import cores
from reelkin.sources.workspace import materialize
from tests.shuffles import session_without_broadcast_joins


def test_avoids_sort_merge_join_when_pruned_nodes_exceed_broadcast_limit(
    spark, monkeypatch
):
    ids_df = session_without_broadcast_joins(spark).range(40)
    ratings_df = ids_df.selectExpr(
        "if(id < 16, id DIV 4, id) AS user_id", "id % 4 AS movie_id"
    )
    plans = []

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(cores, "_MAX_BROADCAST_NODES", 0)
    monkeypatch.setattr(cores, "materialize", materialize_spy)

    assert materialize_spy(cores.compute_k_core(materialize(ratings_df))).count() == 16
    rating_join_plans = [
        plan for plan in plans if "Join" in plan and "user_id#" in plan
    ]
    assert len(rating_join_plans) == 2
    assert not any("SortMergeJoin" in plan for plan in rating_join_plans)

"""K-core filtering of the ratings, with consecutive indices for the remaining users and movies.

Users and movies are the nodes of a bipartite graph. A node's slack is its degree minus the required
minimum. The core is found by iterative peeling: nodes with negative slack are removed, which reduces
their neighbours' slack. Each iteration scans the ratings but rewrites only the node table.

A chain of cascading removals would take one iteration per edge. When convergence is slow, the
at-risk (low-slack) nodes are therefore partitioned into connected blocks of bounded size, and each
task peels its own block locally. Any node removed locally would also have been removed in a later
iteration, so the result is unchanged. The at-risk threshold adapts to the slack of recently removed
nodes, so chains of movies with many ratings are handled in the same way.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import count
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from reelkin.columns import RATING_KEY
from reelkin.functions.arrow import map_cogroups
from reelkin.operators.graph import contraction_paths
from reelkin.operators.grouping import GroupingSpec
from reelkin.sources.workspace import materialize

MIN_RATINGS = 4
LINKS_PER_BLOCK = 200_000

_NODE = ["is_movie", "id"]
_WAVES_PER_LAYOUT = 12
_ALWAYS_FRAGILE_BELOW = 8
_MIN_NODES_PER_BLOCK = 16
_MAX_BROADCAST_NODES = 1_000_000


def compute_k_core(
    ratings: DataFrame,
    min_per_user: int = MIN_RATINGS,
    min_per_movie: int = MIN_RATINGS,
    links_per_block: int = LINKS_PER_BLOCK,
) -> DataFrame:
    """Return the largest subset of ratings in which every user and movie meets its minimum count.

    ``ratings`` must be materialized and deduplicated. The result may be empty. It keeps the input
    columns and adds ``user_index`` and ``movie_index``, consecutive 1-based indices in id order.
    """
    nodes = _find_core_nodes(ratings, min_per_user, min_per_movie, links_per_block)
    numbered = GroupingSpec(("is_movie",), has_hot_group=True).with_position(
        nodes, "id"
    )
    indices = materialize(numbered.selectExpr(*_NODE, "position + 1 AS index"))
    users = indices.filter("NOT is_movie").selectExpr(
        "id AS user_id", "index AS user_index"
    )
    movies = indices.filter("is_movie").selectExpr(
        "id AS movie_id", "index AS movie_index"
    )
    core = ratings.join(_with_hash_join_hint(users), "user_id").join(
        _with_hash_join_hint(movies), "movie_id"
    )
    return core.select(*ratings.columns, "user_index", "movie_index")


def _with_hash_join_hint(nodes: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``nodes`` as the build side, to avoid sorting the ratings."""
    return nodes.hint("shuffle_hash")


def _find_core_nodes(
    ratings: DataFrame, min_per_user: int, min_per_movie: int, links_per_block: int
) -> DataFrame:
    links = ratings.selectExpr(
        "stack(2, false, user_id, movie_id, true, movie_id, user_id) AS (is_movie, id, other_id)"
    )
    min_degree = when(col("is_movie"), min_per_movie).otherwise(min_per_user)
    remaining = materialize(
        links.groupBy(_NODE).agg((F.count("*") - min_degree).alias("slack"))
    )
    blocks, earlier = None, remaining
    for iteration in count(1):
        to_remove = remaining.filter("slack < 0").select(_NODE)
        if not (n_to_remove := to_remove.count()):
            return remaining.select(_NODE)
        if iteration % _WAVES_PER_LAYOUT == 0:
            at_risk = _find_at_risk_nodes(remaining, earlier, links_per_block)
            blocks = _AtRiskBlocks.of(ratings, at_risk, links_per_block)
            earlier = remaining
        if blocks:
            to_remove = materialize(to_remove.union(blocks.brought_down(remaining)))
        elif n_to_remove <= _MAX_BROADCAST_NODES:
            to_remove = broadcast(to_remove)
        else:
            to_remove = _with_hash_join_hint(to_remove)
        removed_links = links.join(to_remove, _NODE, "left_semi")
        slack_deltas = removed_links.selectExpr(
            "NOT is_movie", "other_id", "-1", "false"
        )
        remaining = materialize(
            remaining.join(to_remove, _NODE, "left_anti")
            .withColumn("stands", lit(True))
            .union(slack_deltas)
            .groupBy(_NODE)
            .agg(when(bool_or("stands"), F.sum("slack")).alias("slack"))
            .filter("slack IS NOT NULL")
        )


def _find_at_risk_nodes(
    remaining: DataFrame, earlier: DataFrame, links_per_block: int
) -> DataFrame:
    """Return nodes with less than twice the maximum slack of those removed since ``earlier``."""
    (max_removed_slack,) = (
        earlier.join(remaining, _NODE, "left_anti").agg(F.max("slack")).first()
    )
    threshold = min(2 * max_removed_slack, links_per_block // _MIN_NODES_PER_BLOCK)
    return remaining.filter(col("slack") < max(threshold, _ALWAYS_FRAGILE_BELOW))


@dataclass(frozen=True)
class _AtRiskBlocks:
    """Low-slack nodes, each assigned to a ``block``, and the ratings with both ends in one block.

    Each node's remaining ratings are a small fraction of a block, so there are no hot keys.
    Blocks are balanced by the rating counts of their users.
    """

    nodes: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame, at_risk: DataFrame, links_per_block: int) -> Self:
        at_risk = materialize(
            at_risk.select(*_NODE, monotonically_increasing_id().alias("node"))
        )
        links = materialize(_join_endpoint_values(ratings, at_risk, "node"))
        n_blocks = max(2, math.ceil(links.count() / links_per_block))
        node_paths = materialize(
            at_risk.join(contraction_paths(links.select("a", "b")), "node")
        )
        per_rating = node_paths.join(links.selectExpr("a AS node"), "node", "left")
        partitioned = materialize(per_rating).repartitionByRange(n_blocks, "trail")
        nodes = materialize(
            partitioned.select(*_NODE, spark_partition_id().alias("block")).distinct()
        )
        intra_block_links = _join_endpoint_values(links, nodes, "block").filter("a = b")
        return cls(
            nodes, materialize(intra_block_links.selectExpr("a AS block", *RATING_KEY))
        )

    def brought_down(self, remaining: DataFrame) -> DataFrame:
        """Return the additional nodes to remove after cascading the removals within each block."""
        nodes = remaining.join(self.nodes, _NODE)
        return map_cogroups(
            nodes, self.links, ["block"], _peel_block, "is_movie boolean, id bigint"
        )


def _join_endpoint_values(
    ratings: DataFrame, nodes: DataFrame, value_column: str
) -> DataFrame:
    """Return the pairs with both ends in ``nodes``, with user value ``a`` and movie value ``b``."""
    users = nodes.filter("NOT is_movie").selectExpr(
        "id AS user_id", f"{value_column} AS a"
    )
    movies = nodes.filter("is_movie").selectExpr(
        "id AS movie_id", f"{value_column} AS b"
    )
    return ratings.select(RATING_KEY).join(users, "user_id").join(movies, "movie_id")


def _peel_block(nodes: pa.Table, links: pa.Table) -> pa.Table:
    node_keys = zip(nodes["is_movie"].to_pylist(), nodes["id"].to_pylist())
    slack = dict(zip(node_keys, nodes["slack"].to_pylist()))
    neighbors = defaultdict(list)
    for user_id, movie_id in zip(
        links["user_id"].to_pylist(), links["movie_id"].to_pylist()
    ):
        user, movie = (False, user_id), (True, movie_id)
        if user in slack and movie in slack:
            neighbors[user].append(movie)
            neighbors[movie].append(user)
    to_remove = [node for node, node_slack in slack.items() if node_slack < 0]
    while to_remove:
        for neighbor in neighbors[to_remove.pop()]:
            slack[neighbor] -= 1
            if slack[neighbor] == -1:
                to_remove.append(neighbor)
    newly_removed = [
        after < 0 <= before
        for before, after in zip(nodes["slack"].to_pylist(), slack.values())
    ]
    return nodes.select(_NODE).filter(pa.array(newly_removed, pa.bool_()))

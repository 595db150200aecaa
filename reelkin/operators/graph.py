"""Graph algorithms on the weight table: connected components and paths between users."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from reelkin.columns import WEIGHT_KEY
from reelkin.functions.arrow import Batches, map_batches
from reelkin.functions.salting import salt_bucket_count, assign_salt
from reelkin.operators.joins import join_tiled
from reelkin.operators.partitioning import fan_out_partitions
from reelkin.session import run_concurrently
from reelkin.sources.workspace import materialize

EDGES_PER_TASK = 500_000
LINK_BLOCK = 256

_MIN_EDGES_PER_TASK = 5_000


def get_mutual_edges(weights: DataFrame) -> DataFrame:
    """Return one undirected edge (a, b) for each pair that has a weight in both directions."""
    return (
        weights.groupBy(least(*WEIGHT_KEY).alias("a"), greatest(*WEIGHT_KEY).alias("b"))
        .count()
        .filter(col("count") == 2)
        .drop("count")
    )


def find_user_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each linked user's component: user_id, group_id (lowest user id), group_size, n_links."""
    edges = materialize(edges)
    members = connected_components(edges, edges_per_task)
    components = materialize(
        members.groupBy("label").agg(
            F.min("node").alias("group_id"), count("*").alias("group_size")
        )
    )
    endpoints = edges.select(explode(array("a", "b")).alias("node"))
    degrees = endpoints.groupBy("node").agg(count("*").alias("n_links"))
    return (
        members.join(components, "label")
        .join(degrees, "node")
        .select(col("node").alias("user_id"), "group_id", "group_size", "n_links")
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each node of the materialized edges (a, b) a ``label`` unique to its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). In each pass, every task
    finds the local components of its bounded partition of the edges, and each node takes the root
    with the lowest hash across all tasks. The graph of those roots is the input to the next pass,
    until no edge joins two labels. The number of passes is logarithmic regardless of the graph's
    diameter, and no task ever holds the whole graph. Each label is a node id from its component.
    """
    pass_labels = _contract_graph(edges, edges_per_task)
    members = (
        pass_labels.pop()
        if pass_labels
        else edges.selectExpr("a AS node", "b AS label")
    )
    for labels in reversed(pass_labels):
        merged = labels.join(members.toDF("label", "merged_into"), "label", "left")
        members = materialize(
            merged.selectExpr("node", "coalesce(merged_into, label) AS label")
        )
    return members


def contraction_paths(edges: DataFrame) -> DataFrame:
    """Return each node of the materialized edges with ``trail``, its labels from last pass to first.

    Sorting by ``trail`` keeps nodes that were merged early adjacent. Any range partition therefore
    consists of a few connected subgraphs, even within a component far too large for one task.
    """
    paths = edges.selectExpr("a AS node", "array(b) AS trail").limit(0)
    for labels in reversed(_contract_stars(edges)):
        path_expr = "array_append(coalesce(trail, array(label)), node) AS trail"
        merged = labels.join(paths.toDF("label", "trail"), "label", "left")
        paths = materialize(merged.selectExpr("node", path_expr))
    return paths


def _contract_stars(edges: DataFrame) -> list[DataFrame]:
    """Like ``_contract_graph``, but the nodes that share a label always form a connected subgraph.

    A node's priority is the minimum hash of its edges, which favours high-degree nodes. A node with
    a lower value than all its neighbours is a star centre. Other nodes join an adjacent centre, if any.
    """
    pass_labels = []
    while not edges.isEmpty():
        directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        priority = F.min(xxhash64(lit(len(pass_labels)), "node", "other")).alias("lot")
        priorities = materialize(directed_edges.groupBy("node").agg(priority))
        neighbor_priorities = directed_edges.join(
            priorities.toDF("other", "rival"), "other"
        )
        neighbor_minima = neighbor_priorities.groupBy("node").agg(
            F.min("rival").alias("rival")
        )
        centers = materialize(
            priorities.join(neighbor_minima, "node")
            .filter("lot < rival")
            .select("node", "lot")
        )
        candidates = directed_edges.join(centers.toDF("other", "lot"), "other", "left")
        label = coalesce(min_by("other", "lot"), "node").alias("label")
        labels = materialize(candidates.groupBy("node").agg(label))
        pass_labels.append(labels)
        edges = materialize(
            edges.join(labels.toDF("a", "first"), "a")
            .join(labels.toDF("b", "second"), "b")
            .filter("first != second")
            .selectExpr("least(first, second) AS a", "greatest(first, second) AS b")
            .distinct()
        )
    return pass_labels


def _contract_graph(edges: DataFrame, edges_per_task: int) -> list[DataFrame]:
    """Contract the graph until no edges remain, returning the node-to-label mapping of each pass."""
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    pass_labels = []
    while n_edges := edges.count():
        seed, max_useful_tasks = len(pass_labels), math.ceil(
            n_edges / _MIN_EDGES_PER_TASK
        )
        n_tasks = max(
            2, min(n_cores, max_useful_tasks), math.ceil(n_edges / edges_per_task)
        )
        hashed_edges = edges.repartition(n_tasks).select(
            "a",
            "b",
            *(
                xxhash64(lit(seed), endpoint).alias(f"{endpoint}_hash")
                for endpoint in ("a", "b")
            ),
        )
        local_labels = materialize(
            map_batches(
                hashed_edges, _label_local_components, "node bigint, label bigint"
            )
        )
        min_hash_label = min_by("label", xxhash64(lit(seed), "label"))
        labels = materialize(
            local_labels.groupBy("node")
            .agg(min_hash_label.alias("label"))
            .coalesce(n_tasks)
        )
        pass_labels.append(labels)
        edges = materialize(
            local_labels.join(labels.toDF("node", "a"), "node")
            .join(labels.toDF("label", "b"), "label")
            .filter(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
            .coalesce(n_tasks)
        )
    return pass_labels


def _label_local_components(batches: Batches) -> Batches:
    """Label each node in a partition with the lowest-hashed node of its local component."""
    nonempty_batches = [batch for batch in batches if batch.num_rows]
    if not nonempty_batches:
        return
    a, b, a_hash, b_hash = (
        column.to_numpy() for column in pa.Table.from_batches(nonempty_batches).columns
    )
    nodes, first_indices, endpoints = np.unique(
        np.concatenate([a, b]), return_index=True, return_inverse=True
    )
    hash_order = np.argsort(np.concatenate([a_hash, b_hash])[first_indices])
    nodes = nodes[hash_order]
    endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
    yield pa.record_batch(
        {"node": nodes, "label": nodes[min_component_labels(len(nodes), endpoints)]}
    )


def min_component_labels(n_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component. Each ``endpoints`` column is an edge."""
    root = np.arange(n_nodes)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return root


def strongest_paths(
    edges: DataFrame,
    start_users: DataFrame,
    max_hops: int,
    block_size: int = LINK_BLOCK,
) -> DataFrame:
    """Find the users within ``max_hops`` of each start user: user_id, neighbor_id, hops, weight.

    ``hops`` is the shortest path length, and ``weight`` is the maximum product of edge weights,
    which must lie in (0, 1]. Paths are merged after every hop to prevent exponential growth.
    A user's incoming paths and outgoing edges are joined in tiles of ``block_size`` rows per side.
    """
    edges, start_users = run_concurrently(
        edges.sparkSession,
        partial(materialize, edges.select(*WEIGHT_KEY, "weight")),
        partial(materialize, start_users),
    )
    n_blocks = salt_bucket_count(count("*"), block_size).alias("n_blocks")
    fan_outs = materialize(edges.groupBy(col("user_id").alias("via")).agg(n_blocks))

    first_hops = edges.join(start_users, "user_id", "left_semi")
    reached = frontier = materialize(first_hops.withColumn("hops", lit(1)))
    for hops in range(2, max_hops + 1):
        paths = frontier.withColumnRenamed("neighbor_id", "via")
        fan_ins = paths.groupBy("via").agg(n_blocks.alias("n_lanes"))
        salt_counts = materialize(fan_ins.join(fan_outs, "via"))
        paths = paths.join(salt_counts, "via").withColumn(
            "lane", assign_salt("user_id", col("n_lanes"))
        )
        out_edges = edges.toDF("via", "neighbor_id", "link_weight").join(
            salt_counts, "via"
        )
        out_edges = out_edges.withColumn(
            "block", assign_salt("neighbor_id", col("n_blocks"))
        )
        n_partitions = max(map(fan_out_partitions, (edges, frontier)))
        frontier = (
            join_tiled(paths, out_edges, "via", n_partitions)
            .filter(col("user_id") != col("neighbor_id"))
            .select(
                *WEIGHT_KEY,
                lit(hops).alias("hops"),
                (col("weight") * col("link_weight")).alias("weight"),
            )
        )
        if hops < max_hops:
            frontier = materialize(_merge_paths(frontier))
        reached = reached.unionByName(frontier)
    return _merge_paths(reached)


def _merge_paths(paths: DataFrame) -> DataFrame:
    aggregates = [F.min("hops").alias("hops"), F.max("weight").alias("weight")]
    return paths.groupBy(WEIGHT_KEY).agg(*aggregates)

"""Tests for connected components and paths in the neighbour weight graph."""

import pytest

from reelkin.operators.graph import (
    find_user_components,
    get_mutual_edges,
    strongest_paths,
)
from reelkin.sources.tables import WEIGHTS_SCHEMA
from tests.helpers import as_dict, assert_close, make_df


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_finds_connected_components_in_long_chains_and_stars(spark, edges_per_task):
    chain_edges = [(node, node + 1) for node in range(-200, 400)]
    star_edges = [(leaf, 2**40) for leaf in range(1_000, 1_300)]
    isolated_edges = [(node, node + 1) for node in range(5_000, 5_040, 2)]
    edges_df = make_df(
        spark, chain_edges + star_edges + isolated_edges, "a bigint, b bigint"
    )

    components = as_dict(find_user_components(edges_df, edges_per_task), 1)

    assert components == (
        {
            node: (-200, 601, 1 if node in (-200, 400) else 2)
            for node in range(-200, 401)
        }
        | {leaf: (1_000, 301, 1) for leaf, _ in star_edges}
        | {2**40: (1_000, 301, 300)}
        | {node: (edge[0], 2, 1) for edge in isolated_edges for node in edge}
    )


def test_mutual_edges_exclude_one_way_weights(spark):
    weights_df = make_df(spark, [(1, 2, 0.9), (2, 1, 0.6), (2, 3, 0.9)], WEIGHTS_SCHEMA)
    assert [tuple(edge) for edge in get_mutual_edges(weights_df).collect()] == [(1, 2)]


def test_strongest_path_can_differ_from_shortest_path(spark):
    rows = [
        (1, 4, 0.55),
        (1, 2, 0.9),
        (2, 1, 1.0),
        (2, 3, 0.9),
        (3, 4, 0.9),
        (4, 5, 1.0),
    ]
    edges_df = make_df(spark, [*rows, (5, 6, 1.0), (6, 7, 1.0)], WEIGHTS_SCHEMA)

    paths_df = strongest_paths(
        edges_df, make_df(spark, [(1,), (9,)], "user_id bigint"), 3, block_size=1
    )

    expected = {2: (1, 0.9), 3: (2, 0.81), 4: (1, 0.729), 5: (2, 0.55), 6: (3, 0.55)}
    assert_close(
        as_dict(paths_df, 2), {(1, target): row for target, row in expected.items()}
    )

"""Tests for the community partitioning used in block-wise factorization."""

import numpy as np
import pytest
from reelkin.operators.communities import with_community
from tests.helpers import as_dict


def test_splits_oversized_community_evenly(spark):
    members_df = spark.range(2_000).selectExpr("id", "5 AS size")
    edges_df = members_df.filter("id > 0").selectExpr("id", "0 AS movie_id")

    sizes = as_dict(
        with_community(members_df, edges_df, max_size=1_000)
        .groupBy("community")
        .count(),
        1,
    )

    assert (
        sum(sizes.values()) == 2_000 and len(sizes) == 11 and max(sizes.values()) < 260
    )

"""Tests that corpus queries expressible in SQL return the same rows as their reference SQL."""

import pytest

from reelkin.llm import queries, queries_sql
from tests.helpers import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(queries_sql) if name.isupper()]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, getattr(queries_sql, name.upper()))
    assert expected.num_rows > 0
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)

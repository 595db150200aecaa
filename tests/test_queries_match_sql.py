"""Tests that queries with exact results match their SQL and Python reference implementations."""

import importlib
import importlib.util
from itertools import product

import pytest

from reelkin.plans.catalog import QUERIES
from tests.helpers import assert_same_rows, run_sql, started_together
from tests.plain_python import ReferenceQueries


def statement(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


CASES = list(product(["generated", "awkward"], filter(statement, QUERIES)))


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir):
    return {"generated": data_dir, "awkward": awkward_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_query_and_reference_sql(case):
        input_dir, name = folders[case[0]], case[1]
        return QUERIES[name](spark, input_dir).toArrow(), run_sql(
            input_dir, statement(name)
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.path == request.path
    ]
    with started_together(
        run_query_and_reference_sql, dict.fromkeys(selected_cases)
    ) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql_reference(results, case):
    actual, expected = results[case].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


def flatten_rows(rows) -> list[list]:
    """Flatten list values within each row and sort the rows by their first three values."""
    flattened = (
        [x for v in row for x in (v if isinstance(v, list) else [v])] for row in rows
    )
    return sorted(flattened, key=lambda row: row[:3])


@pytest.mark.parametrize(
    "case", [c for c in CASES if hasattr(ReferenceQueries, c[1])], ids="-".join
)
def test_query_matches_python_reference(results, folders, case):
    actual = flatten_rows(row.values() for row in results[case].result()[0].to_pylist())
    expected = flatten_rows(getattr(ReferenceQueries(folders[case[0]]), case[1])())
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert [
            pytest.approx(v, abs=1e-9) if isinstance(v, float) else v
            for v in actual_row
        ] == expected_row

"""Helpers for building test inputs, comparing results and querying datasets with DuckDB."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from reelkin.operators.matrix import RatingMatrix
from reelkin.sources.tables import PAIRS_SCHEMA, RATINGS_SCHEMA, TABLE_SCHEMAS
from tests.samples import BASE_TIMESTAMP

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema such as 'id bigint, name string'."""
    fields = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def to_rating_rows(ratings: dict) -> list[tuple]:
    """Convert ratings keyed by (user, movie) to rows of a ratings table."""
    return [(*pair, float(rating), BASE_TIMESTAMP) for pair, rating in ratings.items()]


def make_rating_matrix(
    spark: SparkSession, ratings: dict, holdout: Iterable[tuple] = ()
) -> RatingMatrix:
    """Build a ``RatingMatrix`` from ratings keyed by (user, movie)."""
    ratings_df = make_df(spark, to_rating_rows(ratings), RATINGS_SCHEMA)
    return RatingMatrix.of(ratings_df, make_df(spark, holdout, PAIRS_SCHEMA))


def write_parquet_rows(path: Path, rows: Iterable[tuple], schema: str) -> str:
    """Write tuples to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_data_dir(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        write_parquet_rows(data_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(data_dir)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


@contextmanager
def started_together(function, cases: Iterable) -> Iterator[dict[object, Future]]:
    """Run ``function`` on all cases concurrently, as small sequential Spark jobs leave cores idle."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(function, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def assert_close(actual: dict, expected: dict, tolerance: float = 1e-9) -> None:
    """Assert that keys are equal and values (numbers or tuples) match within ``tolerance``."""
    assert actual.keys() == expected.keys()
    for key, value in expected.items():
        assert actual[key] == pytest.approx(value, abs=tolerance), key


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a 1e-9 tolerance."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def as_dict(df: DataFrame, n_keys: int) -> dict:
    """Collect a dict mapping the first ``n_keys`` columns to the rest, unwrapping 1-tuples."""

    def unwrap(values: tuple):
        return values[0] if len(values) == 1 else tuple(values)

    rows = df.collect()
    mapping = {unwrap(row[:n_keys]): unwrap(row[n_keys:]) for row in rows}
    assert len(mapping) == len(rows), "a key occurs twice"
    return mapping


def read_text_lines(directory: str | Path) -> list[str]:
    """Read the lines of a directory's part files in file name order."""
    parts = sorted(Path(directory).glob("part-*"))
    return [line for part in parts for line in part.read_text().splitlines()]


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    sort_keys = {}
    for name, column in zip(table.column_names, table.columns):
        if not pa.types.is_list(column.type):
            sort_keys[name] = column
        elif pa.types.is_integer(column.type.value_type):
            sort_keys[name] = pa.array(map(str, column.to_pylist()), pa.string())
    names = sorted(
        sort_keys, key=lambda name: pa.types.is_floating(sort_keys[name].type)
    )
    return table.take(
        pc.sort_indices(pa.table(sort_keys), [(name, "ascending") for name in names])
    )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name}"
    if pa.types.is_list(expected.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        actual, expected = actual.flatten(), expected.flatten()
    if pa.types.is_timestamp(expected.type):
        expected = expected.cast(actual.type)
    assert actual.type == expected.type, f"type of {name}"
    if pa.types.is_floating(expected.type):
        values = (
            column.to_numpy(zero_copy_only=False) for column in (actual, expected)
        )
        np.testing.assert_allclose(*values, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        assert actual.equals(expected), f"values of {name}"

"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.queries.expected import load_expected_sql


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, optionally selecting only `columns`."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(sql))


def expected_rows(data_dir: Path, query_name: str) -> list[dict]:
    return run_sql(data_dir, load_expected_sql(query_name)).to_pylist()


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, with a small relative tolerance for doubles."""
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    actual_rows, reference_rows = (
        sort_rows(zip(*t.to_pydict().values())) for t in (df.toArrow(), expected)
    )
    assert len(actual_rows) == len(reference_rows)
    for row, reference_row in zip(actual_rows, reference_rows):
        if row != reference_row:
            assert row == tuple(_approx_if_float(value) for value in reference_row)


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value

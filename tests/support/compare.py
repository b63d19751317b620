"""Helpers for comparing Spark results with DuckDB results or with each other."""

from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from parcelproof.plain_sql import build_standalone_sql
from parcelproof.sources.schemas import INPUT_TABLES


def connect_duckdb(input_dir) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the input tables in ``input_dir`` registered as views."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
    return connection


def run_reference_sql(input_dir, name: str) -> pa.Table:
    """Run one of the library's standalone SQL queries in DuckDB and return the result."""
    return connect_duckdb(input_dir).sql(build_standalone_sql(name)).to_arrow_table()


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    return _to_arrow(table).to_pylist()


def index_by_key(table: DataFrame | pa.Table, key: str = "tracking_id") -> dict:
    """Index rows by a key column, asserting that the key is unique."""
    rows = to_records(table)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def format_values(row: dict, columns: str) -> str:
    """Format the given columns of a row as space-separated text, preserving decimal scale."""
    return " ".join(str(row[column]) for column in columns.split())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, counting duplicates and ignoring row order."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    extra = list(actual_rows - expected_rows)[:3]
    missing = list(expected_rows - actual_rows)[:3]
    assert not extra and not missing, f"surplus {extra}, missing {missing}"


def run_concurrently(func: Callable, items: Iterable) -> dict[object, Future]:
    """Run slow, independent calls in threads. Each future holds one test's result or error."""
    with ThreadPoolExecutor(5) as pool:
        return {item: pool.submit(func, item) for item in items}


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(
        tuple(
            round(value, 9) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )

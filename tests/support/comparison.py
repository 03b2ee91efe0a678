"""Helpers for querying a dataset with DuckDB and comparing the results with Spark's."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa

from lotline.model.tables import TABLES

DATASET_TABLES = (
    "property_feed",
    "feed_files",
    "property_changes",
    *(f"stored_{table.name}" for table in TABLES),
)


def connect(data_dir: str | Path):
    """Open a DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in DATASET_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def execute_sql(connection, sql: str) -> pa.Table:
    return pa.table(connection.sql(sql))


def query_dataset(data_dir: str | Path, sql: str) -> pa.Table:
    with connect(data_dir) as connection:
        return execute_sql(connection, sql)


def has_order_by(sql: str) -> bool:
    """Return whether the statement ends with a top-level ORDER BY clause."""
    return bool(re.search(r"\sORDER BY[^()]*(?:\(\*\)[^()]*)?\n\)?\Z", sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that rows are equal, matching columns by name. Only floats use a tolerance."""
    columns = actual.column_names
    assert sorted(columns) == sorted(expected.column_names), (
        columns,
        expected.column_names,
    )
    actual_rows, expected_rows = (
        _rows(table, columns, ordered) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _rows(table: pa.Table, columns: list[str], ordered: bool) -> list[tuple]:
    rows = list(zip(*(table[name].to_pylist() for name in columns), strict=True))
    return rows if ordered else sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other

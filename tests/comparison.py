"""Helpers for comparing Spark results with DuckDB and plain Python reference results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from scorebook.sources.schemas import TABLE_SCHEMAS


def create_duckdb_connection(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows, ignoring order and allowing for floating-point error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual: pa.Table, folder: str | Path, query: str) -> None:
    """Assert that ``actual`` has the same columns and rows as ``query`` run in DuckDB on the tables in ``folder``."""
    with create_duckdb_connection(folder) as connection:
        expected = connection.sql(query)
        assert actual.column_names == expected.columns
        assert_same_rows(arrow_to_tuples(actual), expected.fetchall())


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted and type(got) is type(wanted)


def _sort_key(row: tuple) -> list[str]:
    normalized = (
        value.astimezone(UTC) if isinstance(value, datetime) else value for value in row
    )
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value)
        for value in normalized
    ]

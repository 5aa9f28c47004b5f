"""Helpers for running the reference SQL in DuckDB and comparing results regardless of row order."""

import math
import os
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from threadtone.sources.tables import SCHEMAS, table_path
from threadtone.sql_statements import statement


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table present in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
    return connection


def register_loaded_comments(
    connection: duckdb.DuckDBPyConnection,
) -> duckdb.DuckDBPyConnection:
    """Replace the ``comment_records`` view with only the comments that loading all runs would store."""
    connection.execute(f"CREATE TABLE chosen AS {statement('comments_of_all_runs')}")
    connection.execute("CREATE OR REPLACE VIEW comment_records AS SELECT * FROM chosen")
    return connection


def run_sql(connection: duckdb.DuckDBPyConnection, sql: str) -> pa.Table:
    return pa.table(connection.sql(sql))


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the library's named SQL statement in DuckDB and return the result."""
    return run_sql(connect(data_dir), statement(name))


def as_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts, with timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {
            name: value.astimezone(UTC) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in table.to_pylist()
    ]


def as_tuples(result: DataFrame, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    rows = (tuple(row.values()) for row in as_dicts(result.select(*columns or "*")))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def index_by_key(result: DataFrame | pa.Table, *keys: str) -> dict[tuple, dict]:
    """Index the rows by the given key columns, asserting that the key is unique."""
    rows = as_dicts(result)
    rows_by_key = {tuple(row[key] for key in keys): row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def _non_float_key(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _float_values_by_key(rows: list[dict]) -> list[tuple[str, list[float]]]:
    return sorted(
        (_non_float_key(row), [v for v in row.values() if isinstance(v, float)])
        for row in rows
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    assert _column_types(tables[0]) == _column_types(tables[1])
    actual_rows, expected_rows = map(as_dicts, tables)
    actual_counts, expected_counts = (
        Counter(map(_non_float_key, rows)) for rows in (actual_rows, expected_rows)
    )
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected and not missing
    ), f"surplus rows: {unexpected}; missing rows: {missing}"
    for (row, actual_floats), (_, expected_floats) in zip(
        _float_values_by_key(actual_rows), _float_values_by_key(expected_rows)
    ):
        pairs = zip(actual_floats, expected_floats, strict=True)
        assert all(
            math.isclose(*pair, abs_tol=1e-12) for pair in pairs
        ), f"{row}: {actual_floats} != {expected_floats}"


def get_file_mtimes(directory: str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for asserting that an operation wrote nothing."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }

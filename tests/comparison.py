"""Helpers for comparing Spark results with each other and with the queries' SQL definitions."""

from __future__ import annotations

import io
import json
import math
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from arrival_stability.queries.definitions import load_sql_definition


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_matches_definition(
    result: DataFrame,
    query_name: str,
    folder: str,
    ignored_columns: tuple[str, ...] = (),
) -> None:
    """Assert that the result, excluding `ignored_columns`, has the same schema and rows as the SQL definition."""
    actual = result.toArrow().drop_columns(list(ignored_columns))
    expected = run_sql(folder, load_sql_definition(query_name))
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual, expected)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal rows, including duplicates, ignoring row order, floating-point error and JSON formatting."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns), strict=True
    ):
        mismatches = {
            name: pair
            for name, *pair in zip(columns, actual_row, expected_row, strict=True)
            if not _values_equal(*pair)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def physical_plan(result: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        result.explain(mode)
    return output.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition(",")[0]) for field in table.schema]


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    values = [
        [_normalize_value(name, value) for value in table[name].to_pylist()]
        for name in columns
    ]
    return sorted(
        zip(*values, strict=True), key=lambda row: [_sort_key(value) for value in row]
    )


def _normalize_value(column: str, value):
    if isinstance(value, datetime):
        return round(value.timestamp() * 1e6)
    if column == "raw_departure_json" and value:
        try:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        except ValueError:
            return value
    return value


def _sort_key(value) -> str:
    return f"{value + 0.0:.6f}" if isinstance(value, float) else repr(value)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected

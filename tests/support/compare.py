"""Compare Spark results with independently computed reference results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shiplens.definitions import build_definition_sql
from shiplens.sources.schemas import SCHEMAS


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries, with naive UTC timestamps regardless of the system time zone."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        {name: _strip_timezone(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, preserving their order."""
    return [tuple(record.values()) for record in records(table)]


def query_duckdb(source_dir: str | Path, sql: str, **views: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``source_dir``.

    Each keyword argument registers a SQL definition as a view: ``view_name="definition_name"``.
    """
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        for view, name in views.items():
            connection.sql(build_definition_sql(name)).create_view(view)
        return connection.sql(sql).to_arrow_table()


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, with a relative or absolute tolerance for floats."""
    actual_rows = sorted(rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        is_match = len(got) == len(want) and all(
            _values_match(*pair, tolerance) for pair in zip(got, want)
        )
        assert is_match, f"{actual.columns}\n   found {got}\nexpected {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_reference_sql(
    actual: DataFrame, name: str, source_dir: str | Path
) -> None:
    """Assert that columns and rows match the SQL definition ``name`` run against ``source_dir``."""
    expected = query_duckdb(source_dir, build_definition_sql(name))
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, rows(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if type(actual) is not type(expected):
        return False
    if isinstance(actual, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected

"""Compare Spark, DuckDB and plain Python results, ignoring row order."""

import contextlib
import datetime as dt
import io
import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.schema import INPUT_TABLE_SCHEMAS


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for name in INPUT_TABLE_SCHEMAS:
        path = Path(tables_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql(tables_dir: str, statement: str) -> pa.Table:
    with connect_duckdb(tables_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples in deterministic order, with timestamps converted to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted((tuple(map(_normalise_value, row)) for row in result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, tables_dir: str, statement: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(tables_dir, statement)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute a plan without joins and return the row count of each shuffle, in execution order."""
    df.collect()
    counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_physical_plan(df)
    )
    return [int(float(count)) for count in reversed(counts)]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalise_value(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.11e}" for value in row if isinstance(value, float)
    ]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b

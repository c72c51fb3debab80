"""Shared test helpers for writing input tables, querying DuckDB and comparing rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varietal.sources.tables import SCHEMAS


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each named input table to Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with connect(data_dir) as connection:
        return pa.table(connection.sql(sql))


def to_tuples(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Convert rows to tuples of Python values, preserving their order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, with an absolute or relative tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _is_close(
            row, expected_row, tolerance
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert that `df` has the same column names and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected, tolerance)


def physical_plan(df: DataFrame) -> str:
    """Return Spark's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]

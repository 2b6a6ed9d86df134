"""Helpers for comparing Spark results with DuckDB results, or each other, as multisets of rows."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sluicebox.crosscheck import with_trip_layers


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.read_parquet(str(files)).create_view(table.stem)
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a self-contained SQL statement against the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).to_arrow_table()


def answer(data_dir: str, statement: str, **results: DataFrame | pa.Table) -> pa.Table:
    """Run a SQL statement that can reference the shared trip layers and the named Spark results."""
    with connect_duckdb(data_dir) as connection:
        for name, result in results.items():
            connection.register(name, to_arrow_table(result))
        return connection.sql(with_trip_layers(statement)).to_arrow_table()


def query_rows(
    data_dir: str, statement: str, **results: DataFrame | pa.Table
) -> list[tuple]:
    """Run a SQL statement with ``answer`` and return the rows as tuples."""
    return collect_rows(answer(data_dir, statement, **results))


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps and all columns nullable."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return list(
        zip(
            *(column.to_pylist() for column in to_arrow_table(result).columns),
            strict=True,
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match. Floats use a 1e-9 tolerance; NaN equals NaN."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert row == expected_row or all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def corrupt_files(uris: Iterable[str]) -> None:
    """Overwrite files with zeros so that any job that reads one fails."""
    files = [Path(unquote(urlparse(uri).path)) for uri in uris]
    assert files
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "list" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _sort_key(row: tuple) -> list[tuple]:
    return [_rank(value) for value in row]


def _rank(value: float | str | date | list | None) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted

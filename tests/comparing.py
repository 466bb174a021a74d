"""Compare a Spark result with the result of a DuckDB query over the same files."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from playtally.sources.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each telemetry table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns, then rounded floats, so rounding errors don't alter order."""
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        floats = [value for value, is_float in zip(row, float_mask) if is_float]
        rounded = [f"{value:.6g}" if value else repr(value is None) for value in floats]
        return exact, rounded

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows are equal, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that ``result_df`` matches a DuckDB query over ``data_dir``; return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(result_df.toArrow(), expected)
    return expected.num_rows


def answer(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query over the tables in ``data_dir`` and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pandas()

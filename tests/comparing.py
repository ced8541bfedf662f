"""Helpers for comparing Spark results with DuckDB and inspecting Spark query plans."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC).isoformat()
    if isinstance(value, dict):
        return {key: _normalize_value(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return value


def _sort_key(row: dict) -> list[str]:
    return [
        f"{value:.9g}" if isinstance(value, float) else repr(value)
        for value in row.values()
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-8)
    return left == right


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the DuckDB query, in any row order, with float tolerance."""
    expected_table = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert result_df.columns == expected_table.column_names
    actual, expected = (
        sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)
        for table in (result_df.toArrow(), expected_table)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"\n{actual_row}\nis not\n{expected_row}"
    assert len(actual) == len(expected)


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()

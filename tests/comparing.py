"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from citeshelf.plans.definitions import build_report_sql
from citeshelf.sources import schemas


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in [*schemas.INPUT_SCHEMAS, "org_chart"]:
        path = Path(data_dir) / f"{table_name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def run_reference_sql(data_dir: Path, report_name: str) -> list[dict]:
    return (
        connect_duckdb(data_dir)
        .sql(build_report_sql(report_name))
        .to_arrow_table()
        .to_pylist()
    )


def _normalize_value(column: str, value: object) -> object:
    if column == "authorships_json" and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, float):
        return round(value, 11)
    return tuple(value) if isinstance(value, list) else value


def _to_row_multiset(table: pa.Table) -> Counter:
    return Counter(
        tuple(_normalize_value(*cell) for cell in row.items())
        for row in table.to_pylist()
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same column names, order and types, and the same rows in any order."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = _to_row_multiset(actual)
    expected_rows = _to_row_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def assert_matches_sql(result: DataFrame, data_dir: Path, report_name: str) -> None:
    assert_same_table(
        result.toArrow(),
        connect_duckdb(data_dir).sql(build_report_sql(report_name)).to_arrow_table(),
    )


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples sorted in ascending order, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    return in_order((result.select(*columns) if columns else result).collect())

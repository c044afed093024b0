"""Helpers for comparing Spark results with DuckDB query results."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def schema_string(table: pa.Table) -> str:
    return ", ".join(f"{field.name} {_type_name(field.type)}" for field in table.schema)


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_keys = [
        field.name
        for field in table.schema
        if not _type_name(field.type).startswith(("list", "double"))
    ]
    return sort_table(table, *sort_keys).to_pylist()


def sort_table(table: pa.Table, *keys: str) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in keys])


def _as_utc(timestamp: datetime) -> datetime:
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def is_close(left, right, tolerance: float) -> bool:
    """Compare two values, treating NaNs as equal. With zero tolerance, 0.0 and -0.0 are distinct."""
    if isinstance(left, float) and isinstance(right, float):
        if tolerance == 0 or math.isnan(left):
            return left.hex() == right.hex()
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, datetime) and isinstance(right, datetime):
        return _as_utc(left) == _as_utc(right)
    return left == right


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 0.0
) -> None:
    """Assert that two tables have the same schema and rows, ignoring row order."""
    assert schema_string(actual) == schema_string(
        expected
    ), f"{schema_string(actual)} is not {schema_string(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert is_close(
            list(row.values()), list(expected_row.values()), tolerance
        ), f"{row} is not {expected_row}"

"""Helpers for order-insensitive result comparison and for running reference SQL in DuckDB."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from codestrata import specifications
from codestrata.schemas import EXPORT_SCHEMAS


def run_reference_sql(name: str, source_dir: str) -> pa.Table:
    """Run a job's reference SQL against the exports in ``source_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for export in EXPORT_SCHEMAS:
            path = Path(source_dir, f"{export}.parquet")
            if path.exists():
                conn.execute(
                    f"CREATE VIEW {export} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return conn.sql(specifications.statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = (
        [_normalize_timezone(value) for value in row.values()]
        for row in table.to_pylist()
    )
    return sorted(rows, key=lambda row: repr(_mask_floats(row)))


def _normalize_timezone(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _mask_floats(value):
    if isinstance(value, list):
        return [_mask_floats(item) for item in value]
    return None if isinstance(value, float) else value


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return type(left) is type(right) and left == right

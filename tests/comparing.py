"""Helpers for comparing Spark results against reference DuckDB queries."""

from __future__ import annotations

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "raw_patient_events",
    "raw_event_loads",
    "treatment_csv",
    "treatment_uploads",
    "patient_topic",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def rows_of(table: pa.Table | DataFrame) -> list[tuple[Any, ...]]:
    """Return rows as tuples, sorted by non-float values so rounding can't affect the order."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `result` matches the query's column names, types and rows, ignoring row order."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(expected), (
        _columns(actual),
        _columns(expected),
    )
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _format_type(field.type)) for field in table.schema]


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _values_match(actual: Any, wanted: Any) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return actual == wanted

"""Shared test helpers."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer.sources.tables import SCHEMAS

# Make Spark plan joins on small test tables as it would on large ones.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


def data_dir(name: str) -> str:
    """Return the path of a pre-generated test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def january_timestamp(day: int, hour: int = 0) -> datetime:
    """Return a UTC timestamp in January 2025."""
    return datetime(2025, 1, day, hour, tzinfo=UTC)


def write_rows(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql).arrow())


def collect_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dictionary by key, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {
        tuple(row[k] for k in key_cols) if len(key_cols) > 1 else row[key_cols[0]]: row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame approximately equals the expected rows, ignoring row order."""
    for row, expected_row in zip(sorted(df.collect()), sorted(expected), strict=True):
        assert list(row) == [
            pytest.approx(value) for value in expected_row
        ], f"{row}\n{expected_row}"


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-7,
) -> None:
    """Assert that two tables match, ignoring row order and comparing doubles by relative tolerance.

    The tolerance is relative even for tiny values such as risks. A small absolute tolerance allows
    for rounding error against an exact 0, but only in arrays and in columns of ordinary magnitude.
    """
    tables = [
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert (
        tables[0].num_rows == tables[1].num_rows
    ), f"{[t.num_rows for t in tables]} rows"
    actual_rows, expected_rows = (
        sorted(map(_normalize_row, table.to_pylist()), key=_sort_key)
        for table in tables
    )
    abs_tols = [_absolute_tolerance(column) for column in zip(*expected_rows)]
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _is_close(a, b, tolerance, abs_tol)
            for a, b, abs_tol in zip(actual_row, expected_row, abs_tols)
        )
        assert rows_match, f"{tables[0].column_names}:\n{actual_row}\n{expected_row}"


def _normalize_row(row: dict) -> list:
    return [
        _to_utc_string(value) if isinstance(value, datetime) else value
        for value in row.values()
    ]


def _to_utc_string(timestamp: datetime) -> str:
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC).astimezone(UTC).isoformat()


def _sort_key(row: list) -> tuple:
    return [str(v) for v in row if _is_exact(v)], [
        f"{v:.6e}" for v in row if isinstance(v, float)
    ]


def _is_exact(value: object) -> bool:
    return not isinstance(value, float | list)


def _absolute_tolerance(column: Sequence) -> float:
    magnitudes = sorted(
        abs(v) for v in column if isinstance(v, float) and v and math.isfinite(v)
    )
    return 1e-12 if magnitudes and magnitudes[len(magnitudes) // 2] > 1e-3 else 0.0


def _is_close(a: object, b: object, tolerance: float, abs_tol: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance, 1e-12) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=abs_tol)
    return a == b

"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from loadbay.sources.datasets import DATASETS, get_dataset_path


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each dataset present in ``data_dir``."""
    connection = duckdb.connect()
    for name in DATASETS:
        path = Path(get_dataset_path(data_dir, name))
        if path.exists():
            parquet_path = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{parquet_path}')"
            )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples via Arrow, which leaves timezone-naive timestamps unchanged."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    actual_counts = _to_row_counter(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = _to_row_counter(expected)
    missing = expected_counts - actual_counts
    unexpected = actual_counts - expected_counts
    assert not missing and not unexpected, (
        f"{missing.total()} rows missing, such as {list(missing)[:3]}; "
        f"{unexpected.total()} rows too many, such as {list(unexpected)[:3]}"
    )


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    result = connection.execute(sql)
    assert df.columns == [column[0] for column in result.description]
    assert_same_rows(df, result.fetchall())


def _to_row_counter(rows: Iterable[tuple]) -> Counter:
    return Counter(_normalize_value(row) for row in rows)


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item) for item in value)
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value

"""Helpers for building small test inputs: DataFrames, Parquet files and raw text files."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, lit

from loadbay.definitions import PURCHASES_SCHEMA

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(8,3)": pa.decimal128(8, 3),
    "decimal(38,18)": pa.decimal128(38, 18),
}

PURCHASE_HEADER = ",".join(PURCHASES_SCHEMA.names)

_DEFAULT_RAW_RECORD = dict(
    zip(
        PURCHASES_SCHEMA.names,
        ("501", "A", "mug", "2", "3/12/2023 2:30", "1.5", "7", "UK"),
    )
)
_DEFAULT_TYPED_ROW = {
    **_DEFAULT_RAW_RECORD,
    "quantity": 2,
    "invoice_date": datetime(2023, 3, 12, 2, 30),
    "unit_price": Decimal("1.5"),
}


def record(**overrides: str | None) -> tuple:
    """Build a raw purchase record. The defaults are valid, with a timestamp in New York's daylight saving gap."""
    return tuple({**_DEFAULT_RAW_RECORD, **overrides}.values())


def make_purchase(**overrides: object) -> tuple:
    """Build the typed equivalent of ``record()``."""
    return tuple({**_DEFAULT_TYPED_ROW, **overrides}.values())


def make_purchase_csv(*records: tuple) -> str:
    """Serialize purchase records as CSV. Nulls become unquoted empty fields and all strings are quoted."""

    def quote_field(value: str | None) -> str:
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    return (
        "\n".join(
            [
                PURCHASE_HEADER,
                *(",".join(map(quote_field, fields)) for fields in records),
            ]
        )
        + "\n"
    )


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    columns = [column.split(" ") for column in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet(path: Path, schema: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_files(output_dir: Path, files: Mapping[str | int, str]) -> Path:
    """Write text files without newline translation. An integer key maps to ``file_id=<key>/part.csv``."""
    for name, content in files.items():
        path = output_dir / (
            f"file_id={name}/part.csv" if isinstance(name, int) else name
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return output_dir


def append_failing_task(df: DataFrame) -> DataFrame:
    """Return ``df`` with an extra final partition whose task always fails."""
    failing_df = df.sparkSession.range(0, 1, numPartitions=1).where(
        assert_true(col("id") < 0).isNull()
    )
    return df.union(
        failing_df.select(*(lit(None).cast(field.dataType) for field in df.schema))
    )


class SimulatedCrash(BaseException):
    """A simulated process crash that bypasses ``except Exception`` cleanup handlers."""


def crash_at_each_statement(
    spark: SparkSession,
) -> Iterator[tuple[int, AbstractContextManager]]:
    """Yield ``(step, context)`` pairs that crash at each successive mutating SQL statement, until a block completes."""
    original_sql, completed_steps = spark.sql, []

    @contextmanager
    def crash_after(max_mutations: int) -> Iterator[None]:
        mutation_counter = itertools.count()

        def patched_sql(statement: str, **kwargs: object) -> DataFrame:
            if (
                not statement.startswith(("DESCRIBE", "SHOW"))
                and next(mutation_counter) >= max_mutations
            ):
                raise SimulatedCrash
            return original_sql(statement, **kwargs)

        with patch.object(spark, "sql", patched_sql):
            try:
                yield
                completed_steps.append(max_mutations)
            except SimulatedCrash:
                pass

    for step in itertools.takewhile(lambda _: not completed_steps, itertools.count()):
        yield step, crash_after(step)

"""Materialize intermediate results in the shared folder and collect their size metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr, from_json, inline, lit
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from loadbay.functions.sql_text import quote_name
from loadbay.runtime import (
    Location,
    fresh_folder,
    get_shared_folder,
    join_path,
    generate_unique_name,
)

log = logging.getLogger(__name__)

_BYTES_PER_VALUE = 16

# Dictionary encoding dominates the cost of writing Parquet. Level 1 zstd compresses nearly as well.
_FAST_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame and the metrics collected while writing it.

    The data survives executor loss. ``path`` is set if it is stored as Parquet.
    """

    rows: DataFrame
    n_rows: int
    n_bytes: int
    figures: Mapping[str, Any]
    path: str | None = None

    def select(self, *columns: Column | str) -> Snapshot:
        """Return a projection of the snapshot. It reuses the size estimate, so it must not widen the rows."""
        return replace(self, rows=self.rows.select(*columns))

    def renamed(self, **new_names: str) -> Snapshot:
        """Return the snapshot with the given columns renamed."""
        return replace(self, rows=self.rows.withColumnsRenamed(new_names))


def run_with_metrics(
    rows: DataFrame, action: Callable[[DataFrame], Any], **figures: Column
) -> dict:
    """Run ``action`` on ``rows`` and return ``n_rows`` and the metrics in ``figures``, without a second scan."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in figures.items()]
    action(rows.observe(observation, count("*").alias("n_rows"), *metric_exprs))
    return observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def create_snapshot(rows: DataFrame, **figures: Column) -> Snapshot:
    """Materialize the DataFrame, collecting its size and any aggregate metrics in ``figures``."""
    checkpoints = []
    metrics = run_with_metrics(
        rows,
        lambda df: checkpoints.append(materialize(df)),
        n_bytes=_estimate_size_bytes(rows),
        **figures,
    )
    return Snapshot(checkpoints[0], metrics["n_rows"], metrics["n_bytes"] or 0, metrics)


def materialize_parquet(
    rows: DataFrame, name: str, partition_by: str | None = None
) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so readers benefit from column and partition pruning."""
    path = fresh_folder(rows.sparkSession, name)
    rows.write.options(**_FAST_PARQUET_OPTIONS).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_report(
    rows: DataFrame, name: str, report_dir: Location | None = None, **figures: Column
) -> Snapshot:
    """Write a job report as Parquet to a new directory under ``report_dir``, or the shared folder by default."""
    spark = rows.sparkSession
    path = (
        join_path(report_dir, generate_unique_name(name))
        if report_dir
        else fresh_folder(spark, name)
    )
    metrics = run_with_metrics(
        rows,
        lambda df: df.write.parquet(path),
        n_bytes=_estimate_size_bytes(rows),
        **figures,
    )
    log.info("%s: %d rows in %s", name, metrics["n_rows"], path)
    report_df = spark.read.schema(rows.schema).parquet(path)
    return Snapshot(
        report_df, metrics["n_rows"], metrics["n_bytes"] or 0, metrics, path
    )


def create_metrics_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from metrics a job has already collected. Omitted fields are null."""
    rows_array = from_json(
        lit(json.dumps(list(rows), default=str)), ArrayType(StructType.fromDDL(schema))
    )
    return spark.range(0, 1, numPartitions=1).select(inline(rows_array))


def _estimate_size_bytes(rows: DataFrame) -> Column:
    """Build an aggregate that estimates in-memory size, which compressed file sizes would understate."""
    length_exprs = [
        f"coalesce(octet_length(CAST({quote_name(field.name)} AS STRING)), 0)"
        for field in rows.schema
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        )
    ]
    return expr(
        f"sum({' + '.join([f'{_BYTES_PER_VALUE * len(rows.columns)}L', *length_exprs])})"
    )

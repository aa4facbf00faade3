"""Row-level transformations: projections, derived columns, audit timestamps and missing-value filters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, current_timestamp, inline, lit, struct

from loadbay.functions.missing import (
    MISSING_MARKERS,
    is_non_empty,
    is_incomplete,
    null_if_missing,
)
from loadbay.functions.sql_text import quoted_col


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order. Names are treated literally, as they appear in file headers."""
    return df.select(*(quoted_col(name) for name in columns))


def derive_once(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Add expensive columns, given as Columns or SQL expressions, so a later filter does not re-evaluate them.

    With ``withColumns``, Catalyst inlines the expression into the filter and evaluates it again
    for the output. Filters are not pushed down through a generator, so this single-row generator
    evaluates each expression once, in the same stage and without a shuffle.
    """
    exprs = (
        (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in columns.items()
    )
    return df.select("*", inline(array(struct(*exprs))))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has so few splits that most cores would be idle.

    Intended for expensive processing of small, highly compressed files. Large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def markers_to_nulls(
    df: DataFrame, columns: Sequence[str], markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value markers with null in the given string columns."""
    return df.withColumns({name: null_if_missing(name, markers) for name in columns})


def drop_incomplete(
    df: DataFrame, columns: Sequence[str], markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Drop rows where any of the given string columns is null or a missing-value marker."""
    return df.where(~is_incomplete(columns, markers))


def filter_non_empty(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all the given string columns are non-null and non-empty."""
    for name in columns:
        df = df.where(is_non_empty(name))
    return df


def add_run_timestamp(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add ``insert_date`` as a literal, so every later action sees the same timestamp.

    ``run_time`` defaults to now. A naive value is treated as UTC for consistency across machines.
    """
    timestamp = run_time or datetime.now(timezone.utc)
    if timestamp.tzinfo is None:
        timestamp = timestamp.replace(tzinfo=timezone.utc)
    return df.withColumn("insert_date", lit(timestamp))


def add_query_timestamp(df: DataFrame) -> DataFrame:
    """Add ``insert_date`` as the start time of the query that evaluates the DataFrame."""
    return df.withColumn("insert_date", current_timestamp())

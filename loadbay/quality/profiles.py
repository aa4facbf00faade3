"""Data profiling for any table, mostly on string columns. Each profile takes one scan, regardless of column count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    rtrim,
    struct,
    when,
)

from loadbay.definitions import TableSchema
from loadbay.functions.missing import is_incomplete, is_missing
from loadbay.functions.sql_text import quoted_col
from loadbay.functions.values import total
from loadbay.operators.ordering import top_n_rows
from loadbay.operators.snapshots import create_metrics_df


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with ``total_rows``, which is 0 for an empty input."""
    return df.agg(count("*").alias("total_rows"))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows with a ``row_no``, nulls last. Order by every column for a deterministic result."""
    return top_n_rows(
        df, [quoted_col(name).asc_nulls_last() for name in order_by], n, "row_no"
    )


def null_counts(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls and missing values (nulls plus missing-value markers) per dataset and column."""

    def build_null_stats(name: str) -> Column:
        return _build_struct(
            column_name=lit(name),
            n_rows=count("*"),
            null_count=count("*") - count(quoted_col(name)),
            missing_count=count_if(is_missing(name)),
        )

    return _aggregate_per_dataset(
        {
            dataset: (df, map(build_null_stats, df.columns))
            for dataset, df in datasets.items()
        }
    )


def shape_report(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Count each dataset's rows and columns before (``raw``) and after (``cleaned``) dropping incomplete records."""

    def build_stage_stats(names: Sequence[str]) -> list[Column]:
        counts = {"raw": count("*"), "cleaned": count_if(~is_incomplete(names))}
        return [
            _build_struct(stage=lit(stage), n_rows=n_rows, n_columns=lit(len(names)))
            for stage, n_rows in counts.items()
        ]

    return _aggregate_per_dataset(
        {
            dataset: (df, build_stage_stats(df.columns))
            for dataset, df in datasets.items()
        }
    )


def typed_profile(df: DataFrame) -> DataFrame:
    """Profile each column of a typed table: ``sql_type``, ``n_rows``, ``n_values`` and an exact ``n_distinct``."""

    def cast_to_string(name: str, sql_type: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so both count as one distinct value.
        return (
            quoted_col(name) + 0.0 if sql_type == "double" else quoted_col(name)
        ).cast("string")

    cells = df.select(
        posexplode(array(*(cast_to_string(*column) for column in df.dtypes))).alias(
            "at", "value"
        )
    )
    value_counts = cells.groupBy("at", "value").agg(count("*").alias("n"))
    # Add a placeholder row per column so that every column is profiled even if the table is empty.
    placeholders = create_metrics_df(
        df.sparkSession, [{"at": index} for index in range(len(df.columns))], "at int"
    )
    grouped_counts = value_counts.unionByName(
        placeholders, allowMissingColumns=True
    ).groupBy("at")
    names, sql_types = (get(lit(list(values)), "at") for values in zip(*df.dtypes))
    return grouped_counts.agg(
        names.alias("column_name"),
        sql_types.alias("sql_type"),
        total("n").alias("n_rows"),
        total(when(col("value").isNotNull(), col("n"))).alias("n_values"),
        count("value").alias("n_distinct"),
    ).drop("at")


def column_profile(df: DataFrame) -> DataFrame:
    """Compute exact non-null and distinct counts, min and max length, and the most frequent value per column.

    Frequency ties are broken by the smallest value. Empty strings count as values; nulls do not.
    """
    unpivoted_df = df.unpivot(
        [], [quoted_col(name) for name in df.columns], "column_name", "value"
    )
    value_counts = unpivoted_df.groupBy("column_name", "value").agg(
        count("value").alias("n")
    )
    is_not_null = col("value").isNotNull()
    # Add a placeholder row per column so that every column is profiled even if the table is empty.
    placeholder_rows = [{"column_name": name} for name in df.columns]
    placeholders = create_metrics_df(
        df.sparkSession, placeholder_rows, "column_name string, value string, n bigint"
    )
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(
            total("n").alias("n_values"),
            count("value").alias("n_distinct"),
            F.min(F.length("value")).alias("min_length"),
            F.max(F.length("value")).alias("max_length"),
            F.min(
                when(is_not_null, struct((-col("n")).alias("minus_n"), "value"))
            ).alias("top"),
        )
        .withColumns({"top_value": col("top.value"), "top_count": -col("top.minus_n")})
        .drop("top")
    )


def text_length_report(
    records: DataFrame, schemas: Mapping[str, TableSchema]
) -> DataFrame:
    """Count the values that fit, would be truncated or would be rejected, for each length limit in each schema."""

    def build_length_stats(schema_name: str, name: str, limit: int) -> Column:
        length = F.length(name)
        trimmed_length = F.length(rtrim(name))
        return _build_struct(
            definition_name=lit(schema_name),
            column_name=lit(name),
            length_limit=lit(limit),
            n_within=count_if(length <= limit),
            n_cut=count_if((length > limit) & (trimmed_length <= limit)),
            n_too_long=count_if(trimmed_length > limit),
            longest=F.max(length),
        )

    length_stats = [
        build_length_stats(schema_name, field.name, field.length)
        for schema_name, table_schema in schemas.items()
        for field in table_schema.fields
        if field.length is not None
    ]
    return _aggregate_to_rows(records, length_stats)


def _build_struct(**columns: Column) -> Column:
    return struct(*(column.alias(name) for name, column in columns.items()))


def _aggregate_to_rows(df: DataFrame, agg_structs) -> DataFrame:
    """Compute all aggregates in a single pass, returning one row per struct."""
    return df.agg(array(*agg_structs).alias("outputs")).select(inline("outputs"))


def _aggregate_per_dataset(aggregations: Mapping[str, tuple]) -> DataFrame:
    reports = (
        _aggregate_to_rows(df, agg_structs).select(lit(dataset).alias("dataset"), "*")
        for dataset, (df, agg_structs) in aggregations.items()
    )
    return reduce(DataFrame.unionByName, reports)

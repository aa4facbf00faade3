"""Clean purchase files with varying schemas. Columns are resolved by name, and each file keeps its own header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    exists,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    transform,
    when,
)

from loadbay.functions import csv_text
from loadbay.functions.missing import MISSING_MARKERS
from loadbay.functions.values import format_timestamp, parse_timestamp
from loadbay.operators.conform import add_error, build_error
from loadbay.operators.rows import derive_once
from loadbay.operators.snapshots import save_report, materialize_parquet
from loadbay.operators.verdicts import judge_files
from loadbay.plans.purchases import Cleaning
from loadbay.runtime import Location
from loadbay.sources.csv_documents import (
    explode_records,
    read_written_documents,
    with_headers,
    write_documents,
)

DATE_COLUMNS = ("InvoiceDate", "invoice_date")


def clean_by_header(
    files: DataFrame,
    destination: Location,
    report_dir: Location | None = None,
    date_columns: Sequence[str] = DATE_COLUMNS,
) -> Cleaning:
    """Drop records with any missing value, format the date as ``yyyy-MM-dd HH:mm``, and stage the result.

    ``files`` must have ``file_id`` and ``file_text``. The date is read from the first column whose name is in
    ``date_columns``. A file is rejected if it is empty or malformed, has no date column, has a record with more
    fields than its header, or has an invalid date in a complete record. The destination is overwritten.
    The profile reports record and missing-value counts per column for each readable input file, and for each
    accepted file as read back from the destination.
    """
    is_date_column = transform("header", lambda name: name.isin(*date_columns))
    date_index = nullif(array_position(is_date_column, True), lit(0)).cast("int") - 1
    records = _explode_unquoted_records(files, date_index.alias("date_at"))
    records = derive_once(
        records,
        {
            "complete": (size("values") == size("header"))
            & ~exists("values", _is_missing_marker),
            "moment": parse_timestamp(get("values", "date_at")),
        },
    )
    error = (
        when(col("header").isNull(), build_error("empty"))
        .when(
            col("date_at").isNull(),
            build_error("no_date_column", "array_join(header, ',')"),
        )
        .when(
            size("values") > size("header"),
            build_error("field_count", "array_join(values, ',')"),
        )
        .when(
            col("complete") & isnull("moment"),
            build_error("bad_value", "values[date_at]", "header[date_at]"),
        )
    )
    records = materialize_parquet(add_error(records, error), "purchase_records")
    validation_report = judge_files(records, "clean_by_header", report_dir)

    formatted_date = format_timestamp(col("moment"))
    formatted_values = transform(
        "values",
        lambda value, i: when(i == col("date_at"), formatted_date).otherwise(value),
    )
    cleaned = validation_report.accepted(records).withColumn(
        "values", when(col("complete"), formatted_values)
    )
    write_documents(cleaned, destination)
    written_records = _explode_unquoted_records(
        read_written_documents(files.sparkSession, destination)
    )
    profile = _profile_missing_values(records, "raw").union(
        _profile_missing_values(written_records, "cleaned")
    )
    return Cleaning(
        validation_report,
        save_report(profile, "clean_by_header_profile", report_dir).rows,
    )


def read_cleaned(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the cleaned files in a folder as one row per record, with ``file_id``, ``column_names`` and ``fields``."""
    records = _explode_unquoted_records(read_written_documents(spark, folder)).where(
        "record_no IS NOT NULL"
    )
    return records.selectExpr("file_id", "header AS column_names", "values AS fields")


def _explode_unquoted_records(files: DataFrame, *extra_cols: Column) -> DataFrame:
    records = explode_records(with_headers(files), "header", *extra_cols)
    return derive_once(
        records, {"values": f"transform(fields, field -> {csv_text.unquote('field')})"}
    ).drop("fields")


def _is_missing_marker(value: Column) -> Column:
    return value.isin(*MISSING_MARKERS)


def _profile_missing_values(records: DataFrame, stage: str) -> DataFrame:
    """Count records and missing values per file and column (numbered from 1), along with the file's column count."""
    cells = records.select(
        "file_id",
        size("header").alias("n_columns"),
        "values",
        posexplode("header").alias("at", "column_name"),
    )
    is_missing = col("values").isNotNull() & coalesce(
        _is_missing_marker(get("values", "at")), lit(True)
    )
    group_cols = (
        "file_id",
        lit(stage).alias("stage"),
        (col("at") + 1).alias("column_no"),
        "column_name",
        "n_columns",
    )
    return cells.groupBy(*group_cols).agg(
        count("values").alias("n_rows"), count_if(is_missing).alias("missing_count")
    )

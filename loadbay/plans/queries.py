"""Batch jobs that read directly from the datasets in a data directory.

Each job writes to the given targets, defaulting to new ones in the shared directory, and returns
their resulting contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadbay.definitions import (
    LOAN_EXTRACT_SCHEMA,
    PURCHASES_SCHEMA,
    RAW_REVIEWS_SCHEMA,
)
from loadbay.operators.rows import repartition_small_scan, add_query_timestamp
from loadbay.operators.snapshots import materialize_parquet
from loadbay.plans import charts, header_cleaning, landing, raw_files, repairs
from loadbay.plans.loading import load_or_quarantine
from loadbay.runtime import fresh_folder
from loadbay.sources import catalog
from loadbay.sources.datasets import read_dataset

_ALL_RECORDS_ID = "all"


def land_files(
    spark: SparkSession, data_dir: str, raw_area: str | None = None
) -> DataFrame:
    """Store the downloaded files in the raw area, and report the outcome of every attempt."""
    attempts_df = repartition_small_scan(read_dataset(spark, data_dir, "download"))
    return landing.land_responses(
        attempts_df, raw_area or fresh_folder(spark, "raw_area")
    )


def scan_csv_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw review files by header name, allowing records with missing or extra fields."""
    files_df = _read_raw_files(spark, data_dir, "movie_review")
    return raw_files.scan_lenient(
        files_df, RAW_REVIEWS_SCHEMA.names, {"id_review": "review_id"}
    ).records


def scan_csv_missing_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw loan files as strings, converting missing-value markers to nulls."""
    files_df = _read_raw_files(spark, data_dir, "loan_application")
    return raw_files.scan_with_markers(files_df, LOAN_EXTRACT_SCHEMA.names).records


def scan_csv_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw purchase files by position, rejecting any file with a field count mismatch."""
    return raw_files.scan_strict(
        _read_raw_files(spark, data_dir, "user_purchase"), PURCHASES_SCHEMA.names
    ).records


def salvage_broken_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover usable records from raw files with malformed quoting."""
    return raw_files.salvage_broken_files(read_dataset(spark, data_dir, "raw_file"))


def clean_files_by_header(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Clean the raw purchase files, regardless of schema, and return the contents of the cleaned files."""
    destination = destination or fresh_folder(spark, "cleaned_files")
    header_cleaning.clean_by_header(
        _read_raw_files(spark, data_dir, "user_purchase"), destination
    )
    return header_cleaning.read_cleaned(spark, destination)


def profile_files_by_header(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Clean the raw purchase files and return record and missing-value counts per file and column, before and after."""
    files_df = _read_raw_files(spark, data_dir, "user_purchase")
    return header_cleaning.clean_by_header(
        files_df, destination or fresh_folder(spark, "cleaned_files")
    ).profile


def bulk_load_purchase_files(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Append the raw purchase files to a typed table by position, and report the outcome for each file."""
    files_df = _read_raw_files(spark, data_dir, "user_purchase")
    return raw_files.bulk_load_purchases(
        files_df, table or catalog.create_scratch_table_name(spark, "user_purchase")
    )


def append_with_defaults(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Append the raw purchase files by column name, filling missing columns with their defaults."""
    table = table or catalog.create_scratch_table_name(spark, "user_purchase")
    raw_files.append_with_defaults(
        _read_raw_files(spark, data_dir, "user_purchase"), table, PURCHASES_SCHEMA
    )
    return catalog.read_table(spark, table)


def quarantine_purchases(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Load the valid purchase records and return the invalid ones from ``<table>_quarantine``."""
    table = table or catalog.create_scratch_table_name(spark, "user_purchase")
    records_df = repartition_small_scan(
        read_dataset(spark, data_dir, "user_purchase_raw")
    )
    load_or_quarantine(
        records_df, PURCHASES_SCHEMA, table, f"{table}_quarantine", _ALL_RECORDS_ID
    )
    return catalog.read_table(spark, f"{table}_quarantine").drop(
        catalog.LOAD_ID.name, "malformed_record"
    )


def repair_quarantined_purchases(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Load the purchase records, repair the quarantined ones and return the recovered rows."""
    table = table or catalog.create_scratch_table_name(spark, "user_purchase")
    quarantine_purchases(spark, data_dir, table)
    repairs.reload_quarantine(spark, f"{table}_quarantine", table)
    is_repaired = col(catalog.LOAD_ID.name) == repairs.REPAIRED_LOAD
    return (
        catalog.read_table(spark, table).where(is_repaired).drop(catalog.LOAD_ID.name)
    )


def quarantine_chart_lines(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Load the valid chart lines and return the invalid ones from ``<table>_quarantine``."""
    table = table or catalog.create_scratch_table_name(spark, "chart")
    lines_df = repartition_small_scan(read_dataset(spark, data_dir, "chart_line"))
    charts.load_chart_lines(lines_df, table, f"{table}_quarantine", _ALL_RECORDS_ID)
    return catalog.read_table(spark, f"{table}_quarantine").drop(catalog.LOAD_ID.name)


def chart_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart rows that the incoming lines would add or remove in the affected months."""
    lines_df = repartition_small_scan(read_dataset(spark, data_dir, "chart_line"))
    return charts.chart_refresh_diff(lines_df, read_dataset(spark, data_dir, "chart"))


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the same load timestamp to every review record."""
    reviews_df = read_dataset(spark, data_dir, "movie_review").select(
        "cid", "id_review"
    )
    # The timestamp is re-evaluated for each query, so materialize the rows to preserve the load time.
    return materialize_parquet(add_query_timestamp(reviews_df), "stamped_reviews")


def _read_raw_files(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return read_dataset(spark, data_dir, "raw_file").where(col("dataset") == dataset)

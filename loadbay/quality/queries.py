"""Entry points that run the data quality reports on the datasets in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.definitions import (
    IMPORTED_PURCHASES_SCHEMA,
    KNOWN_CUSTOMER_PURCHASES_SCHEMA,
    RAW_LOANS_SCHEMA,
    PURCHASES_SCHEMA,
    RAW_REVIEWS_SCHEMA,
)
from loadbay.quality import layouts, profiles, purchase_files
from loadbay.sources.datasets import read_dataset

_RAW_FIELDS = {
    "user_purchase_raw": PURCHASES_SCHEMA.names,
    "movie_review": RAW_REVIEWS_SCHEMA.names,
    "loan_application": RAW_LOANS_SCHEMA.names,
}

_PURCHASE_DEFINITIONS = {
    "refresh": PURCHASES_SCHEMA,
    "known_customers": KNOWN_CUSTOMER_PURCHASES_SCHEMA,
    "import": IMPORTED_PURCHASES_SCHEMA,
}


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and missing values in every column of the three raw datasets."""
    return profiles.null_counts(_read_raw_datasets(spark, data_dir))


def shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of each raw dataset, before and after dropping incomplete records."""
    return profiles.shape_report(_read_raw_datasets(spark, data_dir))


def preview_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest purchase lines in a deterministic order."""
    sort_cols = [
        "invoice_date",
        *(name for name in PURCHASES_SCHEMA.names if name != "invoice_date"),
    ]
    return profiles.preview(read_dataset(spark, data_dir, "user_purchase"), sort_cols)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw purchase column: non-null and distinct counts, lengths and the most frequent value."""
    return profiles.column_profile(
        _read_raw_purchases(spark, data_dir).select(*PURCHASES_SCHEMA.names)
    )


def text_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw purchase values against the length limits of the three purchase tables."""
    return profiles.text_length_report(
        _read_raw_purchases(spark, data_dir), _PURCHASE_DEFINITIONS
    )


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every distinct invoice date, showing the malformed ones and their row counts."""
    return purchase_files.parse_invoice_dates(_read_raw_purchases(spark, data_dir))


def coerce_purchase_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numeric and date fields of raw purchases, listing the fields that fail."""
    return purchase_files.coerce_purchase_types(_read_raw_purchases(spark, data_dir))


def purchase_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each purchase file's total, incomplete, invalid and duplicate row counts, and its loadable amount."""
    return purchase_files.purchase_file_audit(_read_raw_purchases(spark, data_dir))


def compare_cleaning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchase rows on which cleaning and the known-customer load agree or disagree."""
    return purchase_files.compare_cleaning_rules(_read_raw_purchases(spark, data_dir))


def find_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchase files that duplicate an earlier one and would be double-counted if appended."""
    return purchase_files.find_redelivered_files(_read_raw_purchases(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delivery delay of purchase records per arrival date."""
    return purchase_files.late_arrival_report(_read_raw_purchases(spark, data_dir))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in every raw CSV file from all its values."""
    return layouts.infer_csv_types(read_dataset(spark, data_dir, "raw_file"))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw files whose header differs from the most common header in their dataset."""
    return layouts.header_drift_report(read_dataset(spark, data_dir, "raw_file"))


def _read_raw_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "user_purchase_raw")


def _read_raw_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_dataset(spark, data_dir, name).select(*fields)
        for name, fields in _RAW_FIELDS.items()
    }

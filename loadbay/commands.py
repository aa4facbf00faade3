"""Scheduler entry points that wrap DataFrame jobs to accept paths and scalar arguments.

Unless a command states otherwise, its source is Parquet with the dataset's schema.
"""

from __future__ import annotations

import inspect
from dataclasses import asdict
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from loadbay.analytics import queries as analytics
from loadbay.definitions import PURCHASES_SCHEMA
from loadbay.models import queries as models
from loadbay.operators.snapshots import create_metrics_df, materialize_parquet
from loadbay.plans import (
    charts,
    header_cleaning,
    landing,
    loading,
    purchase_upkeep,
    repairs,
    reviews,
    warehouse,
)
from loadbay.plans.loading import RowLoad, SnapshotRefresh
from loadbay.plans.purchase_upkeep import InvoiceMerge
from loadbay.plans.purchases import Cleaning
from loadbay.quality import queries as quality
from loadbay.runtime import Location, require_disjoint_paths
from loadbay.sources import catalog, table_versions
from loadbay.sources.csv_documents import read_documents
from loadbay.sources.csv_files import read_csv, read_csv_by_position
from loadbay.sources.database import Database, publish_rows
from loadbay.sources.datasets import DATASETS, read_parquet, write_parquet
from loadbay.sources.deliveries import require_delivery
from loadbay.sources.keyed_tables import create_keyed_table
from loadbay.streaming import loads, versions
from loadbay.streaming.arrivals import Run, read_parquet_stream

REPORTS = {
    name: function
    for module in (quality, analytics, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def land_urls(
    spark: SparkSession,
    manifest: Location,
    raw_area: Location,
    timeout_seconds: float = 60,
    report_dir: Location | None = None,
) -> DataFrame:
    """Download the files listed in a CSV manifest (columns ``url`` and ``object_name``) to the raw area."""
    return landing.land_urls(
        read_csv(spark, manifest), raw_area, timeout_seconds, report_dir
    )


def load_or_quarantine(
    spark: SparkSession,
    source: Location,
    table: str,
    quarantine: str,
    load_id: str,
    sep: str = ",",
) -> RowLoad:
    """Load valid records from purchase CSV files and quarantine the rest with their rejection reasons."""
    raw_df = read_csv_by_position(spark, source, PURCHASES_SCHEMA.names, sep)
    return loading.load_or_quarantine(
        raw_df, PURCHASES_SCHEMA, table, quarantine, load_id, store_once=True
    )


def reload_quarantine(spark: SparkSession, quarantine: str, table: str) -> int:
    """Reload quarantined purchases whose invalid values can be repaired unambiguously, such as 12.0."""
    return repairs.reload_quarantine(spark, quarantine, table)


def refresh_from_snapshot(
    spark: SparkSession, source: Location, table: str
) -> SnapshotRefresh:
    """Overwrite an existing table from a CSV snapshot, unless the snapshot is empty or has invalid values."""
    raw_df = read_csv_by_position(
        spark, source, loading.get_record_definition(spark, table).names
    )
    return loading.refresh_from_snapshot(raw_df, table)


def refresh_or_quarantine(
    spark: SparkSession,
    source: Location,
    table: str,
    quarantine: str,
    load_id: str,
    sep: str = ",",
) -> RowLoad:
    """Write valid CSV records as the new version of an existing table and quarantine the rest."""
    require_delivery(spark, source)
    raw_df = read_csv_by_position(
        spark, source, loading.get_record_definition(spark, table).names, sep
    )
    return loading.refresh_or_quarantine(
        materialize_parquet(raw_df, "delivered_records"), table, quarantine, load_id
    )


def list_versions(spark: SparkSession, table: str) -> DataFrame:
    """List a table's stored versions. Each can be queried under its own name."""
    version_rows = [
        asdict(version) for version in table_versions.stored_versions(spark, table)
    ]
    return create_metrics_df(
        spark,
        version_rows,
        "number int, table string, replaced int, is_current boolean",
    )


def remove_old_versions(spark: SparkSession, table: str, keep: int = 0) -> DataFrame:
    """Delete all table versions except the current one and the ``keep`` newest others, and list those remaining."""
    table_versions.remove_old_versions(spark, table, keep)
    return list_versions(spark, table)


def copy_to_keyed_table(
    spark: SparkSession, source_table: str, table: str, keys: str
) -> None:
    """Copy a table into a keyed table, which supports merges without a full rewrite. ``keys`` is comma-separated."""
    source_df = catalog.read_table(spark, source_table)
    create_keyed_table(
        spark,
        table,
        catalog.get_table_definition(spark, source_table),
        keys.split(","),
        source_df,
    )


def merge_invoice_corrections(
    spark: SparkSession, source: Location, table: str, quarantine: str, load_id: str
) -> InvoiceMerge:
    """Merge Parquet purchase records into the table, replacing the existing lines of each incoming invoice."""
    raw_df = read_parquet(spark, source, "user_purchase_raw")
    return purchase_upkeep.merge_invoice_corrections(raw_df, table, quarantine, load_id)


def backfill_imports(
    spark: SparkSession,
    source: Location,
    table: str,
    quarantine: str,
    first: date,
    last: date,
) -> RowLoad:
    """Backfill Parquet purchase records for a range of arrival dates, overwriting those dates."""
    raw_df = read_parquet(spark, source, "user_purchase_raw")
    return purchase_upkeep.backfill_imports(raw_df, table, quarantine, first, last)


def upsert_review_flags(
    spark: SparkSession, source: Location, table: str, quarantine: str, load_id: str
) -> None:
    """Upsert flags from Parquet reviews into the table, keeping the latest version of each review."""
    reviews.upsert_review_flags(
        read_parquet(spark, source, "movie_review"), table, quarantine, load_id
    )


def replace_chart_months(
    spark: SparkSession, source: Location, table: str, quarantine: str, load_id: str
) -> RowLoad:
    """Overwrite the months present in the Parquet chart lines, leaving other months unchanged."""
    return charts.replace_chart_months(
        read_parquet(spark, source, "chart_line"), table, quarantine, load_id
    )


def ingest_on_arrival(
    spark: SparkSession,
    source: Location,
    table: str,
    quarantine: str,
    checkpoint: Location,
    interval: str | None = None,
    sep: str = ",",
) -> None:
    """Load each new purchase CSV file once. With an interval such as "1 minute", keep polling for new files."""
    config = Run(checkpoint, interval)
    loads.ingest_on_arrival(
        spark, source, table, quarantine, config, sep=sep
    ).awaitTermination()


def follow_latest_versions(
    spark: SparkSession,
    source: Location,
    table: str,
    checkpoint: Location,
    interval: str | None = None,
) -> None:
    """Sync a table with the latest valid version of each purchase file in a Parquet stream of raw files."""
    files_df = read_parquet_stream(spark, source, DATASETS["raw_file"]).where(
        "dataset = 'user_purchase'"
    )
    versions.sync_latest_versions(
        files_df, table, Run(checkpoint, interval)
    ).awaitTermination()


def clean_by_header(
    spark: SparkSession,
    source: Location,
    destination: Location,
    report_dir: Location | None = None,
) -> Cleaning:
    """Clean a directory of many small purchase CSV files, preserving each file's own columns."""
    require_disjoint_paths(spark, source, destination)
    return header_cleaning.clean_by_header(
        read_documents(spark, source, "user_purchase"), destination, report_dir
    )


def load_sales_warehouse(
    spark: SparkSession, source: Location, schema: str, load_no: int
) -> RowLoad:
    """Add Parquet purchase records to the sales warehouse as a single load that is safe to rerun."""
    return warehouse.load_sales_records(
        read_parquet(spark, source, "user_purchase_raw"), schema, load_no
    )


def publish_table(
    spark: SparkSession,
    table: str,
    url: str,
    target: str,
    properties_file: str | None = None,
) -> int:
    """Overwrite ``target``, a ``schema.table`` in the database at the JDBC URL, with the rows of ``table``.

    Credentials are read from a file of ``key=value`` lines to keep them out of process listings.
    """
    lines = (
        Path(properties_file).read_text(encoding="utf-8").splitlines()
        if properties_file
        else []
    )
    database = Database(url, dict(line.split("=", 1) for line in lines if "=" in line))
    source_df = catalog.read_table(spark, table)
    return publish_rows(
        source_df, database, target, catalog.get_table_definition(spark, table)
    )


def report(
    spark: SparkSession, name: str, data_dir: Location, destination: Location
) -> None:
    """Compute a report from the Parquet datasets in a directory and overwrite the destination with it."""
    require_disjoint_paths(spark, data_dir, destination)
    write_parquet(REPORTS[name](spark, str(data_dir)), destination)

"""Purchase jobs: file cleaning, three load strategies and table export.

Each input file is accepted or rejected as a whole, and every job saves a file validation report.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from loadbay.definitions import (
    FILE_ID,
    IMPORTED_PURCHASES_SCHEMA,
    KNOWN_CUSTOMER_PURCHASES_SCHEMA,
    PURCHASES_SCHEMA,
    TableSchema,
)
from loadbay.functions.missing import is_non_empty, is_incomplete, is_missing
from loadbay.functions.sql_text import quote_name, quote_table
from loadbay.functions.values import (
    format_timestamp,
    line_amount,
    parse_iso_timestamp,
    parse_timestamp,
    total,
    total_amount,
)
from loadbay.operators.conform import (
    add_error,
    validate_records,
    build_error,
    get_valid_rows,
)
from loadbay.operators.rows import derive_once, drop_incomplete
from loadbay.operators.snapshots import run_with_metrics, save_report, create_metrics_df
from loadbay.operators.verdicts import (
    FileValidationReport,
    judge_files,
    split_audit_subset,
    materialize_with_audit_subset,
)
from loadbay.plans.exports import export_query
from loadbay.plans.loading import (
    FileLoadResult,
    bulk_load,
    validate_files,
    get_record_definition,
    materialize_validated,
)
from loadbay.runtime import (
    Location,
    fresh_folder,
    require_disjoint_paths,
    session_settings,
    get_small_task_settings,
)
from loadbay.sources import catalog
from loadbay.sources.csv_files import read_csv, read_csv_by_position, write_csv

log = logging.getLogger(__name__)

FIELDS = PURCHASES_SCHEMA.names

_PURCHASES_WITH_FILE_ID = TableSchema.of(FILE_ID, *PURCHASES_SCHEMA.fields)
_AMOUNTS_WITH_FILE_ID = TableSchema.of(
    FILE_ID,
    *(
        field
        for field in PURCHASES_SCHEMA.fields
        if field.name in ("quantity", "unit_price")
    ),
)
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 32}


class ReconciliationError(RuntimeError):
    """Raised when row counts do not reconcile between the raw files and the export."""


@dataclass(frozen=True)
class Cleaning:
    """Per-file validation results, and row, column and missing-value counts for the raw and cleaned data."""

    verdicts: FileValidationReport
    profile: DataFrame


@dataclass(frozen=True)
class RefreshResult:
    """Results of the cleaning and load stages of a refresh. Either stage can reject a file."""

    cleaning: Cleaning
    load: FileLoadResult


def clean_purchases(
    spark: SparkSession,
    source: Location,
    destination: Location,
    report_dir: Location | None = None,
    sep: str = ",",
    compression: str | None = None,
) -> Cleaning:
    """Drop incomplete records and stage the rest with dates formatted as ``yyyy-MM-dd HH:mm``.

    All other fields keep their exact text. A malformed date rejects the whole file, unless the record is already
    dropped as incomplete. The destination is overwritten with comma-separated files, in one directory per ``file_id``.
    """
    require_disjoint_paths(spark, source, destination)
    records_df = derive_once(
        read_csv_by_position(spark, source, FIELDS, sep, counted=True),
        {
            "incomplete": is_incomplete(FIELDS),
            "moment": parse_timestamp(col("invoice_date")),
        },
    )
    has_invalid_date = ~col("incomplete") & col("moment").isNull()
    date_error = build_error("bad_value", "invoice_date", "'invoice_date'")
    records_df = add_error(records_df, when(has_invalid_date, date_error))
    records_df, audit_df = split_audit_subset(
        materialize_with_audit_subset(
            records_df, "purchase_records", has_figures=col("incomplete")
        )
    )
    missing_flags = {f"missing_{name}": is_missing(name).cast("int") for name in FIELDS}
    n_incomplete = col("incomplete").cast("int")
    file_report = judge_files(
        audit_df,
        "clean_purchases",
        report_dir,
        n_incomplete=n_incomplete,
        **missing_flags,
    )

    cleaned_df = (
        drop_incomplete(file_report.accepted(records_df), FIELDS)
        .withColumn("invoice_date", format_timestamp(col("moment")))
        .select("file_id", *FIELDS)
    )
    # Concurrent writers avoid a sort. A task only sorts its remaining rows if it exceeds the open file limit.
    with session_settings(
        spark, {**get_small_task_settings(spark), **_CONCURRENT_WRITER_SETTINGS}
    ):
        write_metrics = run_with_metrics(
            cleaned_df,
            lambda df: write_csv(
                df, destination, by_delivery=True, compression=compression
            ),
            **{name: total(flag) for name, flag in missing_flags.items()},
        )
    stages = {
        "raw": {**file_report.totals, "n_rows": file_report.totals["n_records"]},
        "cleaned": write_metrics,
    }
    return Cleaning(file_report, _save_profile(spark, stages, report_dir))


def load_known_customers(
    spark: SparkSession,
    source: Location,
    table: str,
    report_dir: Location | None = None,
    sep: str = ",",
) -> FileLoadResult:
    """Append the purchases that have a customer ID. Empty fields are treated as empty strings, never null.

    Every record must have a valid date, including those skipped for a missing customer ID.
    """
    records_df = read_csv_by_position(spark, source, FIELDS, sep)
    catalog.create_table(spark, table, KNOWN_CUSTOMER_PURCHASES_SCHEMA)
    filled_columns = {name: coalesce(name, lit("")) for name in FIELDS}
    # Null is valid in every column, so nulling out a skipped record leaves only its date to validate.
    has_customer = is_non_empty("customer_id")
    masked_columns = {
        name: when(has_customer, value) for name, value in filled_columns.items()
    }
    validated_df = validate_records(
        records_df.withColumns(
            {**masked_columns, "invoice_date": filled_columns["invoice_date"]}
        ),
        get_record_definition(spark, table),
    )
    validated_df = materialize_validated(validated_df)
    file_report = judge_files(validated_df, "load_known_customers", report_dir)
    known_customer_df = get_valid_rows(file_report.accepted(validated_df)).where(
        col("customer_id").isNotNull()
    )
    return FileLoadResult(catalog.append_once(known_customer_df, table), file_report)


def import_purchases(
    spark: SparkSession,
    source: Location,
    table: str,
    report_dir: Location | None = None,
    sep: str = ",",
) -> FileLoadResult:
    """Append the raw files without cleaning. The table is never truncated, so a rerun appends duplicates."""
    catalog.create_table(spark, table, IMPORTED_PURCHASES_SCHEMA)
    return bulk_load(spark, source, table, report_dir, sep=sep)


def refresh_purchases(
    spark: SparkSession,
    source: Location,
    table: str,
    cleaned: Location | None = None,
    report_dir: Location | None = None,
    sep: str = ",",
) -> RefreshResult:
    """Write cleaned files to ``cleaned``, then rebuild the table from the cleaned CSV.

    Missing input fails before the table is modified. If no rows can be loaded, the existing rows are kept.
    """
    return _clean_and_replace(
        spark, source, table, cleaned, report_dir, traced=False, sep=sep
    )


def export_purchases(
    spark: SparkSession,
    table: str,
    destination: Location,
    sep: str = ",",
    single_file: bool = False,
    compression: str | None = None,
) -> int:
    """Export the table as CSV, overwriting the destination directory, and return the row count.

    Runs ``export_query`` on the whole table, excluding the lineage columns.
    """
    query = _build_select_query(spark, table, get_record_definition(spark, table).names)
    return export_query(spark, query, destination, sep, single_file, compression)


def reconcile_clean_load_export(
    spark: SparkSession,
    source: Location,
    table: str,
    destination: Location,
    cleaned: Location | None = None,
    report_dir: Location | None = None,
) -> DataFrame:
    """Clean, load and export the purchases, then reconcile the row counts for each file.

    The table and the export include ``file_id``, and both are read back and counted. Raises
    ``ReconciliationError`` unless each raw row was dropped, rejected, or loaded and exported.
    """
    require_disjoint_paths(spark, source, destination)
    refresh_result = _clean_and_replace(
        spark, source, table, cleaned, report_dir, traced=True
    )
    export_query(
        spark,
        _build_select_query(spark, table, _PURCHASES_WITH_FILE_ID.names),
        destination,
    )

    n_complete = col("n_records") - col("n_incomplete")
    stage_dfs = [
        refresh_result.cleaning.verdicts.files.select(
            "file_id",
            col("n_records").alias("n_raw"),
            "n_incomplete",
            when(col("reason").isNotNull(), n_complete).alias("n_refused"),
        ),
        refresh_result.load.verdicts.refused.select(
            "file_id", col("n_records").alias("n_refused")
        ),
        catalog.read_table(spark, table).select("file_id", lit(1).alias("n_loaded")),
        read_csv(
            spark, destination, _AMOUNTS_WITH_FILE_ID.schema, bounded_parts=True
        ).select("file_id", lit(1).alias("n_exported"), line_amount().alias("amount")),
    ]
    combined_df = stage_dfs[0]
    for stage_df in stage_dfs[1:]:
        combined_df = combined_df.unionByName(stage_df, allowMissingColumns=True)
    count_columns = ("n_raw", "n_incomplete", "n_refused", "n_loaded", "n_exported")
    reconciliation_df = combined_df.groupBy("file_id").agg(
        *(total(name).alias(name) for name in count_columns),
        total_amount(col("amount")).alias("amount_exported"),
    )
    has_mismatch = expr(
        "n_raw != n_incomplete + n_refused + n_loaded OR n_exported != n_loaded"
    )
    report = save_report(
        reconciliation_df, "reconciliation", report_dir, n_off=count_if(has_mismatch)
    )
    if report.figures["n_off"]:
        raise ReconciliationError(
            f"{report.figures['n_off']} files are off, see {report.path}"
        )
    return report.rows


def _build_select_query(spark: SparkSession, table: str, names: list[str]) -> str:
    """Refresh the table so reads see its current rows, and return a query selecting the given columns."""
    catalog.refresh(spark, table)
    return f"SELECT {', '.join(map(quote_name, names))} FROM {quote_table(table)}"


def _clean_and_replace(
    spark: SparkSession,
    source: Location,
    table: str,
    cleaned: Location | None,
    report_dir: Location | None,
    traced: bool,
    sep: str = ",",
) -> RefreshResult:
    # Reconciliation also writes an export, so compress the cleaned files unless the caller requested them.
    compression = "gzip" if traced and not cleaned else None
    cleaned = cleaned or fresh_folder(spark, "cleaned_purchases")
    cleaning_result = clean_purchases(
        spark, source, cleaned, report_dir, sep, compression
    )
    materialized_df = validate_files(
        spark,
        cleaned,
        PURCHASES_SCHEMA,
        parse_date=parse_iso_timestamp,
        with_excerpt=True,
    )
    validated_df, audit_df = split_audit_subset(materialized_df)
    file_report = judge_files(audit_df, "refresh_purchases", report_dir)

    definition, extra_columns = (
        (_PURCHASES_WITH_FILE_ID, ["file_id"]) if traced else (PURCHASES_SCHEMA, [])
    )
    catalog.create_table(spark, table, definition)
    if not traced and get_record_definition(spark, table) == definition:
        # Preserve any lineage columns that other jobs have added to the table.
        definition = None
    valid_df = get_valid_rows(file_report.accepted(validated_df), *extra_columns)
    n_rows = catalog.replace_rows(valid_df, table, definition, keep_if_empty=not traced)
    return RefreshResult(cleaning_result, FileLoadResult(n_rows, file_report))


def _save_profile(
    spark: SparkSession, stages: dict, report_dir: Location | None
) -> DataFrame:
    rows = [
        {
            "stage": stage,
            "n_rows": metrics["n_rows"],
            "n_columns": len(FIELDS),
            "column_name": name,
            "missing_count": metrics[f"missing_{name}"],
        }
        for stage, metrics in stages.items()
        for name in FIELDS
    ]
    schema = "stage string, n_rows bigint, n_columns int, column_name string, missing_count bigint"
    return save_report(
        create_metrics_df(spark, rows, schema), "clean_purchases_profile", report_dir
    ).rows

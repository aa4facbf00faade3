"""Read and load CSV files from the raw area, using each file's own header.

All functions take one row per file, with ``file_id`` and ``file_text``, and save a report of the
rejected files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_intersect, coalesce, col, expr, lit, size, when

from loadbay.definitions import FILE_ID, PURCHASES_SCHEMA, TableSchema
from loadbay.functions import csv_text
from loadbay.functions.missing import null_if_empty
from loadbay.functions.values import line_amount
from loadbay.operators.conform import (
    add_error,
    validate_records,
    build_error,
    get_valid_rows,
)
from loadbay.operators.rows import derive_once, markers_to_nulls
from loadbay.operators.snapshots import save_report
from loadbay.operators.verdicts import FileValidationReport, judge_files
from loadbay.plans.loading import FileLoadResult, get_record_definition
from loadbay.runtime import Location
from loadbay.sources import catalog
from loadbay.sources.csv_documents import (
    count_records,
    explode_records,
    field_at,
    header_position,
    records_after_header,
    with_headers,
)

_IS_RECORD = "record_no IS NOT NULL"


@dataclass(frozen=True)
class Scan:
    """The records from accepted files, and the validation result for each file."""

    records: DataFrame
    verdicts: FileValidationReport


def scan_lenient(
    files: DataFrame,
    names: Sequence[str],
    aliases: Mapping[str, str] | None = None,
    report_dir: Location | None = None,
) -> Scan:
    """Read columns by header name as strings. A file is rejected only for malformed quoting.

    A column's alias is used if its name is not in the header. Missing and empty fields are null, and
    extra fields are ignored.
    """
    files_with_headers_df = with_headers(files)
    # Only file-level errors are possible, so validation does not need to parse the fields.
    record_counts_df = count_records(files_with_headers_df).withColumn(
        "record_no", lit(None).cast("long")
    )
    file_report = judge_files(
        record_counts_df, "scan_lenient", report_dir, n_records=col("n_records")
    )
    records_df = _bind_fields_by_name(files_with_headers_df, names, aliases or {})
    columns = [null_if_empty(name).alias(name) for name in names]
    return Scan(records_df.where(_IS_RECORD).select("file_id", *columns), file_report)


def scan_with_markers(
    files: DataFrame, names: Sequence[str], report_dir: Location | None = None
) -> Scan:
    """Read columns by header name, converting missing-value markers to nulls.

    A file is rejected if any record has more fields than the header, since its fields may have shifted.
    """
    records_df = _bind_fields_by_name(with_headers(files), names, {})
    records_df = _validate_field_count(records_df, size("fields") > col("n_columns"))
    file_report = judge_files(records_df, "scan_with_markers", report_dir)
    accepted_df = (
        file_report.accepted(records_df).where(_IS_RECORD).select("file_id", *names)
    )
    return Scan(markers_to_nulls(accepted_df, names), file_report)


def scan_strict(
    files: DataFrame, names: Sequence[str], report_dir: Location | None = None
) -> Scan:
    """Skip the header and map fields to columns by position. Any field count mismatch rejects the file."""
    records_df = bind_fields_by_position(files, names)
    file_report = judge_files(records_df, "scan_strict", report_dir)
    accepted_df = file_report.accepted(records_df).where(_IS_RECORD)
    return Scan(accepted_df.select("file_id", "record_no", *names), file_report)


def bind_fields_by_position(
    files: DataFrame, names: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Map the fields from ``explode_records`` to ``names`` by position. A field count mismatch sets ``fault``."""
    records_df = _validate_field_count(
        explode_records(with_headers(files), *extra_columns),
        size("fields") != len(names),
    )
    return records_df.withColumns(
        {name: field_at(index) for index, name in enumerate(names)}
    )


def bulk_load_purchases(
    files: DataFrame, table: str, report_dir: Location | None = None
) -> DataFrame:
    """Append purchase files by position, all-or-nothing per file, and report the outcome for each.

    ``outcome`` is ``loaded``, ``broken``, or the error reason for the record at ``bad_record_no``.
    """
    spark = files.sparkSession
    catalog.create_table(spark, table, PURCHASES_SCHEMA)
    definition = get_record_definition(spark, table)
    validated_df = validate_records(
        bind_fields_by_position(files, definition.names), definition
    )
    amount = line_amount("typed.quantity", "typed.unit_price")
    file_report = judge_files(
        validated_df, "bulk_load_purchases", report_dir, amount=amount
    )
    catalog.append_rows(
        get_valid_rows(file_report.accepted(validated_df).where(_IS_RECORD)), table
    )

    def zero_if_rejected(name: str) -> Column:
        return coalesce(when(col("reason").isNull(), col(name)), lit(0))

    return file_report.files.select(
        "file_id",
        coalesce("reason", lit("loaded")).alias("outcome"),
        col("record_no").alias("bad_record_no"),
        zero_if_rejected("n_records").alias("rows_loaded"),
        zero_if_rejected("amount").cast("decimal(38,3)").alias("amount"),
    )


def append_with_defaults(
    files: DataFrame,
    table: str,
    definition: TableSchema,
    report_dir: Location | None = None,
) -> FileLoadResult:
    """Append files by column name to a table with ``file_id`` and the columns in ``definition``.

    A column missing from a file's header gets its default, while an empty field stays null. A file is
    rejected if it has an unknown or duplicate header name, or any invalid record.
    """
    catalog.create_table(
        files.sparkSession, table, TableSchema.of(FILE_ID, *definition.fields)
    )
    known_columns = array_intersect("header", lit(definition.names))
    has_invalid_header = size(known_columns) < size("header")
    header_error = when(
        has_invalid_header, build_error("bad_header", "array_join(header, ',')")
    )
    records_df = _bind_fields_by_name(
        with_headers(files), definition.names, {}, header_error.alias("bad_header")
    )
    records_df = add_error(records_df, col("bad_header"))
    records_df = _validate_field_count(records_df, size("fields") != col("n_columns"))
    validated_df = validate_records(records_df, definition)
    file_report = judge_files(validated_df, "append_with_defaults", report_dir)

    select_exprs = [
        f"if(_at_{field.name} IS NULL, CAST({field.default or 'NULL'} AS {field.type}), typed.{field.name}) AS {field.name}"
        for field in definition.fields
    ]
    accepted_df = (
        file_report.accepted(validated_df)
        .where(_IS_RECORD)
        .selectExpr("file_id", *select_exprs)
    )
    return FileLoadResult(catalog.append_rows(accepted_df, table), file_report)


def salvage_broken_files(
    files: DataFrame, report_dir: Location | None = None
) -> DataFrame:
    """Recover records from files with malformed quoting.

    Well-formed records, including multiline ones, are parsed normally. Anything else is parsed as a single
    line with stray quotes treated as literals, and is marked ``repaired``. A record is recovered
    if it has as many ``fields`` as the file has ``column_names``; the rest are reported.
    """
    malformed_df = with_headers(files).where("broken")
    split_df = derive_once(
        malformed_df, {"_records": csv_text.split_records_permissive("file_text")}
    )
    with_column_names_df = split_df.withColumn(
        "column_names", expr(csv_text.parse_fields_permissive("get(_records, 0)"))
    )
    records_df = records_after_header(
        with_column_names_df, col("_records"), "dataset", "column_names"
    ).where(_IS_RECORD)
    records_df = derive_once(
        records_df, {"fields": csv_text.parse_fields_permissive("text")}
    )

    is_recoverable = size("fields") == size("column_names")
    unrecoverable_df = records_df.where(~is_recoverable).select(
        "file_id", "dataset", "record_no", "text"
    )
    save_report(unrecoverable_df, "unsalvageable_records", report_dir)
    is_repaired = ~expr(csv_text.is_well_formed("text"))
    return records_df.where(is_recoverable).select(
        "file_id",
        "dataset",
        "record_no",
        is_repaired.alias("repaired"),
        "column_names",
        "fields",
    )


def _bind_fields_by_name(
    files_with_headers_df: DataFrame,
    names: Sequence[str],
    aliases: Mapping[str, str],
    *file_columns: Column,
) -> DataFrame:
    positions = [
        header_position(name, aliases.get(name)).alias(f"_at_{name}") for name in names
    ]
    records_df = explode_records(
        files_with_headers_df,
        size("header").alias("n_columns"),
        *positions,
        *file_columns,
    )
    return records_df.withColumns({name: field_at(f"_at_{name}") for name in names})


def _validate_field_count(records_df: DataFrame, has_mismatch: Column) -> DataFrame:
    field_count_error = build_error("field_count", "array_join(fields, ',')")
    return add_error(
        records_df, when(expr(_IS_RECORD) & has_mismatch, field_count_error)
    )

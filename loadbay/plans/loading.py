"""Generic table loads: all-or-nothing file loads, full snapshot refreshes and row-level loads with a quarantine."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from loadbay.definitions import FILE_ID, TableSchema, Field
from loadbay.functions.values import (
    ALL_TYPES,
    DateParser,
    parse_exported_timestamp,
    parse_timestamp,
)
from loadbay.operators.conform import (
    validate_records,
    get_valid_rows,
    get_invalid_records,
)
from loadbay.operators.snapshots import materialize_parquet
from loadbay.operators.verdicts import (
    FileValidationReport,
    judge_files,
    materialize_with_audit_subset,
)
from loadbay.runtime import Location
from loadbay.sources import catalog
from loadbay.sources.csv_files import (
    infer_types,
    read_csv_by_position,
    read_uniform_csv,
)
from loadbay.sources.csv_parts import Source
from loadbay.sources.deliveries import require_delivery
from loadbay.sources.tab_files import check_lines, read_lines

log = logging.getLogger(__name__)

_ERROR_FIELDS = (Field("failed_columns", "array<string>"), Field("malformed_record"))


@dataclass(frozen=True)
class FileLoadResult:
    """The number of rows written by a file-level load, and the validation result for each file."""

    rows_loaded: int
    verdicts: FileValidationReport

    @property
    def rows_read(self) -> int:
        return self.verdicts.totals["n_records"]


@dataclass(frozen=True)
class RowLoad:
    """The loaded and quarantined row counts of a row-level load."""

    rows_loaded: int
    rows_quarantined: int


@dataclass(frozen=True)
class SnapshotRefresh:
    """The row counts of a snapshot refresh, and whether it overwrote the table."""

    rows_offered: int
    rows_unfit: int
    rows_before: int
    replaced: bool


def validate_files(
    spark: SparkSession,
    source: Source,
    definition: TableSchema,
    file_format: str = "csv",
    parse_date: DateParser = parse_timestamp,
    sep: str = ",",
    with_excerpt: bool = False,
) -> DataFrame:
    """Read ``csv`` or ``tab`` files by position, validate their records against a schema and materialize them.

    For CSV, ``with_excerpt`` also stores an audit subset. The result must then be split with ``split_audit_subset``.
    """
    if file_format == "tab":
        return materialize_validated(check_lines(read_lines(spark, source), definition))
    if file_format != "csv":
        raise ValueError(f"the file format must be csv or tab, not {file_format!r}")
    records_df = read_csv_by_position(
        spark, source, definition.names, sep, counted=with_excerpt
    )
    return materialize_validated(
        validate_records(records_df, definition, parse_date), with_excerpt
    )


def materialize_validated(
    validated_df: DataFrame, with_excerpt: bool = False
) -> DataFrame:
    """Materialize the columns needed for file validation and loading, so each file is parsed only once."""
    required_columns = ("file_id", "file_path", "typed", "fits", "fault")
    if with_excerpt:
        return materialize_with_audit_subset(
            validated_df.select(*required_columns, "n_in_part"), "checked_records"
        )
    return materialize_parquet(
        validated_df.select(*required_columns), "checked_records"
    )


def materialize_with_invalid_text(
    validated_df: DataFrame, definition: TableSchema, *extra_columns: str
) -> DataFrame:
    """Materialize the load and quarantine columns, plus ``extra_columns``, so each record is validated only once."""
    # Raw text is only needed downstream for invalid records.
    raw_columns = (
        when(~col("fits"), col(name)).alias(name) for name in definition.names
    )
    return materialize_parquet(
        validated_df.select(
            *extra_columns, *raw_columns, "typed", "fits", "failed_columns", "fault"
        ),
        "checked_records",
    )


def bulk_load(
    spark: SparkSession,
    source: Location,
    table: str,
    report_dir: Location | None = None,
    load_id: str | None = None,
    **options,
) -> FileLoadResult:
    """Append files to an existing table by column position. Each file is loaded in full or rejected.

    Accepted files are appended in a single commit. Passing a ``load_id`` makes the load idempotent.
    ``options`` are forwarded to ``validate_files``.
    """
    validated_df = validate_files(
        spark, source, get_record_definition(spark, table), **options
    )
    file_report = judge_files(validated_df, "bulk_load", report_dir)
    valid_df = get_valid_rows(file_report.accepted(validated_df))
    return FileLoadResult(catalog.append_once(valid_df, table, load_id), file_report)


def restore_from_export(
    spark: SparkSession,
    source: Location,
    table: str,
    sep: str = ",",
    report_dir: Location | None = None,
) -> FileLoadResult:
    """Overwrite an existing table from its export, unless any exported file is rejected.

    The export may be a single file of any size. Timestamps use ``yyyy-MM-dd HH:mm:ss``. A source with no data
    files is an error, while a header-only file represents an empty table.
    """
    require_delivery(spark, source)
    definition = get_record_definition(spark, table)
    validated_df = validate_files(
        spark, source, definition, parse_date=parse_exported_timestamp, sep=sep
    )
    file_report = judge_files(validated_df, "restore_from_export", report_dir)
    return FileLoadResult(
        (
            0
            if file_report.n_refused
            else catalog.replace_rows(get_valid_rows(validated_df), table)
        ),
        file_report,
    )


def get_record_definition(spark: SparkSession, table: str) -> TableSchema:
    """Return the schema of the table's input records, which excludes the lineage columns."""
    fields = catalog.get_table_definition(spark, table).fields
    return TableSchema.of(
        *(
            field
            for field in fields
            if field.name not in (FILE_ID.name, catalog.LOAD_ID.name)
        )
    )


def refresh_from_snapshot(records_df: DataFrame, table: str) -> SnapshotRefresh:
    """Overwrite a table from a snapshot of text records, unless it is empty or any record is invalid."""
    spark = records_df.sparkSession
    rows_before = catalog.read_table(spark, table).count()
    validated_df = validate_records(records_df, get_record_definition(spark, table))
    n_records, n_invalid = validated_df.agg(count("*"), count_if(~col("fits"))).first()
    should_replace = n_records > 0 and n_invalid == 0
    if should_replace:
        catalog.replace_rows(get_valid_rows(validated_df), table)
    else:
        log.warning(
            "%s keeps its rows: %d offered, %d unfit", table, n_records, n_invalid
        )
    return SnapshotRefresh(n_records, n_invalid, rows_before, should_replace)


def build_quarantine_definition(definition: TableSchema) -> TableSchema:
    """Build a table's quarantine schema: the file ID, raw text and validation errors of each invalid record."""
    return TableSchema.of(FILE_ID, *definition.as_text().fields, *_ERROR_FIELDS)


def write_load(df: DataFrame, table: str, definition: TableSchema, load_id: str) -> int:
    """Write rows to a table idempotently under ``load_id``.

    A missing table is created with one partition per load, which a rerun overwrites. An unpartitioned table,
    as used by the other jobs, has any missing columns added and each load appended only once.
    """
    spark = df.sparkSession
    catalog.create_table(spark, table, definition, partition_by=catalog.LOAD_ID)
    if catalog.is_partitioned_by_load(spark, table):
        return catalog.overwrite_load_partition(df, table, load_id)
    for field in definition.fields:
        catalog.add_missing_column(spark, table, field)
    return catalog.append_once(df, table, load_id)


def load_or_quarantine(
    records_df: DataFrame,
    definition: TableSchema,
    table: str,
    quarantine_table: str,
    load_id: str,
    store_once: bool = False,
) -> RowLoad:
    """Load valid text records as typed rows and quarantine the rest with their validation errors.

    Both tables retain each row's ``file_id``, and both writes are idempotent per ``load_id``. Set ``store_once``
    to validate and materialize the records once when the source is expensive to read, such as CSV.
    """
    validated_df = validate_records(records_df, definition)
    if store_once:
        validated_df = materialize_with_invalid_text(
            validated_df, definition, "file_id"
        )
    target_definition = TableSchema.of(FILE_ID, *definition.fields)
    n_loaded = write_load(
        get_valid_rows(validated_df, "file_id"), table, target_definition, load_id
    )
    invalid_df = get_invalid_records(validated_df, definition, "file_id")
    n_quarantined = write_load(
        invalid_df, quarantine_table, build_quarantine_definition(definition), load_id
    )
    log.info(
        "load %s of %s: %d rows, %d quarantined",
        load_id,
        table,
        n_loaded,
        n_quarantined,
    )
    return RowLoad(n_loaded, n_quarantined)


def refresh_or_quarantine(
    records_df: DataFrame, table: str, quarantine_table: str, load_id: str
) -> RowLoad:
    """Write valid text records as a new table version and quarantine the rest with their validation errors.

    If no record is valid, the existing rows are rewritten as the new version, so a rollback always undoes this refresh.
    """
    spark = records_df.sparkSession
    definition = get_record_definition(spark, table)
    validated_df = validate_records(records_df, definition)
    invalid_df = get_invalid_records(validated_df, definition, "file_id")
    n_quarantined = write_load(
        invalid_df, quarantine_table, build_quarantine_definition(definition), load_id
    )
    n_loaded = catalog.replace_rows(
        get_valid_rows(validated_df), table, keep_if_empty=True
    )
    if not n_loaded:
        catalog.replace_rows(catalog.read_table(spark, table), table)
    return RowLoad(n_loaded, n_quarantined)


def load_inferred_table(
    spark: SparkSession, source: Location, table: str, sep: str = ","
) -> int:
    """Overwrite a table from CSV files with no declared schema, inferring each column's type from all its values.

    Each column gets the first matching type of int, bigint, double, date, timestamp and boolean, or else string.
    Empty fields are null, and timestamps have no time zone. The files must have the same columns, in any order. They
    are parsed once, and a malformed record fails the load before the table is modified. Returns the row count.
    """
    untyped_df = materialize_parquet(
        read_uniform_csv(spark, source, sep), "untyped_records"
    )
    typed_df = infer_types(untyped_df, untyped_df.columns, ALL_TYPES, look_first=True)
    definition = TableSchema.from_schema(typed_df.schema)
    catalog.create_table(spark, table, definition)
    return catalog.replace_rows(typed_df, table, definition)

"""Read and write CSV files with a header, escaping quotes by doubling them as databases and spreadsheets do.

Values are read exactly, including embedded line endings. Records may end in LF or CRLF, and a record with a stray
or unclosed quote is flagged as malformed instead of consuming adjacent records. A large file is read in parallel
even if it has multiline fields (see ``csv_parts``). Invalid UTF-8 is replaced with U+FFFD.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, min_by, sort_array, when
from pyspark.sql.types import DataType, DecimalType, StringType, StructType

from loadbay.functions import csv_text
from loadbay.functions.sql_text import quoted_col, quote_name, quote_text
from loadbay.functions.values import NUMBER_TYPES, infer_column_type
from loadbay.operators.conform import build_error
from loadbay.operators.joins import join_lookup
from loadbay.operators.rows import derive_once
from loadbay.operators.snapshots import run_with_metrics, save_report
from loadbay.runtime import Location
from loadbay.sources.csv_parts import CsvScan, Source
from loadbay.sources.folders import replacing
from loadbay.sources.joined_files import joining

log = logging.getLogger(__name__)

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Limit the size of part files for tools that cannot split a file.
PART_ROWS = 1_000_000
# Codegen emits one method per step, and the JVM will not compile a much longer method.
_VALUES_PER_STEP = 8
_INFERENCE_SAMPLE_ROWS = 10_000


def read_csv(
    spark: SparkSession,
    source: Source,
    schema: str | None = None,
    sep: str = ",",
    bounded_parts: bool = False,
) -> DataFrame:
    """Read the columns in ``schema``, or the first file's columns as strings, resolved by each file's own header.

    Empty fields become null, short records are padded with nulls and extra fields are ignored. A malformed
    record or a missing column raises an error.

    Set ``bounded_parts`` for size-limited part files, such as ``write_csv`` produces without ``single_file``.
    Given a ``schema``, each is then read once by one task. Otherwise, large files are split and scanned twice.
    """
    scan = CsvScan(spark, source, sep, bounded_parts=bounded_parts and bool(schema))
    if schema:
        return _read_columns(
            scan,
            {column.name: column.dataType for column in StructType.fromDDL(schema)},
        )
    column_names = (
        scan.headers().agg(min_by(expr(_header_names_sql(sep)), "file_path")).first()[0]
    )
    return _read_columns(scan, dict.fromkeys(column_names or [], StringType()))


def read_uniform_csv(spark: SparkSession, source: Source, sep: str = ",") -> DataFrame:
    """Read string columns like ``read_csv``, requiring the same unique, non-empty column names in every file."""
    scan = CsvScan(spark, source, sep)
    header_names = expr(_header_names_sql(sep))
    header_bounds = (agg_fn(sort_array(header_names)) for agg_fn in (F.min, F.max))
    first_header, min_header, max_header = (
        scan.headers().agg(min_by(header_names, "file_path"), *header_bounds).first()
    )
    if first_header is None:
        raise FileNotFoundError(f"{source} holds no file with a header")
    if min_header != max_header:
        raise ValueError(
            f"the files of {source} differ in their columns: {min_header} and {max_header}"
        )
    if len({name.lower() for name in first_header if name}) < len(first_header):
        raise ValueError(
            f"the header of {source} has an empty or repeated name: {first_header}"
        )
    return _read_columns(scan, dict.fromkeys(first_header, StringType()))


def read_csv_by_name(
    spark: SparkSession,
    source: Source,
    column_names: Sequence[str],
    aliases: Mapping[str, str] | None = None,
    sep: str = ",",
) -> DataFrame:
    """Read ``column_names`` as strings like ``read_csv``, falling back to an alias when a file lacks a name.

    A malformed record is parsed to the end of its line and flagged in ``fault``. ``write_leniently`` reports these.
    """
    records_df = _parse_records(
        CsvScan(spark, source, sep),
        _field_positions_sql(column_names, aliases or {}, sep),
    )
    value_exprs = (
        f"nullif(value_{i}, '') AS {quote_name(name)}"
        for i, name in enumerate(column_names)
    )
    return _with_values(records_df, len(column_names)).selectExpr(
        "file_id", "file_path", *value_exprs, "fault"
    )


def read_csv_by_position(
    spark: SparkSession,
    source: Source,
    column_names: Sequence[str],
    sep: str = ",",
    counted: bool = False,
) -> DataFrame:
    """Skip each file's header and map fields to ``column_names`` by position, preserving their exact text.

    An unquoted empty field is null and a quoted one is an empty string. Each record includes its ``file_id``
    and ``file_path``. If it is malformed or has the wrong number of fields, ``fault`` is set and
    ``fault.value`` holds the raw record.

    A file is parsed in one or more parts. With ``counted``, ``n_in_part`` holds the part's record count on the
    first record of each part and is null on the rest.
    """
    scan = CsvScan(spark, source, sep, by_position=True)
    records_df = _parse_records(
        scan, f"sequence(1, {len(column_names)})", n_fields=len(column_names)
    )
    value_exprs = (
        f"value_{i} AS {quote_name(name)}" for i, name in enumerate(column_names)
    )
    count_cols = ["n_in_part"] if counted else []
    return _with_values(records_df, len(column_names)).selectExpr(
        "file_id", "file_path", *value_exprs, "fault", *count_cols
    )


def read_csv_as_lists(spark: SparkSession, source: Source, sep: str = ",") -> DataFrame:
    """Read each record as a ``fields`` array with its file's ``column_names``, for files with an unknown schema.

    An unquoted empty field is null and a quoted one is an empty string. A malformed record raises an error.
    """
    scan = CsvScan(spark, source, sep)
    headers_df = scan.headers().selectExpr(
        "file_path", f"{_header_names_sql(sep)} AS column_names"
    )
    fields_sql = (
        f"transform(fields, field -> {csv_text.parse_field_value('field')}) AS fields"
    )
    return join_lookup(
        _fail_on_malformed(_parse_records(scan)), headers_df, ["file_path"]
    ).selectExpr("column_names", fields_sql)


def infer_types(
    records_df: DataFrame,
    column_names: Sequence[str],
    types: Sequence[str] = NUMBER_TYPES,
    padded: bool = True,
    look_first: bool = False,
) -> DataFrame:
    """Cast each named string column to the first of ``types`` that fits all its values.

    Inference costs an extra scan. Dates, timestamps and booleans are only inferred when listed in ``types``, as in
    ``ALL_TYPES``. Omit ``double`` to keep long ids from losing precision. ``look_first`` checks a sample first and
    suits materialized input: it infers the same types but skips the full scan for most string columns.
    """

    def infer(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
        type_exprs = (
            when(
                count(quoted_col(name)) > 0,
                infer_column_type(quoted_col(name), types, padded),
            )
            for name in columns
        )
        return dict(zip(columns, df.agg(*type_exprs).first())) if columns else {}

    # Later values cannot narrow a column inferred as string from the sample, so the full scan can skip it.
    inferred_types = (
        infer(records_df.limit(_INFERENCE_SAMPLE_ROWS), column_names)
        if look_first
        else dict.fromkeys(column_names)
    )
    inferred_types |= infer(
        records_df, [name for name in column_names if inferred_types[name] != "string"]
    )
    return records_df.withColumns(
        {
            name: quoted_col(name).cast(inferred_types[name] or "string")
            for name in column_names
        }
    )


def write_leniently(
    records_df: DataFrame,
    write_fn: Callable[[DataFrame], object],
    job_name: str,
    report_dir: Location | None = None,
) -> int:
    """Pass all records from ``read_csv_by_name`` to ``write_fn``, report malformed ones and return the row count."""
    metrics = run_with_metrics(records_df, write_fn, n_broken=count("fault"))
    if metrics["n_broken"]:
        malformed_df = records_df.where("fault IS NOT NULL").select(
            "file_id", "file_path", "fault.reason", "fault.value"
        )
        report = save_report(malformed_df, f"{job_name}_broken_records", report_dir)
        log.warning(
            "%s read %d broken records line by line, see %s",
            job_name,
            report.n_rows,
            report.path,
        )
    return metrics["n_rows"]


def write_csv(
    df: DataFrame,
    destination: Location,
    sep: str = ",",
    single_file: bool = False,
    by_delivery: bool = False,
    part_rows: int = PART_ROWS,
    compression: str | None = None,
) -> None:
    """Overwrite the destination folder with CSV that other tools can load. A failure leaves it unchanged.

    Whitespace is preserved. Null is written as an unquoted empty field and an empty string as a quoted one.
    Timestamps without a time zone are truncated to seconds. ``by_delivery`` partitions the output by ``file_id``.
    With ``single_file``, parts are written in parallel and then concatenated. ``bzip2`` is the only
    splittable ``compression`` codec; a ``gzip`` file is streamed by a single task.
    """
    # Cast decimals to strings, as the writer would use scientific notation for high scales, e.g. 0E-18.
    decimal_cols = [
        column.name for column in df.schema if isinstance(column.dataType, DecimalType)
    ]
    df = df.withColumns(
        {name: quoted_col(name).try_cast("string") for name in decimal_cols}
    )
    spark, writer = df.sparkSession, df.write
    if by_delivery:
        writer = (df.repartition("file_id") if single_file else df).write.partitionBy(
            "file_id"
        )
    options = {
        **WRITE_OPTIONS,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
        "maxRecordsPerFile": 0 if single_file else part_rows,
    }
    with replacing(spark, destination) as staging_dir:
        if by_delivery or not single_file:
            writer.options(**options, sep=sep).csv(staging_dir, compression=compression)
            return
        header_df = spark.range(0).select(*(lit("").alias(name) for name in df.columns))
        with joining(spark, staging_dir) as (header_dir, body_dir):
            header_df.write.options(**options, sep=sep).csv(
                header_dir, compression=compression
            )
            writer.options(**options, sep=sep).csv(
                body_dir, compression=compression, header=False
            )


def _header_names_sql(sep: str) -> str:
    return csv_text.parse_fields_permissive(csv_text.strip_line_ending("header"), sep)


def _field_positions_sql(
    column_names: Sequence[str], aliases: Mapping[str, str], sep: str
) -> str:
    """Build SQL for the 1-based position of each column in a file's header, falling back to its alias."""

    def build_position_sql(name: str) -> str:
        candidates = dict.fromkeys([name, aliases.get(name, name)])
        position_exprs = (
            f"nullif(array_position(names, {quote_text(candidate)}), 0)"
            for candidate in candidates
        )
        return f"coalesce({', '.join(position_exprs)}, raise_error(file_path || {quote_text(f' has no column {name}')}))"

    return f"transform(array({_header_names_sql(sep)}), names -> array({', '.join(map(build_position_sql, column_names))}))[0]"


def _read_columns(scan: CsvScan, types: Mapping[str, DataType]) -> DataFrame:
    records_df = _fail_on_malformed(
        _parse_records(scan, _field_positions_sql(list(types), {}, scan.sep))
    )
    value_exprs = (
        f"CAST(nullif(value_{i}, '') AS {sql_type.simpleString()}) AS {quote_name(name)}"
        for i, (name, sql_type) in enumerate(types.items())
    )
    return _with_values(records_df, len(types)).selectExpr(*value_exprs)


def _parse_records(
    scan: CsvScan, positions_sql: str | None = None, n_fields: int | None = None
) -> DataFrame:
    """Parse each record into ``fault`` and either ``fields`` or ``picked``. Headers are skipped unless malformed."""
    is_malformed = csv_text.is_malformed_record("listed.text")
    skips_header = f"starts_file AND {csv_text.is_malformed_record('get(records, 0).text')} IS NOT TRUE"
    records_df = (
        scan.parts(positions_sql, n_fields)
        .selectExpr(
            "*",
            f"int({skips_header}) AS first_place",
            "array_size(records) AS n_places",
        )
        .selectExpr("*", "posexplode_outer(records) AS (place, listed)")
        .where(f"place >= int(starts_file) OR {is_malformed}")
        .selectExpr(
            "*",
            f"NOT {is_malformed} AS is_sound",
            f"{csv_text.strip_line_ending('listed.text')} AS record",
        )
    )
    error = when(expr("NOT is_sound"), build_error("broken", "record"))
    if n_fields is not None:
        error = error.when(
            expr(f"array_size(fields) != {n_fields}"),
            build_error("field_count", "record"),
        )
    fields_df = derive_once(
        records_df, {"fields": csv_text.split_fields("record", scan.sep)}
    )
    n_in_part = expr(
        "if(place = first_place, n_places - first_place, NULL) AS n_in_part"
    )
    return fields_df.select(
        "file_id",
        "file_path",
        "numbers",
        "is_sound",
        "fields",
        "listed.picked",
        error.alias("fault"),
        n_in_part,
    )


def _with_values(records_df: DataFrame, n_values: int) -> DataFrame:
    """Add a ``value_<i>`` column per selected field. Only these are unquoted; an unquoted empty field is null.

    Columns are named by index to avoid collisions with source columns called ``file_id`` or ``fault``.
    """
    for start in range(0, n_values, _VALUES_PER_STEP):
        indices = range(start, min(start + _VALUES_PER_STEP, n_values))
        selected_df = records_df.selectExpr(
            "*", *(f"get(fields, get(numbers, {i}) - 1) AS field_{i}" for i in indices)
        )
        unquoted_exprs = {
            i: csv_text.unquote_permissive(f"field_{i}", "is_sound") for i in indices
        }
        value_exprs = {
            f"value_{i}": f"if(field_{i} != '', {unquoted_exprs[i]}, get(picked, {i}))"
            for i in indices
        }
        records_df = derive_once(selected_df, value_exprs)
    return records_df


def _fail_on_malformed(records_df: DataFrame) -> DataFrame:
    error_sql = "raise_error(concat(file_path, ' has a broken record: ', left(fault.value, 200)))"
    return records_df.where(f"if(fault IS NULL, true, {error_sql})")

"""Raw CSV files stored one per row, with the full contents in ``file_text``.

Intended for a raw zone with many small files whose schemas differ. Each file is parsed using its own
header, and malformed quoting is detected rather than tolerated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    greatest,
    lit,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from loadbay.functions import csv_text
from loadbay.functions.sql_text import quote_name, quote_text
from loadbay.operators.conform import build_error
from loadbay.operators.rows import derive_once
from loadbay.operators.snapshots import materialize_parquet
from loadbay.runtime import Location, get_shuffle_partitions
from loadbay.sources.deliveries import delivery_id_sql, read_deliveries
from loadbay.sources.folders import replacing
from loadbay.sources.small_files import read_small_files, write_small_files

# Records from files above this size are distributed across tasks in chunks of _RECORDS_PER_CHUNK.
LARGE_FILE_BYTES = 1 << 20
_RECORDS_PER_CHUNK = 1000
_RECORDS_PER_PART = 20_000


def read_documents(spark: SparkSession, source: Location, dataset: str) -> DataFrame:
    """Read each file in a folder as one row: ``file_id``, ``dataset``, ``object_name``, ``file_text``."""
    reader = spark.read.options(recursiveFileLookup=True)
    return read_deliveries(
        spark, lambda: reader.text(str(source), wholetext=True)
    ).select(
        "file_id",
        lit(dataset).alias("dataset"),
        col("file_path").alias("object_name"),
        col("value").alias("file_text"),
    )


def read_written_documents(spark: SparkSession, folder: Location) -> DataFrame:
    """Read ``file_id`` and ``file_text`` for each part file from ``write_documents``, opening each only once."""
    select_exprs = (
        f"{delivery_id_sql('file_path')} AS file_id",
        "string(body) AS file_text",
    )
    return materialize_parquet(
        read_small_files(spark, folder).selectExpr(*select_exprs), "written_documents"
    )


def write_documents(records_df: DataFrame, destination: Location) -> None:
    """Overwrite the destination with CSV files, each with its own header, in one folder per ``file_id``.

    ``records_df`` must have ``file_id``, ``header``, ``record_no`` and ``values``, which is null in a placeholder
    row for a file without records. Large files are split into part files that each repeat the header.
    """

    def to_csv_line(array_column: str) -> Column:
        return expr(
            f"array_join(transform({array_column}, text -> {csv_text.quote_if_needed('text')}), ',')"
        )

    part_index = expr(f"coalesce(record_no, 0) div {_RECORDS_PER_PART}").alias("run")
    lines = sort_array(
        collect_list(struct("record_no", to_csv_line("values").alias("line")))
    )["line"]
    parts_df = records_df.groupBy("file_id", "header", part_index).agg(
        concat_ws("\n", to_csv_line("header"), lines).alias("text")
    )
    # The content hash prevents name collisions between files with the same id but different headers.
    file_name_sql = (
        r"format_string('file_id=%s/part-%05d-%s.txt', file_id, run, md5(text)) AS name"
    )
    with replacing(records_df.sparkSession, destination) as staging_dir:
        write_small_files(
            parts_df.selectExpr(file_name_sql, r"binary(text || '\n') AS body"),
            staging_dir,
        )


def with_headers(files_df: DataFrame) -> DataFrame:
    """Add a ``broken`` flag and a ``header`` array of column names, which is null for empty or malformed files."""
    stripped_df = files_df.withColumn(
        "file_text", expr(csv_text.strip_byte_order_mark("file_text"))
    )
    flagged_df = derive_once(
        stripped_df, {"broken": f"NOT {csv_text.is_well_formed('file_text')}"}
    )
    raw_header_df = derive_once(
        flagged_df,
        {"_first": f"if(broken, NULL, {csv_text.first_record('file_text')})"},
    )
    return raw_header_df.withColumn(
        "header", expr(csv_text.parse_fields_permissive("_first"))
    ).drop("_first")


def header_position(name: str, alias: str | None = None) -> Column:
    """Return the 0-based header index of the first exact match for ``name``, falling back to ``alias``, or null."""
    position_exprs = (
        f"nullif(array_position(header, {quote_text(candidate)}), 0)"
        for candidate in (name, alias)
        if candidate
    )
    return expr(f"int(coalesce({', '.join(position_exprs)})) - 1")


def explode_records(files_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per data record: ``file_id``, ``extra_cols``, ``record_no`` and ``fields``.

    ``files_df`` comes from ``with_headers``, and ``extra_cols`` are evaluated once per file. Fields remain
    quoted. A file without records produces one row with a null ``record_no`` so that it can be
    reported; if the file is malformed, that row's ``fault`` holds the error.
    """
    records = when(~col("broken"), expr(csv_text.split_records("file_text")))
    error = when(col("broken"), build_error("broken")).alias("fault")
    exploded_df = records_after_header(files_df, records, *extra_cols, error)
    return derive_once(exploded_df, {"fields": csv_text.split_fields("text")}).drop(
        "text"
    )


def count_records(files_df: DataFrame) -> DataFrame:
    """Return ``file_id``, ``n_records`` (excluding the header) and ``fault`` for each file from ``with_headers``."""
    n_records = when(
        ~col("broken"), size(expr(csv_text.split_records("file_text"))) - 1
    )
    return files_df.select(
        "file_id",
        greatest(n_records, lit(0)).alias("n_records"),
        when(col("broken"), build_error("broken")).alias("fault"),
    )


def records_after_header(
    files_df: DataFrame, records: Column, *extra_cols: Column | str
) -> DataFrame:
    """Explode ``records``, skipping the header, into ``file_id``, ``extra_cols``, ``record_no`` and ``text``.

    Only records from large files are shuffled. A file without data records produces one row with nulls.
    """

    def explode_files(df: DataFrame) -> DataFrame:
        arrays_df = df.select("file_id", *extra_cols, records.alias("_listed"))
        data_records = posexplode_outer(F.slice("_listed", 2, size("_listed")))
        return arrays_df.select(
            *arrays_df.columns[:-1], data_records.alias("record_no", "text")
        )

    is_large = octet_length("file_text") > LARGE_FILE_BYTES
    chunk_index = expr(f"record_no div {_RECORDS_PER_CHUNK}")
    large_df = explode_files(files_df.where(is_large)).repartition(
        get_shuffle_partitions(files_df.sparkSession), "file_id", chunk_index
    )
    exploded_df = explode_files(files_df.where(~is_large)).union(large_df)
    return exploded_df.withColumn("record_no", col("record_no").cast("bigint") + 1)


def field_at(position: int | str) -> Column:
    """Return the field value at a 0-based index, given as an integer or a column name, or null if absent."""
    index = position if isinstance(position, int) else quote_name(position)
    return expr(csv_text.parse_field_value(f"get(fields, {index})"))

"""Schema reports for raw CSV files, given as rows with ``file_id`` and ``file_text``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from loadbay.functions.values import infer_column_type
from loadbay.operators.joins import join_lookup
from loadbay.operators.rows import derive_once
from loadbay.operators.snapshots import materialize
from loadbay.sources.csv_documents import explode_records, field_at, with_headers


def infer_csv_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that holds all values, for each column of each readable file.

    Empty fields are treated as null, spaces around a number are ignored, and a column without values
    defaults to ``string``.
    """
    records = explode_records(with_headers(files), "header")
    cells = records.select(
        "file_id", "fields", posexplode("header").alias("at", "column_name")
    )
    cells = derive_once(cells, {"value": field_at("at")})
    value = when(col("value") != "", col("value"))
    return cells.groupBy(
        "file_id", (col("at") + 1).alias("column_no"), "column_name"
    ).agg(
        infer_column_type(value).alias("inferred_type"),
        count(value).alias("n_values"),
    )


def header_drift_report(files: DataFrame) -> DataFrame:
    """Report files that deviate from their ``dataset``'s expected header, listing missing and extra columns.

    A positional load would silently misalign such a file's columns. The expected header is the
    most common one, with ties broken by the smallest ``file_id``.
    """
    headers = materialize(
        with_headers(files)
        .where("header IS NOT NULL")
        .select("file_id", "dataset", "header")
    )
    expected_headers = (
        headers.groupBy("dataset", "header")
        .agg((-count("*")).alias("rarity"), F.min("file_id").alias("first_file"))
        .groupBy("dataset")
        .agg(min_by("header", struct("rarity", "first_file")).alias("usual"))
    )
    return (
        join_lookup(headers, expected_headers, ["dataset"])
        .where(col("header") != col("usual"))
        .select(
            "file_id",
            "dataset",
            size("header").alias("n_columns"),
            sort_array(array_except("usual", "header")).alias("missing_columns"),
            sort_array(array_except("header", "usual")).alias("extra_columns"),
        )
    )

"""Shared helpers for corpus operators: selecting id, text and vector columns, and filtering rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    lit,
    min_by,
    raise_error,
    struct,
    to_json,
    transform,
    when,
)

from loadbay.functions.sql_text import quote_name
from loadbay.operators.joins import join_lookup
from loadbay.operators.snapshots import create_snapshot
from loadbay.runtime import get_setting_bytes

# A word is a run of characters other than ASCII whitespace, matching Python's ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"

ARROW_BATCH_BYTES = 2 * 1024 * 1024
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Reference a column by its literal name, including any dots and spaces."""
    return col(quote_name(name))


def text_bytes(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("binary"), lit(b""))


def quantize(vector: Column, scale: float, offset: int = 0) -> Column:
    """Quantize each component to ``floor(scale * x) + offset``. Null and non-finite components become null.

    A finite component that overflows a long when quantized raises an error.
    """

    def quantize_component(component: Column) -> Column:
        x = component.cast("double")
        overflow_error = raise_error(
            concat(lit("a component is too large to quantize: "), x.cast("string"))
        )
        return when(F.abs(x) < 2.0**63 / scale, floor(x * scale) + offset).when(
            F.abs(x) < math.inf, overflow_error
        )

    return transform(vector, quantize_component)


def select_ids_and_bytes(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only ``doc_id`` and binary ``text`` to avoid name collisions with an operator's internal columns."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.select(
        column(id_column).cast("long").alias("doc_id"),
        text_bytes(column(text_column)).alias("text"),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, since text batches use many times more memory in Python.

    The setting is not restored, because operators return lazy plans that the caller executes later.
    """
    if not 0 < get_setting_bytes(spark, _ARROW_BATCH_SETTING) <= ARROW_BATCH_BYTES:
        spark.conf.set(_ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def pack_rows_by_id(documents: DataFrame, id_column: str) -> DataFrame:
    """Select ``doc_id`` and pack all columns into a ``row`` struct to avoid ambiguous names in joins."""
    return documents.select(
        column(id_column).cast("long").alias("doc_id"), struct("*").alias("row")
    )


def keep_representatives(
    documents: DataFrame,
    groups: DataFrame,
    representative_column: str,
    id_column: str = "doc_id",
) -> DataFrame:
    """Deduplicate documents by keeping each group's representative, preserving all columns.

    ``groups`` has one row per document, with its ``doc_id`` and its representative's id in
    ``representative_column``. An id identifies one document, so only one row per id is kept.
    Rows with a null id are all kept.
    """
    keep_flags_df = (
        groups.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            bool_or(col("doc_id") == column(representative_column)).alias("stays"),
            count("*").alias("n"),
        )
    )
    duplicates_snapshot = create_snapshot(
        keep_flags_df.where("NOT stays OR n > 1"), n_repeated=count_if("stays")
    )
    packed_df = pack_rows_by_id(documents, id_column)
    deduplicated_df = join_lookup(packed_df, duplicates_snapshot, ["doc_id"], "anti")
    if duplicates_snapshot.figures["n_repeated"]:
        duplicate_id_df = join_lookup(
            packed_df, duplicates_snapshot.rows.where("stays"), ["doc_id"], "semi"
        )
        deduplicated_df = deduplicated_df.union(
            duplicate_id_df.groupBy("doc_id").agg(min_by("row", to_json("row")))
        )
    return deduplicated_df.select("row.*")

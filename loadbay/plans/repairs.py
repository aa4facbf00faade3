"""Repair and reload quarantined records whose invalid values can be corrected unambiguously.

Values are never guessed or rounded: a quantity of ``1.5``, a price of ``1,200``, ``1/2/23`` and a date
without a time all remain quarantined.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, translate, trim, when

from loadbay.definitions import FILE_ID, PURCHASES_SCHEMA, TableSchema, Field
from loadbay.functions.missing import MISSING_MARKERS
from loadbay.operators.conform import validate_records, get_valid_rows
from loadbay.operators.joins import join_lookup
from loadbay.plans.loading import write_load
from loadbay.sources import catalog

REPAIRED_LOAD = "repaired"

_LEDGER = TableSchema.of(Field("target"), Field("batch", "int"), catalog.LOAD_ID)
_FULL_WIDTH_DIGITS = "０１２３４５６７８９"

# Regex patterns and replacements for each data type, applied in order.
_REPAIR_RULES = {
    # Values like 12.0, written by tools that store nullable integers as floats.
    "int": [(r"\A([+-]?[0-9]+)\.0*\z", "$1")],
    # Decimal commas like 2,55. A comma followed by three digits could also be a thousands separator.
    "decimal": [(r"\A([+-]?[0-9]+),([0-9]{1,2})\z", "$1.$2")],
    # Timestamps in the export format, like 2023-05-06 11:20:00.
    "timestamp_ntz": [
        (r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]", "$2/$3/$1 "),
        (r"( [0-9]{1,2}:[0-9]{2}):00\z", "$1"),
    ],
}


def repair_records(records_df: DataFrame, definition: TableSchema) -> DataFrame:
    """Normalize number and date formats in text records, and convert missing-value markers to nulls.

    Valid values keep their meaning, and columns declared as strings are never modified.
    """
    non_string_fields = [field for field in definition.fields if field.type != "string"]
    return records_df.withColumns(
        {field.name: _repair_field(field) for field in non_string_fields}
    )


def reload_quarantine(
    spark: SparkSession,
    quarantine_table: str,
    table: str,
    definition: TableSchema = PURCHASES_SCHEMA,
) -> int:
    """Load the quarantined records that are valid after repair, and return their count.

    The quarantine retains the original text, and reruns are idempotent. In a table partitioned by load, the
    repaired rows form a single load that each run overwrites. In an unpartitioned table, the repairs for each
    quarantined load are appended once: ``<quarantine_table>__repairs`` groups unprocessed loads into one batch,
    and the returned count is for the latest batch.
    """
    quarantined_df = catalog.read_table(spark, quarantine_table)
    target_definition = TableSchema.of(FILE_ID, *definition.fields)

    def repair_and_load(records_df: DataFrame, load_id: str) -> int:
        repaired_df = repair_records(
            records_df.where(col("malformed_record").isNull()), definition
        )
        return write_load(
            get_valid_rows(validate_records(repaired_df, definition), "file_id"),
            table,
            target_definition,
            load_id,
        )

    if not catalog.table_exists(spark, table) or catalog.is_partitioned_by_load(
        spark, table
    ):
        return repair_and_load(quarantined_df, REPAIRED_LOAD)
    ledger_table = f"{quarantine_table}__repairs"
    target = catalog.get_commit_markers_folder(spark, table)
    load_id_column = catalog.LOAD_ID.name
    catalog.create_table(spark, ledger_table, _LEDGER)

    def read_assigned_loads() -> DataFrame:
        return catalog.read_table(spark, ledger_table).where(col("target") == target)

    def reload_batch(batch: int) -> int:
        loads_df = read_assigned_loads().where(col("batch") == batch)
        return repair_and_load(
            join_lookup(quarantined_df, loads_df, [load_id_column], "semi"),
            f"{REPAIRED_LOAD}_{quarantine_table}_{batch}",
        )

    # Retry the last batch in case it was interrupted before being committed to the table.
    last_batch = read_assigned_loads().agg(F.max("batch")).first()[0] or 0
    n_rows = reload_batch(last_batch) if last_batch else 0
    new_loads_df = join_lookup(
        quarantined_df.select(load_id_column).distinct(),
        read_assigned_loads(),
        [load_id_column],
        "anti",
    )
    n_new_loads = catalog.append_once(
        new_loads_df.withColumns({"target": lit(target), "batch": lit(last_batch + 1)}),
        ledger_table,
    )
    return reload_batch(last_batch + 1) if n_new_loads else n_rows


def _repair_field(field: Field) -> Column:
    trimmed = trim(field.name, lit(string.whitespace))
    normalized = translate(trimmed, _FULL_WIDTH_DIGITS, string.digits)
    for pattern, replacement in _REPAIR_RULES.get(field.type.partition("(")[0], []):
        normalized = regexp_replace(normalized, pattern, replacement)
    return when(~trimmed.isin(*MISSING_MARKERS), normalized)

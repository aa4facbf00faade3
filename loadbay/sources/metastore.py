"""Helpers that each run a single atomic statement against the session catalog."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from loadbay.functions.sql_text import quote_table, quote_text


def describe_table(spark: SparkSession, table: str) -> dict:
    """Return the catalog metadata of a table or view, such as ``type``, ``location`` and ``table_properties``."""
    metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(table)} AS JSON").collect()[0][
            0
        ]
    )
    return {"table_properties": {}} | metadata


def list_tables_like(spark: SparkSession, pattern: str) -> list[str]:
    """Return the unqualified names of tables matching a pattern such as ``shop.sales*``."""
    schema, _, table_pattern = pattern.rpartition(".")
    in_clause = f" IN {quote_table(schema)}" if schema else ""
    return [
        row.tableName
        for row in spark.sql(
            f"SHOW TABLES{in_clause} LIKE {quote_text(table_pattern)}"
        ).collect()
    ]


def list_partition_values(spark: SparkSession, table: str) -> list[str]:
    """Return the partition values of a table with a single partition column."""
    return [
        spec.partition("=")[2]
        for (spec,) in spark.sql(f"SHOW PARTITIONS {quote_table(table)}").collect()
    ]


def set_location(spark: SparkSession, table: str, location: str) -> None:
    spark.sql(f"ALTER TABLE {quote_table(table)} SET LOCATION {quote_text(location)}")


def set_property(spark: SparkSession, table: str, name: str, value: str) -> None:
    spark.sql(
        f"ALTER TABLE {quote_table(table)} SET TBLPROPERTIES ({quote_text(name)} = {quote_text(value)})"
    )


def rename(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(f"ALTER TABLE {quote_table(table)} RENAME TO {quote_table(new_name)}")


def drop(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quote_table(table)}")

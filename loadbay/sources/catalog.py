"""Typed Parquet tables in the session catalog.

Spark's built-in overwrite truncates a table before writing, so a failure would lose the existing rows.
``replace_rows`` instead writes a new version and then points the table at it (see ``table_versions``).
Only one writer per table is supported at a time.
"""

from __future__ import annotations

import hashlib
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from loadbay.definitions import TableSchema, Field
from loadbay.functions.sql_text import quote_table, quote_text
from loadbay.operators.conform import enforce_schema
from loadbay.operators.snapshots import run_with_metrics
from loadbay.runtime import (
    Location,
    fresh_folder,
    session_settings,
    join_path,
    generate_unique_name,
)
from loadbay.sources import metastore, table_versions
from loadbay.sources.changes import TableFolder
from loadbay.sources.deliveries import get_listing_settings

LOAD_ID = Field("load_id")

# A keyed table is a view. This property holds the name of its backing table.
CHANGES_PROPERTY = "loadbay.changes"
_COMMIT_MARKERS_PROPERTY = "loadbay.receipts"


def create_schema(
    spark: SparkSession, schema: str, location: Location | None = None
) -> None:
    """Create a schema if it does not exist."""
    location_clause = f" LOCATION {quote_text(str(location))}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quote_table(schema)}{location_clause}")


def create_scratch_table_name(spark: SparkSession, name: str) -> str:
    """Create a unique schema in the shared folder and return a qualified scratch table name in it."""
    schema = generate_unique_name("loadbay")
    create_schema(spark, schema, fresh_folder(spark, name))
    return f"{schema}.{name}"


def create_table(
    spark: SparkSession,
    table: str,
    definition: TableSchema,
    partition_by: Field | None = None,
) -> None:
    """Create a table and its parent schema if they do not exist. An existing table is left unchanged."""
    if table_exists(spark, table):
        return
    if "." in table:
        create_schema(spark, table.rpartition(".")[0])
    # A plain DROP TABLE leaves earlier versions behind, and the first one occupies the table's folder.
    table_versions.drop_version_history(spark, table, exists=False)
    partition_clause = f" PARTITIONED BY ({partition_by.ddl})" if partition_by else ""
    table_ddl = f"({definition.ddl}) USING parquet{partition_clause}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_table(table)} {table_ddl}")


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether the table and its parent schema exist, restoring its backup after an interrupted rebuild."""
    if spark.catalog.tableExists(quote_table(table)):
        return True
    backup_table = table_versions.get_backup_table_name(table)
    if spark.catalog.tableExists(quote_table(backup_table)):
        metastore.rename(spark, backup_table, table)
        return True
    return False


def refresh(spark: SparkSession, table: str) -> None:
    """Finish any interrupted commit and refresh the table so that changes from other sessions are visible."""
    if table_exists(spark, table):
        _get_table_folder(spark, table)
    spark.catalog.refreshTable(quote_table(table))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh the table and return its current rows."""
    refresh(spark, table)
    return spark.table(quote_table(table))


def add_missing_column(spark: SparkSession, table: str, field: Field) -> None:
    """Add a column if it is missing. Existing rows read it as null and are not rewritten."""
    if field.name not in get_table_definition(spark, table).names:
        spark.sql(f"ALTER TABLE {quote_table(table)} ADD COLUMNS ({field.ddl})")


def is_partitioned_by_load(spark: SparkSession, table: str) -> bool:
    """Return whether the table is partitioned by ``LOAD_ID``."""
    return metastore.describe_table(spark, table).get("partition_columns") == [
        LOAD_ID.name
    ]


def get_table_definition(spark: SparkSession, table: str) -> TableSchema:
    """Return the table's declared column types, lengths and defaults."""
    fields = []
    for column in spark.table(quote_table(table)).schema:
        length_match = re.search(
            r"\d+", column.metadata.get("__CHAR_VARCHAR_TYPE_STRING", "")
        )
        length = int(length_match.group()) if length_match else None
        default = column.metadata.get("CURRENT_DEFAULT")
        fields.append(
            Field(column.name, column.dataType.simpleString(), length, default)
        )
    return TableSchema.of(*fields)


def clear_table(spark: SparkSession, table: str) -> None:
    """Truncate the table and reset its commit markers so that earlier loads can be appended again."""
    spark.sql(f"TRUNCATE TABLE {quote_table(table)}")
    spark.sql(
        f"ALTER TABLE {quote_table(table)} UNSET TBLPROPERTIES IF EXISTS ('{_COMMIT_MARKERS_PROPERTY}')"
    )


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a plain or keyed table if it exists, with its versions and any backup from an interrupted rebuild."""
    if not table_exists(spark, table):
        return
    if changes_table := metastore.describe_table(spark, table)["table_properties"].get(
        CHANGES_PROPERTY
    ):
        spark.sql(f"DROP VIEW {quote_table(table)}")
        metastore.drop(spark, changes_table)
        return
    table_versions.drop_version_history(spark, table, exists=True)
    for name in (table_versions.get_backup_table_name(table), table):
        metastore.drop(spark, name)


def append_rows(rows: DataFrame, table: str, partition: str = "") -> int:
    """Append rows by column name in one commit, with an optional ``PARTITION`` clause, and return the row count.

    Missing columns get their default values, while explicit nulls stay null.
    """
    return _insert(rows, f"INTO {quote_table(table)} {partition}")


def append_once(rows: DataFrame, table: str, load_id: str | None = None) -> int:
    """Append rows by column name atomically, even if the process is killed during the commit.

    The append is idempotent per ``load_id``: a committed load is skipped, even if its rows have since been
    rewritten. Returns the load's row count either way. Partitioned, bucketed and non-Parquet tables only
    support a regular append, without a ``load_id``.
    """
    spark = rows.sparkSession
    if load_id is None:
        folder = _get_table_folder(spark, table)
        return (
            _append_files(rows, table, folder) if folder else append_rows(rows, table)
        )
    folder = _require_table_folder(spark, table)
    marker_path = join_path(
        get_commit_markers_folder(spark, table),
        f"{hashlib.sha256(load_id.encode()).hexdigest()}.json",
    )
    previous_commit = folder.read_record(marker_path)
    return (
        previous_commit["n_rows"]
        if previous_commit
        else _append_files(rows, table, folder, marker_path)
    )


def overwrite_load_partition(rows: DataFrame, table: str, load_id: str) -> int:
    """Write one load to a table partitioned by ``LOAD_ID``. A rerun overwrites that load's partition."""
    partition = f"PARTITION ({LOAD_ID.name} = {quote_text(load_id)})"
    return _insert(rows, f"OVERWRITE {quote_table(table)} {partition}")


def overwrite_date_partitions(
    rows: DataFrame, table: str, partition_column: str, first: date, last: date
) -> int:
    """Overwrite the date partitions present in ``rows`` and drop any others from ``first`` to ``last`` inclusive."""
    spark = rows.sparkSession
    target = quote_table(table)
    settings = {
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        **get_listing_settings(spark),
    }
    with session_settings(spark, settings):
        metrics = run_with_metrics(
            rows.hint("rebalance", partition_column),
            lambda df: df.sparkSession.sql(
                _build_insert_statement(f"OVERWRITE {target}"), rows=df
            ),
            days=collect_set(partition_column),
        )
    existing_dates = set(
        map(date.fromisoformat, metastore.list_partition_values(spark, table))
    )
    stale_dates = [
        day
        for day in existing_dates.difference(metrics["days"])
        if first <= day <= last
    ]
    if stale_dates:
        partition_specs = ", ".join(
            f"PARTITION ({partition_column} = '{day}')" for day in stale_dates
        )
        spark.sql(f"ALTER TABLE {target} DROP IF EXISTS {partition_specs}")
    return metrics["n_rows"]


def replace_rows(
    rows: DataFrame,
    table: str,
    definition: TableSchema | None = None,
    keep_if_empty: bool = False,
) -> int:
    """Write ``rows`` as a new table version and return the row count. They may be derived from the current version.

    An interruption at any point leaves either the old rows or the new. The old version is retained until cleanup.

    Passing a different ``definition`` rebuilds the table and drops all history except the replaced version.
    With ``keep_if_empty``, empty input leaves the table unchanged.
    """
    spark = rows.sparkSession
    _require_table_folder(spark, table)
    if metastore.describe_table(spark, table)["type"] != "MANAGED":
        raise ValueError(f"only a managed table can be replaced, unlike {table}")
    if definition and definition != get_table_definition(spark, table):
        return _rebuild_table(rows, table, definition, keep_if_empty)
    with table_versions.next_version(spark, table) as staged_version:
        n_rows = append_rows(rows, staged_version.table)
        staged_version.wanted = n_rows > 0 or not keep_if_empty
    return n_rows


def save_table(rows: DataFrame, table: str) -> DataFrame:
    """Create or overwrite a result table with ``rows`` and return its new contents."""
    spark = rows.sparkSession
    if table_exists(spark, table):
        replace_rows(rows, table)
    else:
        create_table(spark, table, TableSchema.from_schema(rows.schema))
        append_rows(rows, table)
    return read_table(spark, table)


def get_commit_markers_folder(spark: SparkSession, table: str) -> str:
    """Return the table's commit marker folder. It outlives the data folder, but a recreated table gets a new one."""
    metadata = metastore.describe_table(spark, table)
    folder = metadata["table_properties"].get(_COMMIT_MARKERS_PROPERTY)
    if folder is None:
        folder = join_path(
            metadata["location"].rstrip("/").rpartition("/")[0],
            generate_unique_name("_receipts"),
        )
        metastore.set_property(spark, table, _COMMIT_MARKERS_PROPERTY, folder)
    return folder


def _append_files(
    rows: DataFrame, table: str, folder: TableFolder, receipt: str | None = None
) -> int:
    spark = rows.sparkSession
    staging_dir = folder.new_staging_folder()
    n_rows = run_with_metrics(
        enforce_schema(rows, get_table_definition(spark, table)),
        lambda df: df.write.parquet(staging_dir),
    )["n_rows"]
    folder.commit(staging_dir, n_rows, receipt)
    spark.catalog.refreshTable(quote_table(table))
    return n_rows


def _build_insert_statement(target: str) -> str:
    escaped = target.replace("{", "{{").replace("}", "}}")
    return f"INSERT {escaped} BY NAME SELECT * FROM {{rows}}"


def _insert(rows: DataFrame, target: str) -> int:
    statement = _build_insert_statement(target)
    return run_with_metrics(rows, lambda df: df.sparkSession.sql(statement, rows=df))[
        "n_rows"
    ]


def _get_table_folder(spark: SparkSession, table: str) -> TableFolder | None:
    """Finish any pending commit and return the folder, or None for a partitioned, bucketed or non-Parquet table."""
    metadata = metastore.describe_table(spark, table)
    if metadata.get("provider", "").lower() != "parquet" or metadata.keys() & {
        "partition_columns",
        "num_buckets",
    }:
        return None
    folder = TableFolder(spark, metadata["location"])
    folder.finish_pending()
    return folder


def _require_table_folder(spark: SparkSession, table: str) -> TableFolder:
    folder = _get_table_folder(spark, table) if table_exists(spark, table) else None
    if folder is None:
        raise ValueError(
            f"only a Parquet table without partitions or buckets can be changed, unlike {table}"
        )
    return folder


def _rebuild_table(
    rows: DataFrame, table: str, definition: TableSchema, keep_if_empty: bool
) -> int:
    """Swap in a table with a new schema. ``table_exists`` rolls back a swap interrupted between the renames."""
    spark = rows.sparkSession
    staging_table = generate_unique_name(f"{table}__next")
    create_table(spark, staging_table, definition)
    try:
        n_rows = append_rows(rows, staging_table)
        if n_rows or not keep_if_empty:
            table_versions.swap_table(spark, table, staging_table)
    finally:
        table_exists(spark, table)
        metastore.drop(spark, staging_table)
    return n_rows

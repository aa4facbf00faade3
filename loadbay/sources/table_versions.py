"""Table versioning: history, rollback and cleanup.

Each version is a separate table, ``<table>__version_<n>``, with a fixed location. The main table points to the
current version's location and switches versions in a single catalog update. Readers therefore always see a complete
version, and in-flight queries can finish unless a cleanup drops their version. Appends go to the current version.
A table supports only one writer at a time, and the operations in this module count as writers.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from loadbay.functions.sql_text import quote_table
from loadbay.runtime import generate_unique_name
from loadbay.sources import metastore

log = logging.getLogger(__name__)

# Once a version is fully written, this property holds the number of the version it replaced (0 if none).
_REPLACED_VERSION_PROPERTY = "loadbay.replaced_version"
_UNFINISHED = "unfinished"


@dataclass(frozen=True)
class Version:
    """A table version and its backing ``table``. ``replaced`` is None if the write was interrupted."""

    number: int
    table: str
    location: str
    replaced: int | None
    is_current: bool


def stored_versions(spark: SparkSession, table: str) -> list[Version]:
    """Return the completed versions, newest first. A table that was never replaced is itself version 1."""
    completed_versions = [
        version
        for version in _iter_versions(spark, table, _get_table_location(spark, table))
        if version.replaced is not None
    ]
    return completed_versions or [
        Version(1, table, _get_table_location(spark, table), 0, True)
    ]


def restore_version(
    spark: SparkSession, table: str, number: int | None = None
) -> Version:
    """Restore version ``number``, or roll back the table's last replacement if no number is given.

    All versions are retained unless the target version has an incompatible schema, which requires ``swap_table``.
    """
    versions = stored_versions(spark, table)
    target_number = number or next(
        (version.replaced for version in versions if version.is_current), None
    )
    target_version = next(
        (version for version in versions if version.number == target_number), None
    )
    if target_version is None:
        raise LookupError(
            f"{table} has no such version, only {[version.number for version in versions]}"
        )
    # Columns added after the target version was written are read as null.
    target_columns, current_columns = (
        metastore.describe_table(spark, name)["columns"]
        for name in (target_version.table, table)
    )
    if target_columns != current_columns[: len(target_columns)]:
        return swap_table(spark, table, target_version.table)
    metastore.set_location(spark, table, target_version.location)
    log.info("%s is at version %d again", table, target_version.number)
    return replace(target_version, is_current=True)


def remove_old_versions(spark: SparkSession, table: str, keep: int = 0) -> int:
    """Drop all versions except the current one and the ``keep`` newest others, and return the number dropped.

    Incomplete versions left by interrupted writes are also dropped. Queries still reading a dropped version fail.
    """
    inactive_versions = [
        version
        for version in _iter_versions(spark, table, _get_table_location(spark, table))
        if not version.is_current
    ]
    retained_versions = [
        version for version in inactive_versions if version.replaced is not None
    ][:keep]
    for version in inactive_versions:
        if version not in retained_versions:
            metastore.drop(spark, version.table)
    return len(inactive_versions) - len(retained_versions)


@dataclass
class StagedVersion:
    """An empty staging ``table`` to write to. Set ``wanted`` to False to drop it instead of committing it."""

    table: str
    wanted: bool = True


@contextmanager
def next_version(spark: SparkSession, table: str) -> Iterator[StagedVersion]:
    """Yield a staged version with the table's schema, and commit it as the current version if the block succeeds."""
    location = _get_table_location(spark, table)
    latest_number = _get_latest_version_number(spark, table, location)
    current_number = next(
        (
            version.number
            for version in _iter_versions(spark, table, location)
            if version.is_current
        ),
        0,
    )
    if not current_number:
        current_number = latest_number = latest_number + 1
        metastore.set_location(
            spark, _create_version_table(spark, table, current_number, "0"), location
        )
    staged = StagedVersion(
        _create_version_table(spark, table, latest_number + 1, _UNFINISHED)
    )
    try:
        yield staged
    except Exception:
        staged.wanted = False
        raise
    finally:
        if not staged.wanted:
            metastore.drop(spark, staged.table)
    if staged.wanted:
        metastore.set_property(
            spark, staged.table, _REPLACED_VERSION_PROPERTY, str(current_number)
        )
        metastore.set_location(spark, table, _get_table_location(spark, staged.table))


def swap_table(spark: SparkSession, table: str, replacement_table: str) -> Version:
    """Replace ``table`` with a populated ``replacement_table`` that has a different schema.

    The history is reset to two versions: the previous table, kept for rollback, and its replacement.
    No single catalog update can do this, so the tables are renamed, which moves their directories and fails in-flight
    queries. If the swap is interrupted between renames, the table remains under ``get_backup_table_name(table)``.
    """
    latest_number = _get_latest_version_number(
        spark, table, _get_table_location(spark, table)
    )
    staging_table = generate_unique_name(f"{table}__next")
    backup_table = get_backup_table_name(table)
    metastore.rename(spark, replacement_table, staging_table)
    drop_version_history(spark, table, exists=True)
    metastore.drop(spark, backup_table)
    metastore.rename(spark, table, backup_table)
    metastore.rename(spark, staging_table, table)
    metastore.set_property(spark, backup_table, _REPLACED_VERSION_PROPERTY, "0")
    metastore.rename(
        spark, backup_table, _get_version_table_name(table, latest_number + 1)
    )
    current_version = Version(
        latest_number + 2,
        _create_version_table(spark, table, latest_number + 2, str(latest_number + 1)),
        _get_table_location(spark, table),
        latest_number + 1,
        True,
    )
    metastore.set_location(spark, current_version.table, current_version.location)
    log.warning(
        "%s has a new definition, and its former rows are version %d",
        table,
        current_version.replaced,
    )
    return current_version


def get_backup_table_name(table: str) -> str:
    """Return the temporary name given to the original table during a swap."""
    return f"{table}__retired"


def drop_version_history(spark: SparkSession, table: str, exists: bool) -> None:
    """Drop all versions. If the table still ``exists``, its current data is preserved."""
    for version in list(
        _iter_versions(
            spark, table, _get_table_location(spark, table) if exists else None
        )
    ):
        if version.is_current:
            metastore.set_location(
                spark, version.table, generate_unique_name(version.location)
            )
        metastore.drop(spark, version.table)


def _get_latest_version_number(spark: SparkSession, table: str, location: str) -> int:
    """Return the highest version number in the catalog or the table's location, or 0 if there is none.

    An interrupted swap can leave the table pointing to the directory of a version that is no longer in the catalog.
    """
    return max(
        [
            0,
            *_list_version_numbers(spark, table),
            *map(int, re.findall(r"__version_(\d+)$", location)),
        ]
    )


def _iter_versions(
    spark: SparkSession, table: str, current_location: str | None
) -> Iterator[Version]:
    for number in sorted(_list_version_numbers(spark, table), reverse=True):
        metadata = metastore.describe_table(
            spark, _get_version_table_name(table, number)
        )
        if replaced_version := metadata["table_properties"].get(
            _REPLACED_VERSION_PROPERTY
        ):
            location = metadata["location"]
            replaced_version = (
                None if replaced_version == _UNFINISHED else int(replaced_version)
            )
            yield Version(
                number,
                _get_version_table_name(table, number),
                location,
                replaced_version,
                location == current_location,
            )


def _list_version_numbers(spark: SparkSession, table: str) -> list[int]:
    suffixes = (
        name.rpartition("_")[2]
        for name in metastore.list_tables_like(
            spark, _get_version_table_name(table, "*")
        )
    )
    return [int(suffix) for suffix in suffixes if suffix.isdigit()]


def _get_version_table_name(table: str, number: int | str) -> str:
    return f"{table}__version_{number}"


def _get_table_location(spark: SparkSession, table: str) -> str:
    return metastore.describe_table(spark, table)["location"]


def _create_version_table(
    spark: SparkSession, table: str, number: int, replaced_version: str
) -> str:
    version_table = _get_version_table_name(table, number)
    properties = (
        f"TBLPROPERTIES ('{_REPLACED_VERSION_PROPERTY}' = '{replaced_version}')"
    )
    spark.sql(
        f"CREATE TABLE {quote_table(version_table)} LIKE {quote_table(table)} {properties}"
    )
    return version_table

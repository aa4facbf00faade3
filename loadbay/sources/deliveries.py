"""Track the lineage of records in a source directory back to their delivery.

A delivery is a single file, or a directory named ``file_id=<number>`` with any number of part files,
which are read in parallel. A file outside such a directory uses a hash of its path as its ID.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadbay.runtime import LISTING_PARALLELISM_KEY, Location, session_settings

_FOLDER_PREFIX = "/file_id="


def get_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that limit file listing to one wave of tasks. By default Spark runs one task per directory."""
    return {LISTING_PARALLELISM_KEY: spark.sparkContext.defaultParallelism}


def read_deliveries(spark: SparkSession, reader: Callable[[], DataFrame]) -> DataFrame:
    """Call a file reader and add ``file_id`` and ``file_path`` columns to the result."""
    with session_settings(spark, get_listing_settings(spark)):
        df = reader()
    return df.selectExpr(
        f"{delivery_id_sql('_metadata.file_path')} AS file_id",
        "_metadata.file_path",
        "*",
    )


def delivery_id_sql(path: str) -> str:
    """Build a SQL expression that derives the delivery ID from a file path."""
    parsed_id = f"try_cast(substring_index(substring_index({path}, '{_FOLDER_PREFIX}', -1), '/', 1) AS bigint)"
    return f"coalesce(if(contains({path}, '{_FOLDER_PREFIX}'), {parsed_id}, NULL), xxhash64({path}))"


def require_delivery(spark: SparkSession, source: Location) -> None:
    """Raise unless the source has a non-empty file. Hidden files, such as those left by a killed writer, are ignored."""
    with session_settings(spark, get_listing_settings(spark)):
        files_df = spark.read.load(
            str(source), format="binaryFile", recursiveFileLookup=True
        )
    if files_df.where("length > 0").isEmpty():
        raise FileNotFoundError(f"{source} holds no data file")

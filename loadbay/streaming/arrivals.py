"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from loadbay.definitions import TableSchema
from loadbay.runtime import Location, is_local, session_settings, get_shuffle_partitions
from loadbay.sources.deliveries import get_listing_settings

# By default, Spark ignores files more than a week older than the newest file it has seen.
_ALL_FILES_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": True}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_SMALL_BATCH_BYTES_PER_TASK = 6 << 20

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes the available files and stops.
    The checkpoint and the stream's outputs must stay in sync: never reset one without the other.
    """

    checkpoint: Location
    interval: str | None = None


def read_parquet_stream(
    spark: SparkSession,
    source: Location,
    table_schema: TableSchema,
    batch_bytes: int = 2**36,
) -> DataFrame:
    """Read incoming Parquet files as a streaming DataFrame."""
    return (
        _create_stream_reader(spark, batch_bytes)
        .schema(table_schema.schema)
        .parquet(_to_exact_glob(source))
    )


def get_small_batch_bytes(spark: SparkSession) -> int:
    """Return a ``batch_bytes`` limit for streams whose tasks hold all their rows in memory.

    A backlog is split into more micro-batches. This bounds the input to each scan task and state partition,
    unless a single file exceeds the bound.
    """
    return _SMALL_BATCH_BYTES_PER_TASK * min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )


def read_file_path_stream(
    spark: SparkSession, source: Location, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Stream the ``path`` of each new file without opening it, up to ``max_files_per_trigger`` per micro-batch."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, **_ALL_FILES_OPTIONS
    ).format("binaryFile")
    return (
        reader.schema(_BINARY_FILE_SCHEMA).load(_to_exact_glob(source)).select("path")
    )


def get_escaped_paths(batch_df: DataFrame) -> list[str]:
    """Collect the paths in a ``read_file_path_stream`` micro-batch, with glob characters escaped."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for (path,) in batch_df.collect()]


def get_load_id(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch load ID that is unique across streams.

    The ID is stable across restarts because the query ID is stored in the checkpoint.
    """
    return f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}_{batch_id}"


def start(
    df: DataFrame, writer: DataStreamWriter, run: Run, large_state: bool = False
) -> StreamingQuery:
    """Start the query. Set ``large_state`` to keep state that grows with the data in RocksDB, off the JVM heap."""
    spark = df.sparkSession
    settings = {
        **get_listing_settings(spark),
        **(_ROCKSDB_STATE_SETTINGS if large_state else {}),
    }
    if is_local(spark):
        # Each state partition has its own state store and files, and is never coalesced.
        cores = spark.sparkContext.defaultParallelism
        settings["spark.sql.shuffle.partitions"] = min(
            get_shuffle_partitions(spark), cores
        )
    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    with session_settings(spark, settings):
        return (
            writer.option("checkpointLocation", str(run.checkpoint))
            .trigger(**trigger)
            .start()
        )


def _create_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, **_ALL_FILES_OPTIONS
    )


def _to_exact_glob(source: Location) -> str:
    """Return a glob matching only ``source``. Unlike a plain path, a glob may refer to a file or a missing location."""
    path = str(source).rstrip("/")
    return f"{path[:-1]}[{path[-1]}]" if path[-1].isalnum() else path

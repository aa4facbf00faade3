"""Write, list and read large numbers of small files directly on the executors.

Spark's file sink commits files sequentially on the driver, and its file source holds the full listing in driver
memory. With one directory for each of a million deliveries, that overhead far exceeds the cost of the data itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from loadbay.runtime import (
    Location,
    qualify_uri,
    register_module_by_value,
    get_shuffle_partitions,
)
from loadbay.sources.folders import HadoopFiles
from loadbay.sources.stores import get_session_filesystems

register_module_by_value(__name__)

_HIDDEN_PREFIXES = ("_", ".")
_NAMES_PER_BATCH = 10_000
_BATCH_BYTES = 4 << 20


def write_small_files(files_df: DataFrame, output_dir: str) -> None:
    """Write each row's binary ``body`` to its unique relative path ``name`` under ``output_dir``.

    The directory must not have readers yet. Each file is written to a temporary path and renamed once complete,
    so task retries are idempotent.
    """
    spark = files_df.sparkSession
    registry = get_session_filesystems(spark)
    uri = qualify_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = registry.open(uri)
        for batch in batches:
            for name, body in zip(batch["name"].to_pylist(), batch["body"]):
                parent = f"{root}/{name}".rpartition("/")[0]
                filesystem.create_dir(parent)
                temp_path = f"{parent}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as output:
                    output.write(body.as_buffer())
                filesystem.move(temp_path, f"{root}/{name}")
        yield from ()

    files_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
    HadoopFiles(spark, output_dir).write(f"{output_dir}/_SUCCESS", b"")


def read_small_files(spark: SparkSession, input_dir: Location) -> DataFrame:
    """Recursively read the non-hidden files in a directory into ``file_path`` and binary ``body`` columns.

    A single task lists the top-level entries. These are repartitioned, then traversed and read in parallel.
    """
    registry = get_session_filesystems(spark)
    uri = qualify_uri(spark, input_dir).rstrip("/")

    def list_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = registry.open(uri)
        entries = _list_visible_entries(filesystem, root)
        while chunk := [
            {"path": entry.path, "is_file": entry.is_file}
            for entry in islice(entries, _NAMES_PER_BATCH)
        ]:
            yield pa.RecordBatch.from_pylist(chunk)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = registry.open(uri)
        buffered_rows, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for path in _walk_files(filesystem, **entry):
                with filesystem.open_input_stream(path) as stream:
                    buffered_rows.append(
                        {
                            "file_path": uri + quote(path[len(root) :], safe="/="),
                            "body": stream.read(),
                        }
                    )
                buffered_bytes += len(path) + len(buffered_rows[-1]["body"])
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows)
                    buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows)

    entries_df = spark.range(0, 1, numPartitions=1).mapInArrow(
        list_entries, "path string, is_file boolean"
    )
    return entries_df.repartition(get_shuffle_partitions(spark), "path").mapInArrow(
        read_partition, "file_path string, body binary"
    )


def _list_visible_entries(
    filesystem: fs.FileSystem, directory: str
) -> Iterator[fs.FileInfo]:
    return (
        entry
        for entry in filesystem.get_file_info(fs.FileSelector(directory))
        if not entry.base_name.startswith(_HIDDEN_PREFIXES)
    )


def _walk_files(filesystem: fs.FileSystem, path: str, is_file: bool) -> Iterator[str]:
    if is_file:
        yield path
        return
    for entry in _list_visible_entries(filesystem, path):
        yield from _walk_files(filesystem, entry.path, entry.is_file)

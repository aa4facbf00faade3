"""Concatenate part files written by parallel tasks into a single output file.

Each task serializes and compresses its own part file, and the part sizes determine each part's output offset. On a
mounted file system, tasks copy the parts in parallel, one byte range per task. Other stores do not support
random-access writes, so a single task streams the parts sequentially. Concatenated gzip or bzip2 parts form a valid
file of the same format.
"""

from __future__ import annotations

import os
import re
import shutil
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from loadbay.runtime import qualify_uri, register_module_by_value, join_path
from loadbay.sources.folders import HadoopFiles
from loadbay.sources.remote_files import CHUNK_BYTES
from loadbay.sources.stores import get_session_filesystems

register_module_by_value(__name__)

_MOUNTED_SCHEMES = ("file",)
# A single split of a highly compressed table can produce a part file larger than 1 GB.
_RANGE_BYTES = 128 << 20


@contextmanager
def joining(spark: SparkSession, folder: str) -> Iterator[tuple[str, str]]:
    """Yield header and body staging paths for Spark, then concatenate their parts into one file in a new ``folder``."""
    filesystem = HadoopFiles(spark, folder)
    with filesystem.scratch_folder(join_path(folder, "_parts")) as staging_dir:
        section_dirs = join_path(staging_dir, "head"), join_path(staging_dir, "body")
        yield section_dirs
        parts = [
            (join_path(section_dir, name), size)
            for section_dir in section_dirs
            for name, size in sorted(
                filesystem.sizes(section_dir).items(),
                key=lambda part: _part_sort_key(part[0]),
            )
            if not name.startswith(("_", "."))
        ]
        _concatenate_parts(
            spark, parts, join_path(folder, parts[0][0].rpartition("/")[2])
        )
    filesystem.write(join_path(folder, "_SUCCESS"), b"")


def _part_sort_key(name: str) -> list[int]:
    """Return a key that sorts part files numerically by task number, regardless of digit count."""
    return [int(digits) for digits in re.findall(r"[0-9]+", name)]


def _concatenate_parts(
    spark: SparkSession, parts: Sequence[tuple[str, int]], target: str
) -> None:
    filesystems, target = get_session_filesystems(spark), qualify_uri(spark, target)
    source_uris = [qualify_uri(spark, path) for path, _ in parts]

    def copy_part(source_uri: str, output) -> None:
        filesystem, path = filesystems.open(source_uri)
        with filesystem.open_input_stream(path, compression=None) as stream:
            shutil.copyfileobj(stream, output, CHUNK_BYTES)

    def copy_range(byte_range: tuple[str, int, int]) -> None:
        source_uri, part_offset, range_start = byte_range
        filesystem, path = filesystems.open(source_uri)
        with open(
            os.open(filesystems.open(target)[1], os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        ) as output:
            output.seek(part_offset + range_start)
            with filesystem.open_input_file(path) as part_file:
                shutil.copyfileobj(
                    part_file.get_stream(range_start, _RANGE_BYTES), output, CHUNK_BYTES
                )

    def copy_sequentially(ordered_uris: Sequence[str]) -> None:
        filesystem, path = filesystems.open(target)
        with filesystem.open_output_stream(path, compression=None) as output:
            for source_uri in ordered_uris:
                copy_part(source_uri, output)

    if urlsplit(target).scheme in _MOUNTED_SCHEMES:
        part_offsets = accumulate((size for _, size in parts), initial=0)
        byte_ranges = [
            (source_uri, part_offset, range_start)
            for source_uri, part_offset, (_, size) in zip(
                source_uris, part_offsets, parts
            )
            for range_start in range(0, max(size, 1), _RANGE_BYTES)
        ]
        spark.sparkContext.parallelize(byte_ranges, len(byte_ranges)).foreach(
            copy_range
        )
    else:
        spark.sparkContext.parallelize([source_uris], 1).foreach(copy_sequentially)

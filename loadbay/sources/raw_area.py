"""Copy remote files to the raw area byte for byte, using the executors.

Each object is written to a hidden staging path and then moved into place, so partial writes are never visible. Large
objects are fetched in parallel, one byte range per task. On a mounted file system, tasks write to a shared staging
file, which is then hashed incrementally by passing the digest state from one task to the next. Object stores do not
support random-access writes, so each task writes a part file, and the task that computes the checksum concatenates
the parts as it reads them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, lit, sequence, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.operators.snapshots import materialize, create_snapshot
from loadbay.runtime import (
    Location,
    qualify_uri,
    register_module_by_value,
    get_shuffle_partitions,
)
from loadbay.sources.digests import can_resume, resume_sha256
from loadbay.sources.remote_files import CHUNK_BYTES, FetchError, RemoteFile
from loadbay.sources.stores import FileSystemRegistry, get_session_filesystems

register_module_by_value(__name__)

_INCOMING_FOLDER = "_incoming"
_MAX_PART_LENGTH = 200
_MAX_PATH_LENGTH = 800
# Bytes of an object hashed per round. Each round is a Spark job, so this is independent of the fetch range size.
_TURN_BYTES = 256 << 20
_STORE_RESULT_SCHEMA = "n_bytes long, sha256 string"
_FETCH_RESULT_SCHEMA = (
    f"{_STORE_RESULT_SCHEMA}, error string, version string, draft string"
)


def encode_object_path(name: str) -> str:
    """Return the relative storage path for an object. Names like ``data/stock_1.csv`` are unchanged.

    Names are untrusted input, so they are percent-encoded to prevent collisions, path traversal
    and paths that Spark treats as hidden. Encoded folder names never contain a dot and file names
    always do, so ``a`` and ``a/b`` can coexist.
    """
    *folders, file_name = (_encode_path_segment(segment) for segment in name.split("/"))
    folders = [folder.replace(".", "%2E") or "%" for folder in folders]
    segments = [*folders, file_name if "." in file_name else f"{file_name}%.object"]
    path = "/".join(segments)
    if len(path) > _MAX_PATH_LENGTH or max(map(len, segments)) > _MAX_PART_LENGTH:
        return f"%long/{hashlib.sha256(name.encode()).hexdigest()}.object"
    return path


def store_bodies(objects_df: DataFrame, raw_area: Location) -> DataFrame:
    """Store each row's binary ``body`` under its unique ``object_name``.

    Returns the remaining columns plus the stored ``n_bytes`` and ``sha256``. Files are written
    lazily when the result is evaluated, and re-evaluation is idempotent.
    """
    return _map_rows(
        objects_df, raw_area, RawArea.store_body, _STORE_RESULT_SCHEMA, dropped="body"
    )


def fetch_urls(
    manifest_df: DataFrame, raw_area: Location, timeout_seconds: float, range_bytes: int
) -> DataFrame:
    """Copy each ``url`` to its unique ``object_name``, and return both with ``n_bytes``, ``sha256`` and ``error``.

    Files larger than ``range_bytes`` are fetched in ranges of that size if the host supports range requests. A file
    that changes during the download is reported in ``error`` and is not stored.
    """
    n_partitions = get_shuffle_partitions(manifest_df.sparkSession)
    # The manifest is tiny but references large files, so partition by row count instead of by size.
    urls_df = manifest_df.select("url", "object_name").repartition(
        n_partitions, "object_name"
    )
    options = {"timeout_seconds": timeout_seconds, "range_bytes": range_bytes}
    staged_bytes = when(col("draft").isNotNull(), col("n_bytes"))
    n_ranges = ceil(staged_bytes / range_bytes)
    fetches = _map_rows(
        urls_df,
        raw_area,
        partial(RawArea.fetch_or_begin, **options),
        _FETCH_RESULT_SCHEMA,
    )
    fetches = create_snapshot(
        fetches,
        n_ranges=F.sum(n_ranges),
        n_drafts=count("draft"),
        longest=F.max(staged_bytes),
    )
    results_df = fetches.rows.where("draft IS NULL")
    if fetches.figures["n_ranges"]:
        ranges_df = fetches.rows.withColumn(
            "part", explode(sequence(lit(0), n_ranges - 1))
        )
        ranges_df = ranges_df.repartition(
            min(fetches.figures["n_ranges"], 16 * n_partitions)
        )
        parts_df = materialize(
            _map_rows(ranges_df, raw_area, partial(RawArea.fetch_range, **options))
        )
        group_columns = [name for name in results_df.columns if name != "error"]
        staged_df = parts_df.groupBy(*group_columns).agg(
            F.min("error").alias("error"), count("*").alias("n_parts")
        )
        staged_df = staged_df.repartition(
            min(fetches.figures["n_drafts"], 16 * n_partitions)
        )
        finalized_df = _map_rows(
            _hash_incrementally(staged_df, raw_area, fetches.figures["longest"]),
            raw_area,
            RawArea.finish,
        )
        results_df = results_df.unionByName(
            materialize(finalized_df).select(*results_df.columns)
        )
    return results_df.drop("version", "draft")


class RawArea:
    """Per-task access to the raw area. Each operation takes a row, returns column updates and is safe to retry."""

    def __init__(self, filesystems: FileSystemRegistry, uri: str):
        self._stores, (self._files, self._root) = filesystems, filesystems.open(uri)
        self._writes_in_place = isinstance(self._files, fs.LocalFileSystem)

    def store_body(self, row: dict) -> dict:
        return self._store([row["body"]], self._path(row))

    def fetch_or_begin(
        self, row: dict, timeout_seconds: float, range_bytes: int
    ) -> dict:
        """Fetch and store the whole file, or allocate a staging path (``draft``) for a ranged download."""
        try:
            with RemoteFile(self._stores, row["url"], timeout_seconds) as remote:
                if remote.version is None or remote.size <= range_bytes:
                    return self._store(remote.chunks(), self._path(row))
        except FetchError as error:
            return {"error": str(error)}
        staging_path = self._new_draft()
        if self._writes_in_place:
            self._files.open_output_stream(staging_path, compression=None).close()
        return {
            "n_bytes": remote.size,
            "version": remote.version,
            "draft": staging_path,
        }

    def fetch_range(self, row: dict, timeout_seconds: float, range_bytes: int) -> dict:
        byte_range = row["part"] * range_bytes, min(
            (row["part"] + 1) * range_bytes, row["n_bytes"]
        )
        try:
            with RemoteFile(
                self._stores, row["url"], timeout_seconds, byte_range
            ) as remote:
                if remote.version != row["version"]:
                    raise FetchError("the file changed while it was being copied")
                if self._writes_in_place:
                    with open(row["draft"], "r+b") as output:
                        output.seek(byte_range[0])
                        output.writelines(remote.chunks())
                else:
                    self._store(remote.chunks(), f"{row['draft']}.{row['part']}")
        except FetchError as error:
            return {"error": str(error)}
        return {}

    def hash_turn(self, row: dict) -> dict:
        """Update the digest state with the next range of the staging file. ``finish`` hashes the final range."""
        start = row["n_hashed"]
        end = row["n_hashed"] + _TURN_BYTES
        if (
            row["error"]
            or end >= row["n_bytes"]
            or not (self._writes_in_place and can_resume())
        ):
            return {}
        digest_state, _ = resume_sha256(
            row["digest_state"], self._read([row["draft"]], (start, end))
        )
        return {"n_hashed": end, "digest_state": digest_state}

    def finish(self, row: dict) -> dict:
        """Commit the object if all of its ranges succeeded, and always remove its staging files from this run."""
        staging_path = row["draft"]
        path = self._path(row)
        result = {"n_bytes": None}
        parts = (
            [staging_path]
            if self._writes_in_place
            else [f"{staging_path}.{i}" for i in range(row["n_parts"])]
        )
        remaining_parts = [
            file_info.path
            for file_info in self._files.get_file_info(parts)
            if file_info.is_file
        ]
        if not row["error"] and remaining_parts == parts and not self._writes_in_place:
            result = self._store(self._read(parts), path)
        elif not row["error"]:
            # Parts are missing only if an earlier attempt of this task already committed the object.
            if remaining_parts == parts:
                self._files.create_dir(path.rpartition("/")[0])
                self._files.move(remaining_parts.pop(), path)
            result = self._hash_rest(row, path)
        for part in remaining_parts:
            self._files.delete_file(part)
        return result

    def _hash_rest(self, row: dict, path: str) -> dict:
        if not (row.get("digest_state") and can_resume()):
            return _hash_chunks(self._read([path]))
        _, sha256 = resume_sha256(
            row["digest_state"], self._read([path], (row["n_hashed"], row["n_bytes"]))
        )
        return {"n_bytes": row["n_bytes"], "sha256": sha256}

    def _path(self, row: dict) -> str:
        return f"{self._root}/{encode_object_path(row['object_name'])}"

    def _new_draft(self) -> str:
        self._files.create_dir(f"{self._root}/{_INCOMING_FOLDER}")
        return f"{self._root}/{_INCOMING_FOLDER}/{uuid.uuid4().hex}"

    def _store(self, chunks: Iterable[bytes], path: str) -> dict:
        staging_path = self._new_draft()
        try:
            with self._files.open_output_stream(
                staging_path, compression=None
            ) as output:
                result = _hash_chunks(chunks, output.write)
            self._files.create_dir(path.rpartition("/")[0])
            self._files.move(staging_path, path)
        except Exception:
            if self._files.get_file_info(staging_path).is_file:
                self._files.delete_file(staging_path)
            raise
        return result

    def _read(
        self, paths: Iterable[str], byte_range: tuple[int, int] | None = None
    ) -> Iterator[bytes]:
        for path in paths:
            with self._files.open_input_file(path) as file:
                stream = (
                    file.get_stream(byte_range[0], byte_range[1] - byte_range[0])
                    if byte_range
                    else file
                )
                yield from iter(partial(stream.read, CHUNK_BYTES), b"")


def _hash_incrementally(
    staged_df: DataFrame, raw_area: Location, longest: int
) -> DataFrame:
    """Hash staging files in parallel, adding each file's ``digest_state`` after its first ``n_hashed`` bytes."""
    staged_df = staged_df.selectExpr(
        "*", "0L AS n_hashed", "CAST(NULL AS binary) AS digest_state"
    )
    for _ in range((longest - 1) // _TURN_BYTES):
        snapshot = create_snapshot(
            _map_rows(staged_df, raw_area, RawArea.hash_turn),
            n_begun=count("digest_state"),
        )
        staged_df = snapshot.rows
        if not snapshot.figures["n_begun"]:
            break
    return staged_df


def _hash_chunks(
    chunks: Iterable[bytes], write: Callable[[bytes], object] = len
) -> dict:
    digest, n_bytes = hashlib.sha256(), 0
    for chunk in chunks:
        write(chunk)
        digest.update(chunk)
        n_bytes += len(chunk)
    return {"n_bytes": n_bytes, "sha256": digest.hexdigest()}


def _encode_path_segment(part: str) -> str:
    encoded = quote(part, safe="")
    return (
        f"%{ord(encoded[0]):02X}{encoded[1:]}"
        if encoded.startswith((".", "_"))
        else encoded
    )


def _map_rows(
    rows: DataFrame,
    raw_area: Location,
    func: Callable[[RawArea, dict], dict],
    added_ddl: str = "",
    dropped: str = "",
) -> DataFrame:
    """Apply ``func`` to each row and merge its result into existing columns or those declared in ``added_ddl``."""
    filesystems = get_session_filesystems(rows.sparkSession)
    uri = qualify_uri(rows.sparkSession, raw_area)
    schema = StructType(
        [
            *rows.drop(dropped).schema,
            *(StructType.fromDDL(added_ddl) if added_ddl else ()),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        area = RawArea(filesystems, uri)
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [row | func(area, row) for row in batch.to_pylist()], arrow_schema
            )

    return rows.mapInArrow(process_batches, schema)

"""Read and write WARC 1.1 archives compressed with a Zstandard dictionary.

Each task writes one ``.warc.zst`` file. It trains a dictionary on the file's first records and stores it in
a leading skippable frame. Each record is compressed as a separate frame to allow random access by offset,
while the dictionary recovers most of the cross-record compression.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from itertools import chain, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex, when

from loadbay.llm.documents import (
    ARROW_BATCH_BYTES,
    column,
    text_bytes,
    limit_arrow_batch_size,
)
from loadbay.operators.joins import join_lookup
from loadbay.runtime import (
    Location,
    qualify_uri,
    register_module_by_value,
    get_shuffle_partitions,
    join_path,
)
from loadbay.sources.folders import HadoopFiles
from loadbay.sources.stores import FileSystemRegistry, get_session_filesystems

register_module_by_value(__name__)

# Magic numbers for the skippable frame that holds the dictionary and for a regular Zstandard frame.
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisits/identical-payload-digest"
_INDEX_FOLDER = "index"
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 32
_MAX_SAMPLE_BYTES = 16 * 1024
_READ_BYTES = 64 * 1024

_INDEX_SCHEMA = "page_id long, file string, offset long, length long"
_INDEX_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    destination: Location,
    min_revisit_bytes: int = 0,
    dictionary_bytes: int = 110 * 1024,
    level: int = 3,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one WARC record per page to a new folder and return each record's ``file``, ``offset`` and ``length``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response record and the others as revisit records. Rows tied for the largest id are all responses; a null id
    sorts lowest. A null payload is treated as empty, and a null or empty URL is replaced with a URN. Each page is
    one record held in memory, regardless of size. Empty input produces no archives, and other columns are ignored.

    Each file is renamed to a deterministic name once complete, so task retries after executor loss create no
    duplicates. The index is written to the same folder last. A file with too little training data has no
    dictionary frame.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    folder = qualify_uri(spark, destination)
    stores = get_session_filesystems(spark)
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_bytes(column(payload_column))
    hashed_df = pages.select(
        column(id_column).cast("long").alias("page_id"),
        column(url_column).cast("string").alias("url"),
        payload.alias("payload"),
        when(F.length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256))).alias(
            "content"
        ),
    )
    originals_df = (
        hashed_df.where("content IS NOT NULL")
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    records_df = join_lookup(hashed_df, originals_df, ["content"], "left").selectExpr(
        "page_id",
        "url",
        "payload",
        "IF(original.page_id <=> page_id, NULL, original) AS original",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_pages = (page for batch in batches for page in batch.to_pylist())
        warc_records = (
            (page["page_id"], _format_record(page, folder, warc_date))
            for page in partition_pages
        )
        index_entries = _write_file(
            warc_records, stores, folder, dictionary_bytes, level
        )
        while chunk := list(islice(index_entries, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, _INDEX_ARROW_SCHEMA)

    if HadoopFiles(spark, destination).exists(str(destination)):
        raise FileExistsError(f"archives are never replaced, and {destination} exists")
    index_path = join_path(destination, _INDEX_FOLDER)
    records_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(index_path)
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_path)


def read_archives(spark: SparkSession, source: Location) -> DataFrame:
    """Read the response and revisit records from a folder's ``.warc.zst`` files, streaming each file.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` (base32
    SHA-1 without a prefix) and ``payload``. A revisit record has a null payload but reports the size and digest
    of the original. A corrupt file or a payload digest mismatch fails the job.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(str(source))
    )
    paths_df = files_df.select(col("_metadata.file_path").alias("path"))
    repartitioned_df = paths_df.repartition(get_shuffle_partitions(spark), "path")
    return repartitioned_df.mapInArrow(
        partial(_read_files, get_session_filesystems(spark)), _RECORD_SCHEMA
    )


def _format_record(page: Mapping, folder: str, warc_date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = _digest(payload)

    def build_record_id(target_page: Mapping) -> str:
        name = f"{folder} {target_page['page_id']} {digest} {_encode_target_uri(target_page)}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1\r\n", warc_header.encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def _encode_target_uri(page: Mapping) -> str:
    """Return the page URL, percent-encoding characters that are invalid in a header line or URI."""
    return quote(
        page["url"] or f"urn:page:{page['page_id']}", safe="%/:?#[]@!$&'()*+,;="
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _write_file(
    records: Iterator[tuple[int | None, bytes]],
    stores: FileSystemRegistry,
    folder: str,
    dictionary_bytes: int,
    level: int,
) -> Iterator[dict]:
    training_records, n_bytes = [], 0
    while n_bytes < dictionary_bytes * _SAMPLE_BYTES_PER_DICTIONARY_BYTE and (
        entry := next(records, None)
    ):
        training_records.append(entry)
        n_bytes += len(entry[1])
    if not training_records:
        return
    dictionary = _train_dictionary(
        [record for _, record in training_records], dictionary_bytes, level
    )
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )

    task_context = TaskContext.get()
    file_name = f"part-{task_context.partitionId():05d}.warc.zst"
    filesystem, root = stores.open(folder)
    filesystem.create_dir(root)
    temp_path = f"{root}/.{file_name}.attempt-{task_context.taskAttemptId()}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as archive:
        offset = 0
        if dictionary is not None:
            compressed_dict = zstandard.ZstdCompressor(
                level=level, write_checksum=True
            ).compress(dictionary.as_bytes())
            offset += archive.write(
                DICTIONARY_MAGIC
                + struct.pack("<I", len(compressed_dict))
                + compressed_dict
            )
        for page_id, record in chain(training_records, records):
            length = archive.write(compressor.compress(record))
            yield {
                "page_id": page_id,
                "file": file_name,
                "offset": offset,
                "length": length,
            }
            offset += length
    filesystem.move(temp_path, f"{root}/{file_name}")


def _train_dictionary(
    records: list[bytes], size: int, level: int
) -> zstandard.ZstdCompressionDict | None:
    """Train a Zstandard dictionary, or return None if training fails.

    The size is capped at a tenth of the sample bytes (or 1 KiB, if larger), since a bigger dictionary would
    cost more space than it saves.
    """
    samples = [
        record[start : start + _MAX_SAMPLE_BYTES]
        for record in records
        for start in range(0, len(record), _MAX_SAMPLE_BYTES)
    ]
    size = min(size, max(sum(map(len, samples)) // 10, 1024))
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=8, steps=1, split_point=1.0, level=level
        )
    except zstandard.ZstdError:
        return None


def _read_files(
    stores: FileSystemRegistry, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        filesystem, path = stores.open(uri)
        with filesystem.open_input_file(path) as archive:
            frames = map(io.BytesIO, _decompress_frames(archive))
            yield from _to_record_batches(
                chain.from_iterable(map(_read_records, frames))
            )


def _decompress_frames(archive: BinaryIO) -> Iterator[bytes]:
    """Yield each decompressed frame after the dictionary. A plain stream reader would not detect truncation."""
    dictionary = None
    if archive.read(4) == DICTIONARY_MAGIC:
        dictionary_data = archive.read(struct.unpack("<I", archive.read(4))[0])
        if dictionary_data.startswith(_FRAME_MAGIC):
            dictionary_data = zstandard.ZstdDecompressor().decompress(dictionary_data)
        dictionary = zstandard.ZstdCompressionDict(dictionary_data)
    else:
        archive.seek(0)
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    buffer = b""
    while buffer := buffer or archive.read(_READ_BYTES):
        frame = decompressor.decompressobj()
        chunks = [frame.decompress(buffer)]
        while not frame.eof:
            if not (buffer := archive.read(_READ_BYTES)):
                raise ValueError("the archive's last frame is cut short")
            chunks.append(frame.decompress(buffer))
        buffer = frame.unused_data
        yield b"".join(chunks)


def _read_records(stream: BinaryIO) -> Iterator[dict]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record was expected, not {version[:40]!r}")
        fields = _parse_headers(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        if fields["warc-type"] in ("response", "revisit"):
            yield _record_to_row(fields, block)


def _record_to_row(fields: Mapping[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(b"\r\n\r\n")
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "response":
        expected_digest = digest
        size = len(payload)
        digest = _digest(payload)
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(
                f"the payload of record {fields.get('warc-record-id')} does not match its digest"
            )
    else:
        payload = None
        size = _parse_optional_int(
            _parse_headers(http_header.split(b"\r\n")[1:]).get("content-length")
        )
    return {
        "page_id": _parse_optional_int(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": _parse_optional_int(fields.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in pairs}


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    buffered_rows, n_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        n_bytes += len(row["payload"] or b"") + 256
        if n_bytes >= ARROW_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_ARROW_SCHEMA)
            buffered_rows, n_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_ARROW_SCHEMA)

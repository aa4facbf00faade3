import base64
import hashlib
import struct

import pytest
import zstandard

from loadbay.llm.warc import DICTIONARY_MAGIC, read_archives, write_archives
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

PAGES_SCHEMA = "page_id long, url string, html string, payload string, content string"


def create_pages_df(spark, rows, partitions=2):
    return spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], PAGES_SCHEMA
    ).repartition(partitions)


def generate_site_pages(n_pages):
    """Generate synthetic pages that share an HTML template."""
    template = f"<html><nav>{generate_text(0, 150)}</nav><p>{{}}</p><footer>{generate_text(1, 100)}</footer></html>"
    return [
        (i, f"https://example.org/{i}", template.format(generate_text(10 + i, 30)))
        for i in range(n_pages)
    ]


def reference_records(rows, min_revisit_bytes):
    payloads = [(html or "").encode() for _, _, html in rows]
    for (page_id, _, _), payload in zip(rows, payloads):
        max_page_id = max(
            row[0] or 0
            for row, other_payload in zip(rows, payloads)
            if other_payload == payload
        )
        is_revisit = len(payload) >= min_revisit_bytes and (page_id or 0) != max_page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record = (
            ("revisit", max_page_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        yield page_id, len(payload), digest, *record


@pytest.mark.parametrize("min_revisit_bytes", [0, 10])
def test_pages_round_trip(spark, tmp_path, min_revisit_bytes):
    rows = generate_site_pages(40) + [
        (100 + i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    rows += [
        (200, "http://a/ b\r\nWARC-Type: é", "\r\n\r\nWARC/1.1\r\n"),
        (201, "", generate_text(2, 500_000)),
    ]
    rows += [
        rows[3],
        (None, "http://no.id", rows[4][2]),
        (300, "http://copy", rows[5][2]),
    ]
    archive_dir = tmp_path / "with space"
    write_archives(create_pages_df(spark, rows), archive_dir, min_revisit_bytes)
    records_df = read_archives(spark, archive_dir)
    assert_same_rows(
        records_df.select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "payload",
        ),
        reference_records(rows, min_revisit_bytes),
    )
    assert (
        records_df.where("page_id = 200").first().url
        == "http://a/%20b%0D%0AWARC-Type:%20%C3%A9"
    )


def test_each_record_decompresses_independently_with_header_dictionary(spark, tmp_path):
    index = collect_rows(
        write_archives(
            create_pages_df(spark, generate_site_pages(300), partitions=1),
            tmp_path / "archives",
        )
    )
    (file_name,) = {file_name for _, file_name, _, _ in index}
    data = (tmp_path / "archives" / file_name).read_bytes()
    assert data[:4] == DICTIONARY_MAGIC
    (dictionary_size,) = struct.unpack("<I", data[4:8])
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8 : 8 + dictionary_size])
    )
    assert 8 + dictionary_size + sum(length for *_, length in index) == len(data)

    size_without_dictionary = 0
    for page_id, _, offset, length in index:
        record = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(
            data[offset : offset + length]
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and f"WARC-Page-ID: {page_id}\r\n".encode() in record
        )
        size_without_dictionary += len(zstandard.compress(record))
    assert len(data) < size_without_dictionary / 2


@pytest.mark.parametrize("n_pages", [0, 1])
def test_handles_too_few_pages_to_train_dictionary(spark, tmp_path, n_pages):
    assert (
        write_archives(
            create_pages_df(spark, generate_site_pages(n_pages)), tmp_path / "archives"
        ).count()
        == n_pages
    )
    assert read_archives(spark, tmp_path / "archives").count() == n_pages


def test_rejects_overwrite_and_detects_truncated_archive(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    write_archives(
        create_pages_df(spark, generate_site_pages(30), partitions=1), archive_dir
    )
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, generate_site_pages(1)), archive_dir)
    # Truncate the file to simulate corruption.
    (archive,) = archive_dir.glob("*.warc.zst")
    archive.write_bytes(archive.read_bytes()[:-40])
    with pytest.raises(Exception, match="cut short"):
        read_archives(spark, archive_dir).collect()

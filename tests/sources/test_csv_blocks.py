"""Tests that block and whole-file CSV reads agree on arbitrary bytes. The malformed data is synthetic."""

import bz2
import gzip
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode

from loadbay.plans import purchases, reviews
from loadbay.runtime import session_settings, get_shared_folder
from loadbay.sources import catalog, csv_parts
from loadbay.sources.csv_files import (
    read_csv,
    read_csv_as_lists,
    read_csv_by_name,
    read_csv_by_position,
)
from loadbay.sources.csv_lines import LineParser
from tests.building import make_purchase_csv, record, write_files
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import get_folder_bytes, get_shuffle_write_bytes

CSV_FRAGMENTS = [
    b'"',
    b'"',
    b'""',
    b",",
    b"\n",
    b"\n",
    b"\r\n",
    b"\r",
    b"a",
    b',"',
    b'",',
    b'"\n',
    "é".encode(),
    b"\xe2\x82",
]
FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
RECORD_PATTERN = re.compile(rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*)(?:\r?\n|\Z)")
LINE_PATTERN = re.compile(r"([^\n]*?)(?:\r?\n|\Z)")


@pytest.fixture(autouse=True)
def large_from_16_mb(spark):
    with session_settings(spark, {csv_parts.WHOLE_FILE_SETTING: 16 << 20}):
        yield


def override_block_sizes(spark, block_bytes, whole_file_bytes=0):
    overrides = {
        "spark.sql.files.maxPartitionBytes": block_bytes,
        csv_parts.WHOLE_FILE_SETTING: whole_file_bytes,
    }
    return session_settings(spark, overrides)


def reference_records(text):
    """Parse sequentially and yield (record, is_malformed), consuming one line where no valid record starts."""
    pos = 0
    while pos < len(text):
        match = RECORD_PATTERN.match(text, pos) or LINE_PATTERN.match(text, pos)
        pos = match.end()
        if match[1]:
            yield match[1], match.re is LINE_PATTERN


def split_line_ending(raw_record):
    return re.sub(r"\r?\n\Z", "", raw_record), raw_record.endswith("\n")


@settings(max_examples=400, deadline=None)
@given(
    pieces=st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=40),
    batch_lines=st.integers(1, 6),
)
def test_line_parser_matches_reference_for_any_batch_size(pieces, batch_lines):
    text = b"".join(pieces).decode(errors="replace")
    lines = pa.array(text.encode().split(b"\n"))
    batches = (
        lines[start : start + batch_lines]
        for start in range(0, len(lines), batch_lines)
    )
    actual = [
        split_line_ending(raw_record.decode())
        for part in LineParser(",").records(batches)
        for raw_record in part.to_pylist()
    ]
    assert actual == list(reference_records(text + "\n"))


@pytest.mark.parametrize(
    "seed, block_bytes, kept_bytes", [(0, 9, 100), (1, 16, 3), (2, 40, 100)]
)
def test_block_and_whole_file_scans_return_same_records(
    spark, tmp_path, monkeypatch, seed, block_bytes, kept_bytes
):
    rng = random.Random(seed)
    filler = b"x\n" * block_bytes
    contents = [
        b"".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(3 * block_bytes)))
        for _ in range(30)
    ] + [
        b'"\n' * (2 * block_bytes + 1),
        b'"a header' + filler + b'",b\r\n1,2',
        b"\xef\xbb\xbf" + b"\r\n" * block_bytes + b'a,"late\nheader"\n1,2\r',
        b'a\n"closed before a lone return' + filler + b'"\r',
        b'a\n"never closed' + filler + b'6" plate\n"b\n"',
    ]
    expected = []
    for file_id, content in enumerate(contents):
        (tmp_path / f"file_id={file_id}").mkdir()
        (tmp_path / f"file_id={file_id}/part.csv").write_bytes(content)
        records = list(reference_records(content.decode("utf-8-sig", errors="replace")))
        expected += [
            (file_id, records[0], i == 0, parsed_record)
            for i, parsed_record in enumerate(records)
        ]

    monkeypatch.setattr(csv_parts, "KEPT_EDGE_BYTES", kept_bytes)
    for whole_file_bytes in (1 << 20, 0):
        with override_block_sizes(spark, block_bytes, whole_file_bytes):
            scan = csv_parts.CsvScan(spark, tmp_path)
        headers = dict(collect_rows(scan.headers()))
        parts_df = scan.parts().withColumn("records", col("records.text"))
        actual = [
            (
                part.file_id,
                split_line_ending(headers[part.file_path]),
                part.starts_file and i == 0,
                split_line_ending(raw_record),
            )
            for part in parts_df.collect()
            for i, raw_record in enumerate(part.records)
        ]
        assert_same_rows(actual, expected)


@pytest.mark.parametrize("sep", [",", "§"])
def test_block_and_whole_file_reads_return_same_rows(spark, tmp_path, monkeypatch, sep):
    rng = random.Random(sep)
    fields = [
        b"",
        b"plain",
        "é".encode(),
        b'""',
        b'"q"',
        b'"a,\n""b"""',
        b'"\r\n"',
        b'""""',
    ]

    def make_line(noise_fragments):
        sampled_fields = rng.choices(fields, k=rng.choice([1, 3, 4, 4, 4, 6]))
        return b",".join(sampled_fields) + (
            rng.choice(noise_fragments) if rng.random() < 0.1 else b""
        )

    noise_by_header = {
        "a,b,c,d": CSV_FRAGMENTS[:-1],
        'c,"x\ny","a",d': CSV_FRAGMENTS[:-1],
        "d,c,b,a": [*CSV_FRAGMENTS, b"\xed\xa0\x80"],
    }
    for i, (header, noise_fragments) in enumerate(noise_by_header.items()):
        content = b"\n".join(
            [header.encode(), *(make_line(noise_fragments) for _ in range(1500))]
        )
        (tmp_path / f"{i}.csv").write_bytes(content.replace(b",", sep.encode()))

    def read_by_name_and_position():
        by_name_df = read_csv_by_name(
            spark, tmp_path, ["d", "first", "a"], {"first": "a"}, sep
        )
        dfs = [
            by_name_df,
            read_csv_by_position(spark, tmp_path, ["a", "b", "c", "d"], sep),
        ]
        return [
            row
            for df in dfs
            for row in collect_rows(df.select("*", "fault.*").drop("fault"))
        ]

    whole_file_rows = read_by_name_and_position()
    with override_block_sizes(spark, 5000):
        assert_same_rows(read_by_name_and_position(), whole_file_rows)


def test_small_compressed_file_is_still_streamed(spark, tmp_path):
    compressed = gzip.compress(b"a,b\r\n" + b'1,"two\nlines"\r\n' * 30_000)
    (tmp_path / "a.csv.gz").write_bytes(compressed)
    with override_block_sizes(spark, 100, 2 * len(compressed)):
        assert csv_parts.CsvScan(spark, tmp_path).parts().count() > 5
        assert_same_rows(
            read_csv_as_lists(spark, tmp_path),
            [(["a", "b"], ["1", "two\nlines"])] * 30_000,
        )


@pytest.mark.parametrize("suffix, pack", [("gz", gzip.compress), ("bz2", bz2.compress)])
def test_block_and_whole_file_scans_agree_on_compressed_files(
    spark, tmp_path, suffix, pack
):
    """The largest file spans several bzip2 blocks so that it is split at block boundaries."""
    rng = random.Random(suffix)
    contents = [
        b"".join(rng.choices(CSV_FRAGMENTS, k=length))
        for length in (*range(0, 60, 10), 250_000)
    ]
    contents += [
        b"a,b\r",
        b"a\r\n1\r\n",
        b"a\n1\r\r",
        b'\xef\xbb\xbfa\n"two\nlines"\r',
        b'a\n6" plate\r',
    ]
    expected = []
    for file_id, content in enumerate(contents):
        (tmp_path / f"file_id={file_id}").mkdir()
        (tmp_path / f"file_id={file_id}/part.csv.{suffix}").write_bytes(
            pack(content, compresslevel=1)
        )
        expected += [
            (file_id, parsed_record)
            for parsed_record in reference_records(
                content.decode("utf-8-sig", errors="replace") + "\n"
            )
        ]

    for whole_file_bytes in (16 << 20, 0):
        with override_block_sizes(spark, 20_000, whole_file_bytes):
            parts_df = csv_parts.CsvScan(spark, tmp_path).parts()
        raw_records = collect_rows(parts_df.select("file_id", explode("records.text")))
        assert_same_rows(
            [(file_id, split_line_ending(text)) for file_id, text in raw_records],
            expected,
        )


def test_large_file_listed_twice_is_read_once(spark, tmp_path):
    write_files(tmp_path, {"a.csv": "a\n1\n"})
    with override_block_sizes(spark, 100):
        assert collect_rows(
            read_csv(spark, [str(tmp_path), str(tmp_path / "a.csv")], "a int")
        ) == [(1,)]


@pytest.mark.parametrize("strays", [[20_000], [20_000, 70_001]])
def test_stray_quotes_in_large_file_do_not_corrupt_other_records(
    spark, tmp_path, strays
):
    text = "a good film,\n" + "in many ways " * 13 + '\nand "so" on'
    escaped_text = text.replace('"', '""')
    lines = [
        f'7,a good 6" plate,{i}' if i in strays else f'7,"{escaped_text}",{i}'
        for i in range(100_000)
    ]
    source = write_files(
        tmp_path / "in",
        {"reviews.csv": "\n".join(["cid,review_str,id_review", *lines])},
    )
    assert get_folder_bytes(source) > 16 << 20

    counts_df = (
        read_csv_by_name(spark, source, ["review_str"])
        .groupBy("review_str", "fault.reason")
        .count()
    )
    assert_same_rows(
        counts_df,
        [
            (text, None, 100_000 - len(strays)),
            ('a good 6" plate', "broken", len(strays)),
        ],
    )

    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    stored_bytes_before = get_folder_bytes(get_shared_folder(spark))
    assert reviews.classify_reviews(spark, source, tmp_path / "out") == 100_000
    assert get_shuffle_write_bytes(
        spark
    ) - shuffle_bytes_before < 0.01 * get_folder_bytes(source)
    assert get_folder_bytes(
        get_shared_folder(spark)
    ) - stored_bytes_before < 0.01 * get_folder_bytes(source)
    assert (
        read_csv(spark, tmp_path / "out")
        .where("is_positive = 1")
        .select("review_id")
        .distinct()
        .count()
        == 100_000
    )


def test_large_file_load_has_minimal_shuffle(spark, tmp_path, table):
    records = [
        record(invoice_number=str(i), detail="a mug\n" + "of some size " * 10)
        for i in range(100_000)
    ]
    source = write_files(tmp_path, {1: make_purchase_csv(*records)})
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert purchases.import_purchases(spark, source, table).rows_loaded == 100_000
    assert get_shuffle_write_bytes(
        spark
    ) - shuffle_bytes_before < 0.01 * get_folder_bytes(source)


def test_distant_stray_quotes_do_not_cause_partition_skew(spark, tmp_path):
    lines = ["7," + "x" * 180] * 100_000
    lines[10], lines[-10] = '7,"an open quote', '7,a 6" plate'
    write_files(tmp_path, {"a.csv": "\n".join(["a,b", *lines])})
    partition_ids_df = read_csv_by_position(spark, tmp_path, ["a", "b"]).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size for _, size in collect_rows(partition_ids_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 30_000


def test_record_spanning_multiple_blocks_is_read_intact(spark, tmp_path):
    long_field = (
        "one of very many lines of a single field, which runs on through several blocks\n"
        * 230_000
    )
    write_files(tmp_path, {"a.csv": f'a,b\n1,"{long_field}"\n2,short\n'})
    assert sorted(collect_rows(read_csv(spark, tmp_path, "a int, b string"))) == [
        (1, long_field),
        (2, "short"),
    ]

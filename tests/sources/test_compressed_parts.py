"""Tests that compressed files read by a single task are decompressed once. The malformed data is synthetic."""

import bz2
import gzip
import random

import pytest

from loadbay.sources.csv_files import read_csv_by_position
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import stages_run
from tests.sources.test_csv_blocks import CSV_FRAGMENTS, override_block_sizes


@pytest.mark.parametrize("suffix, pack", [("gz", gzip.compress), ("bz2", bz2.compress)])
def test_single_block_file_is_scanned_once(spark, tmp_path, suffix, pack):
    for i in range(3):
        (tmp_path / f"{i}.csv.{suffix}").write_bytes(
            pack(b"a,b\n" + b'1,"two\nlines"\n' * 100)
        )
    with stages_run(spark) as stages, override_block_sizes(spark, 20_000):
        records = collect_rows(
            read_csv_by_position(spark, tmp_path, ["a", "b"]).select("a", "b", "fault")
        )
    assert records == [("1", "two\nlines", None)] * 300
    assert sum(stage.inputRecords() for stage in stages) == 3 * 201


def test_mixed_split_and_unsplit_files_match_whole_file_read(spark, tmp_path):
    rng = random.Random(0)
    contents = [
        b"".join(rng.choices(CSV_FRAGMENTS, k=length))
        for length in (*range(0, 80, 10), 150_000)
    ]
    contents += [
        b"a,b\r",
        b"\n\r\na,b\r\n1,\r\n",
        b"a,b\n1,2\r\r",
        b'\xef\xbb\xbf"a",b\n"two\nlines",""\r',
        b'a"\n1,2',
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv.bz2").write_bytes(bz2.compress(content, compresslevel=1))
    (tmp_path / "plain.csv").write_bytes(b"a,b\n1,2\r")
    columns = ("file_path", "a", "b", "fault.*")
    whole_file_rows = collect_rows(
        read_csv_by_position(spark, tmp_path, ["a", "b"]).select(*columns)
    )
    with override_block_sizes(spark, 20_000):
        assert_same_rows(
            read_csv_by_position(spark, tmp_path, ["a", "b"]).select(*columns),
            whole_file_rows,
        )

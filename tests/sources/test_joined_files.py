"""Tests for writing a single output file from parallel tasks."""

import bz2
import gzip

import pytest

from loadbay.runtime import session_settings
from loadbay.sources import joined_files
from loadbay.sources.csv_files import read_csv, write_csv
from loadbay.sources.csv_parts import WHOLE_FILE_SETTING
from tests.building import append_failing_task
from tests.comparing import assert_same_rows
from tests.measuring import get_shuffle_write_bytes, stages_run

NOTES_CSV = "id,note\n" + "".join(f'{row_id},"a\nb"\n' for row_id in range(600))


def create_notes_df(spark):
    return spark.range(0, 600, numPartitions=12).selectExpr("id", r"'a\nb' AS note")


@pytest.mark.parametrize(
    "compression, unpack, mounted",
    [
        (None, bytes, True),
        (None, bytes, False),
        ("gzip", gzip.decompress, True),
        ("bzip2", bz2.decompress, True),
    ],
)
def test_single_file_write_does_not_shuffle(
    spark, tmp_path, monkeypatch, compression, unpack, mounted
):
    monkeypatch.setattr(joined_files, "_MOUNTED_SCHEMES", ("file",) if mounted else ())
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    output_dir = tmp_path / "one file"
    write_csv(
        create_notes_df(spark), output_dir, single_file=True, compression=compression
    )
    assert get_shuffle_write_bytes(spark) == shuffle_bytes_before
    (output_file,) = (
        path for path in output_dir.rglob("*") if "_SUCCESS" not in path.name
    )
    assert unpack(output_file.read_bytes()).decode() == NOTES_CSV
    for whole_file_bytes in (0, 2**20) if compression else (2**20,):
        with session_settings(spark, {WHOLE_FILE_SETTING: whole_file_bytes}):
            assert_same_rows(
                read_csv(spark, output_dir, "id int, note string"),
                [(n, "a\nb") for n in range(600)],
            )


def test_empty_single_file_has_header_and_survives_failed_overwrite(spark, tmp_path):
    write_csv(
        create_notes_df(spark).where("id < 0"), tmp_path / "out", single_file=True
    )
    with pytest.raises(Exception, match="is not true"):
        write_csv(
            append_failing_task(create_notes_df(spark)),
            tmp_path / "out",
            single_file=True,
        )
    assert [path.read_text() for path in tmp_path.rglob("*.csv")] == ["id,note\n"]


@pytest.mark.parametrize("n_rows, n_ranges", [(100, 4), (101, 5)])
def test_large_part_file_is_copied_in_parallel_byte_ranges(
    spark, tmp_path, monkeypatch, n_rows, n_ranges
):
    monkeypatch.setattr(joined_files, "_RANGE_BYTES", 100, raising=False)
    with stages_run(spark) as stages:
        write_csv(
            spark.range(100, 100 + n_rows, numPartitions=1),
            tmp_path / "out",
            single_file=True,
        )
    (output_file,) = tmp_path.rglob("*.csv")
    assert output_file.read_text() == "id\n" + "".join(
        f"{row_id}\n" for row_id in range(100, 100 + n_rows)
    )
    # The header is a separate part file, so it adds one task.
    assert stages[-1].numTasks() == 1 + n_ranges

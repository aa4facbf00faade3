"""Tests that a large landed file gets the correct SHA-256 without any single task reading the whole file."""

import hashlib
import random

import pytest
from pyspark import TaskContext

from loadbay.plans.landing import land_urls
from loadbay.sources import raw_area
from tests.building import create_df
from tests.comparing import assert_same_rows

# Not a multiple of the SHA-256 block size, so each hashing round carries buffered bytes into the next.
TURN_BYTES = 100_003
RANGE_BYTES = 60_000


@pytest.fixture
def bytes_read(monkeypatch, tmp_path_factory):
    """Reduce the bytes hashed per round and return a function listing how many raw area bytes each task read."""
    log_dir = tmp_path_factory.mktemp("reads")
    original_read = raw_area.RawArea._read

    def read_and_log(*args):
        for chunk in original_read(*args):
            with open(
                log_dir / str(TaskContext.get().taskAttemptId()), "ab"
            ) as log_file:
                log_file.write(chunk)
            yield chunk

    monkeypatch.setattr(raw_area, "_TURN_BYTES", TURN_BYTES, raising=False)
    monkeypatch.setattr(raw_area.RawArea, "_read", read_and_log)
    return lambda: sorted(path.stat().st_size for path in log_dir.iterdir())


def assert_files_landed(spark, folder, sizes):
    contents = {f"{size}.bin": random.Random(size).randbytes(size) for size in sizes}
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    manifest_df = create_df(
        spark,
        "url string, object_name string",
        [((folder / name).as_uri(), name) for name in contents],
    )
    report_df = land_urls(manifest_df, folder / "raw", range_bytes=RANGE_BYTES)
    expected = [
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in contents.items()
    ]
    assert_same_rows(report_df.select("object_name", "n_bytes", "sha256"), expected)
    assert {
        path.name: path.read_bytes()
        for path in (folder / "raw").rglob("*")
        if path.is_file()
    } == contents


def test_bytes_hashed_per_task_are_bounded(spark, tmp_path, bytes_read):
    assert_files_landed(spark, tmp_path, [3 * TURN_BYTES + 7])
    assert bytes_read() == [7, *[TURN_BYTES] * 3]


def test_files_ending_in_different_hash_rounds_are_read_once(
    spark, tmp_path, bytes_read
):
    multi_range_sizes = [TURN_BYTES - 1, TURN_BYTES, TURN_BYTES + 1, 3 * TURN_BYTES]
    assert_files_landed(spark, tmp_path, [0, RANGE_BYTES, *multi_range_sizes])
    assert sum(bytes_read()) == sum(multi_range_sizes)


@pytest.mark.parametrize("name", ["hash_turn", "finish"])
def test_retried_step_produces_same_digest(
    spark, monkeypatch, tmp_path, bytes_read, name
):
    step = getattr(raw_area.RawArea, name)

    def run_twice(area, row):
        step(area, row)
        return step(area, row)

    monkeypatch.setattr(raw_area.RawArea, name, run_twice)
    assert_files_landed(spark, tmp_path, [2 * TURN_BYTES])
    assert bytes_read() == [TURN_BYTES, 2 * TURN_BYTES]


def test_falls_back_to_single_task_hashing_without_openssl(
    spark, monkeypatch, tmp_path, bytes_read
):
    monkeypatch.setattr(raw_area, "can_resume", lambda: False)
    assert_files_landed(spark, tmp_path, [3 * TURN_BYTES])
    assert bytes_read() == [3 * TURN_BYTES]

"""Tests that streaming output is the same regardless of input batching, ordering or replay."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loadbay.plain_sql import plain_sql
from loadbay.sources import catalog
from loadbay.sources.csv_files import read_csv
from loadbay.sources.datasets import DATASETS, get_dataset_path
from loadbay.streaming import totals, versions
from loadbay.streaming.arrivals import Run, read_parquet_stream
from tests.building import record
from tests.comparing import assert_matches_sql, connect_duckdb

PURCHASES = "user_purchase_raw"
REVIEWS = "movie_review"


def delete_last_commit(stream_config):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a batch."""
    commits_dir = Path(stream_config.checkpoint) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


def deliver_files_with_restarts(spark, data_dir, work_dir, datasets, start_query):
    """Write each dataset as two files, newer half first, restarting after each and replaying the last batch."""
    stream_config = Run(work_dir / "checkpoint")

    def process_available_files():
        input_streams = [
            read_parquet_stream(spark, work_dir / name, DATASETS[name])
            for name in datasets
        ]
        start_query(*input_streams, run=stream_config).awaitTermination()

    for name in datasets:
        rows = pq.read_table(get_dataset_path(data_dir, name)).sort_by(
            [("arrived_at", "descending")]
        )
        (work_dir / name).mkdir()
        for part_index, part in enumerate(
            [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
        ):
            pq.write_table(part, work_dir / name / f"{part_index}.parquet")
            process_available_files()
        delete_last_commit(stream_config)
        process_available_files()


def test_older_file_version_does_not_overwrite_newer_version(
    spark, small_dir, tmp_path, table
):
    def start_query(files_df, run):
        return versions.sync_latest_versions(
            files_df.where("dataset = 'user_purchase'"), table, run
        )

    deliver_files_with_restarts(spark, small_dir, tmp_path, ["raw_file"], start_query)
    expected_sql = plain_sql("reload_overwritten_files")
    assert_matches_sql(
        catalog.read_table(spark, table), connect_duckdb(small_dir), expected_sql
    )

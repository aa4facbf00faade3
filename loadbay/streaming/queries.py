"""Streaming queries over the datasets in a data directory.

Each call processes all available files with a new checkpoint and returns the final output.
To run continuously, call the underlying streaming job with a persistent table and ``Run``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadbay.runtime import fresh_folder
from loadbay.sources import catalog
from loadbay.sources.csv_files import read_csv
from loadbay.sources.datasets import DATASETS, get_dataset_path
from loadbay.streaming import totals, versions
from loadbay.streaming.arrivals import Run, read_parquet_stream, get_small_batch_bytes


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by invoice day and country from the purchase stream, including late-arriving rows."""
    return _process_available_data(
        spark, data_dir, totals.stream_daily_revenue, "user_purchase_raw"
    )


def stream_customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spending and review score from the purchase and review streams."""
    datasets = ("user_purchase_raw", "movie_review")
    return _process_available_data(
        spark, data_dir, totals.stream_customer_behavior, *datasets
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for incomplete and invalid purchase records over a 7-day sliding window on arrival date."""
    return _process_available_data(
        spark, data_dir, totals.stream_quality_monitor, "user_purchase_raw"
    )


def reload_overwritten_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load purchases from the latest valid version of each raw file as files are overwritten."""
    table = catalog.create_scratch_table_name(spark, "user_purchase")
    files_df = _read_dataset_stream(spark, data_dir, "raw_file").where(
        "dataset = 'user_purchase'"
    )
    versions.sync_latest_versions(
        files_df, table, _create_run(spark)
    ).awaitTermination()
    return catalog.read_table(spark, table)


def _read_dataset_stream(
    spark: SparkSession, data_dir: str, dataset: str, **batches: int
) -> DataFrame:
    return read_parquet_stream(
        spark, get_dataset_path(data_dir, dataset), DATASETS[dataset], **batches
    )


def _create_run(spark: SparkSession) -> Run:
    return Run(fresh_folder(spark, "stream_checkpoint"))


def _process_available_data(
    spark: SparkSession,
    data_dir: str,
    stream: Callable[..., StreamingQuery],
    *datasets: str,
    **batches: int,
) -> DataFrame:
    table = catalog.create_scratch_table_name(spark, stream.__name__)
    input_dfs = (
        _read_dataset_stream(spark, data_dir, dataset, **batches)
        for dataset in datasets
    )
    stream(*input_dfs, table, _create_run(spark)).awaitTermination()
    return catalog.read_table(spark, table)

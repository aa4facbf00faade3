"""Read and write the named Parquet datasets stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from loadbay.definitions import (
    ARRIVED_AT,
    CHARTS_SCHEMA,
    FILE_ID,
    RAW_LOANS_SCHEMA,
    RAW_PURCHASES_SCHEMA,
    PURCHASES_SCHEMA,
    RAW_REVIEWS_SCHEMA,
    TableSchema,
    Field,
)
from loadbay.runtime import Location, join_path
from loadbay.sources.folders import replacing

DATASETS = {
    "user_purchase": PURCHASES_SCHEMA,
    "user_purchase_raw": RAW_PURCHASES_SCHEMA.plus(FILE_ID, ARRIVED_AT),
    "movie_review": RAW_REVIEWS_SCHEMA.plus(ARRIVED_AT),
    "review_label": TableSchema.of(Field("id_review"), Field("liked", "boolean")),
    "stop_word": TableSchema.of_text("word"),
    "chart": CHARTS_SCHEMA,
    "chart_line": TableSchema.of(
        FILE_ID, Field("line_no", "bigint"), Field("line_text")
    ),
    "loan_application": RAW_LOANS_SCHEMA,
    "raw_file": TableSchema.of(
        FILE_ID, Field("dataset"), Field("object_name"), ARRIVED_AT, Field("file_text")
    ),
    "download": TableSchema.of(
        Field("download_id", "bigint"),
        Field("url"),
        Field("object_name"),
        Field("fetched_at", "timestamp_ntz"),
        Field("http_status", "int"),
        Field("response_body"),
    ),
}


def get_dataset_path(data_dir: Location, name: str) -> str:
    """Return the dataset's path, which may be a single Parquet file or a directory."""
    return join_path(data_dir, f"{name}.parquet")


def read_dataset(spark: SparkSession, data_dir: Location, name: str) -> DataFrame:
    """Read a named dataset from ``data_dir`` with its declared schema."""
    return read_parquet(spark, get_dataset_path(data_dir, name), name)


def read_parquet(spark: SparkSession, source: Location, dataset: str) -> DataFrame:
    """Read Parquet files from any path using a dataset's declared schema."""
    return spark.read.schema(DATASETS[dataset].schema).parquet(str(source))


def read_stop_words_df(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return the distinct lowercase stop words in a ``term`` column, for use in joins."""
    return (
        read_dataset(spark, data_dir, "stop_word")
        .select(lower("word").alias("term"))
        .dropna()
        .distinct()
    )


def read_stop_words(
    spark: SparkSession, data_dir: Location, max_words: int = 100_000
) -> list[str]:
    """Collect the stop words as a sorted list, for jobs that embed it in the query plan to filter review tokens.

    Raises ``ValueError`` instead of truncating if there are more than ``max_words``.
    """
    rows = read_stop_words_df(spark, data_dir).take(max_words + 1)
    if len(rows) > max_words:
        raise ValueError(f"the stop list has more than max_words = {max_words} words")
    return sorted(word for (word,) in rows)


def write_parquet(df: DataFrame, destination: Location) -> None:
    """Overwrite the destination directory with Parquet files, leaving it unchanged on failure."""
    with replacing(df.sparkSession, destination) as staging_dir:
        df.write.parquet(staging_dir)

"""Approximate top-k values using mergeable sketches, without shuffling the raw values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from loadbay.runtime import get_shuffle_partitions

# A sketch tracking m values over n rows has a count error of at most this factor times n / m.
_ERROR_FACTOR = 4


def frequent_values(
    df: DataFrame, column: Column, k: int, relative_error: float
) -> DataFrame:
    """Return the ``k`` most frequent non-null values as ``value``, ``approx_count`` and ``n_rows``.

    ``n_rows`` is exact, and each count is within ``relative_error * n_rows`` of the true count.
    Per-task sketches are merged in two levels, so no task receives one from every input split.
    """
    max_items_tracked = max(k, round(_ERROR_FACTOR / relative_error))
    merge_group = spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    sketches = (
        df.select(column.alias("value"), merge_group.alias("merge_group"))
        .where(col("value").isNotNull())
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("n_rows"),
        )
    )
    merged = (
        sketches.groupBy(lit(0).alias("everything"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("n_rows").alias("n_rows"),
        )
        .select(expr(f"inline(approx_top_k_estimate(sketch, {k}))"), "n_rows")
    )
    return merged.toDF("value", "approx_count", "n_rows")

"""Exact ranks, medians and as-of joins without running a window over an entire group.

Rows are range-partitioned into partitions of roughly equal size. Window functions run within each
partition, and state from preceding partitions comes from a summary with one or two rows per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
)

from loadbay.operators.joins import join_lookup, join_on
from loadbay.operators.snapshots import materialize


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, row_number_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(row_number_col), "*"
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    row_number_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(row_number_col, row_number).where(col(row_number_col) <= n)


def add_running_totals(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add running and group totals of ``weight_col`` to rows unique on ``group_cols`` and ``value_col``.

    ``weight_below`` sums over the group's smaller values, and ``weight_total`` over the entire group.
    """
    partitioned = _assign_range_partitions(histogram, [*group_cols, value_col])
    return _add_totals(
        partitioned, group_cols, [value_col], col(weight_col), "weight"
    ).drop("_slice")


def kth_smallest(value_col: str, weight_col: str, k: Column) -> Column:
    """Build an aggregate for a group's k-th smallest value (1-based) over ``add_running_totals`` output."""
    weight_below = col("weight_below")
    return F.max(
        when((weight_below < k) & (k <= weight_below + col(weight_col)), col(value_col))
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], row_number_col: str
) -> DataFrame:
    """Add a global row number starting at 1. ``order_by`` must have no ties."""
    with_offsets = _add_totals(
        _assign_range_partitions(df, order_by), [], order_by, lit(1), "_all"
    )
    return with_offsets.select(
        *df.columns, (col("_all_below") + 1).alias(row_number_col)
    )


def rank_descending(
    df: DataFrame, value_col: str, key_col: str, rank_col: str
) -> DataFrame:
    """Add a rank equal to 1 plus the number of rows with a greater ``value_col``.

    Tied rows share a rank. The unique ``key_col`` lets them be split across partitions.
    """
    order_by = [col(value_col).desc(), col(key_col)]
    with_offsets = _add_totals(
        _assign_range_partitions(df, order_by), [], order_by, lit(1), "_all"
    )
    with_tie_offsets = _add_totals(
        with_offsets, [value_col], [key_col], lit(1), "_tied"
    )
    return with_tie_offsets.select(
        *df.columns, (col("_all_below") - col("_tied_below") + 1).alias(rank_col)
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    match_col: str,
) -> DataFrame:
    """Join each row to the latest event with the same keys at or before its time, as the struct ``match_col``.

    The struct contains ``time_col`` and the event's other non-key columns, whose greatest values break
    ties. It is null if no event matches. Join keys and times must not be null.
    """
    payload_cols = [
        name for name in events.columns if name not in (*join_keys, time_col)
    ]
    relevant_events = join_lookup(
        events, df.select(*join_keys).distinct(), join_keys, "semi"
    )
    candidates = relevant_events.select(
        *join_keys, time_col, struct(time_col, *payload_cols).alias("_event")
    )
    timeline = (
        df.withColumn("_asks", lit(True))
        .unionByName(
            candidates.withColumn("_asks", lit(False)), allowMissingColumns=True
        )
        .withColumn("_source", spark_partition_id())
    )
    # Events sort before left rows with the same time; the source partition ID lets duplicates span partitions.
    partitioned = _assign_range_partitions(
        materialize(timeline), [*join_keys, time_col, "_asks", "_source"]
    )

    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_event = F.max(
        when(~col("_asks"), struct(struct(*join_keys).alias("keys"), "_event"))
    )
    boundary_events = (
        partitioned.groupBy("_slice")
        .agg(last_event.alias("_last"))
        .select("_slice", F.max("_last").over(preceding_window).alias("_carried"))
    )
    running_window = (
        Window.partitionBy("_slice", *join_keys)
        .orderBy(time_col, "_asks")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    boundary_match = when(
        col("_carried.keys") == struct(*join_keys), col("_carried._event")
    )
    return (
        partitioned.withColumn("_local", F.max("_event").over(running_window))
        .where("_asks")
        .join(broadcast(boundary_events), "_slice")
        .select(*df.columns, greatest("_local", boundary_match).alias(match_col))
    )


def _assign_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the range partition ID as ``_slice`` and materialize it, since recomputing could shift the boundaries."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )


def _add_totals(
    partitioned: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    prefix: str,
) -> DataFrame:
    """Add ``<prefix>_below`` and ``<prefix>_total`` for groups that are contiguous in the sort order."""
    partition_cols = ["_slice", *group_cols]
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only groups that span a partition boundary remain, so there are at most two rows per partition.
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(F.sum(weight).alias("_here"))
        .select(
            *partition_cols,
            F.sum("_here").over(preceding_window).alias("_before"),
            (F.sum("_here").over(group_window) - col("_here")).alias("_elsewhere"),
        )
        .where("_elsewhere > 0")
    )
    local_window = Window.partitionBy(*partition_cols)
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weight_below = (
        F.sum(weight).over(running_window) - weight + coalesce("_before", lit(0))
    )
    group_total = F.sum(weight).over(local_window) + coalesce("_elsewhere", lit(0))
    return (
        join_on(
            partitioned, broadcast(offsets), partition_cols, "left", nulls_match=True
        )
        .withColumns({f"{prefix}_below": weight_below, f"{prefix}_total": group_total})
        .drop("_before", "_elsewhere")
    )

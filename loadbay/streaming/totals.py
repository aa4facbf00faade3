"""Streaming aggregations that keep a result table up to date.

Running totals are kept in the state store. Each micro-batch writes the full totals for its updated keys
rather than increments, so replaying a batch after a restart is idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from loadbay.analytics.customers import customer_behavior
from loadbay.definitions import PURCHASES_SCHEMA, TableSchema
from loadbay.functions.missing import is_incomplete
from loadbay.functions.values import line_amount, total_amount
from loadbay.operators.conform import validate_records, get_valid_rows
from loadbay.sources import catalog
from loadbay.sources.keyed_tables import create_keyed_table, upsert_rows
from loadbay.sources.table_versions import remove_old_versions
from loadbay.streaming.arrivals import Run, start

WINDOW_DAYS = 7


def stream_daily_revenue(records: DataFrame, table: str, run: Run) -> StreamingQuery:
    """Aggregate line count and amount by invoice day and country, using valid purchases with an invoice date."""
    revenue_df = (
        get_valid_rows(validate_records(records, PURCHASES_SCHEMA))
        .where(col("invoice_date").isNotNull())
        .groupBy(col("invoice_date").cast("date").alias("invoice_day"), "country")
        .agg(count("*").alias("n_lines"), total_amount(line_amount()).alias("amount"))
    )
    return _start_totals_query(revenue_df, ["invoice_day", "country"], table, run)


def stream_customer_behavior(
    records: DataFrame, reviews: DataFrame, table: str, run: Run
) -> StreamingQuery:
    """Compute each customer's spending and review score from two streams, either of which may lag the other."""
    purchases_df = get_valid_rows(
        validate_records(records, PURCHASES_SCHEMA), "arrived_at"
    )
    behavior_df = customer_behavior(
        purchases_df, reviews, F.max("arrived_at").alias("last_arrived_at")
    )
    return _start_totals_query(
        behavior_df, ["customer_id"], table, run, large_state=True
    )


def stream_quality_monitor(records: DataFrame, table: str, run: Run) -> StreamingQuery:
    """Count incomplete and invalid purchase records over a 7-day arrival window that slides daily.

    The state holds one row per day. Window totals are rolled up from the daily counts, because a sliding
    window over the raw records would duplicate each record seven times.
    """
    count_exprs = {
        "n_rows": count("*"),
        "n_incomplete": count_if(is_incomplete(PURCHASES_SCHEMA.names)),
        "n_unfit": count_if(~col("fits")),
    }
    daily_counts_df = (
        validate_records(records, PURCHASES_SCHEMA)
        .groupBy(col("arrived_at").cast("date").alias("day"))
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )

    def aggregate_windows(daily_df: DataFrame) -> DataFrame:
        day_offset = explode(sequence(lit(0), lit(WINDOW_DAYS - 1)))
        return (
            daily_df.withColumn("days_in", day_offset)
            .groupBy(date_sub("day", "days_in").alias("window_start"))
            .agg(*(F.sum(name).alias(name) for name in count_exprs))
            .withColumn("unfit_share", col("n_unfit") / col("n_rows"))
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        catalog.replace_rows(aggregate_windows(batch_df), table)
        remove_old_versions(batch_df.sparkSession, table, keep=1)

    catalog.create_table(
        records.sparkSession,
        table,
        TableSchema.from_schema(aggregate_windows(daily_counts_df).schema),
    )
    return start(
        daily_counts_df,
        daily_counts_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        run,
    )


def _start_totals_query(
    totals_df: DataFrame,
    key_columns: Sequence[str],
    table: str,
    run: Run,
    large_state: bool = False,
) -> StreamingQuery:
    create_keyed_table(
        totals_df.sparkSession,
        table,
        TableSchema.from_schema(totals_df.schema),
        key_columns,
    )
    writer = totals_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: upsert_rows(batch_df, table, key_columns)
    )
    return start(totals_df, writer, run, large_state)

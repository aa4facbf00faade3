"""Customer and cohort metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    month,
    regexp_extract,
    trunc,
    year,
)

from loadbay.functions.text import keyword_flag
from loadbay.functions.values import line_amount, total, total_amount
from loadbay.operators.ordering import kth_smallest, add_running_totals
from loadbay.operators.rows import filter_non_empty
from loadbay.operators.snapshots import Snapshot, create_snapshot

NUM_SCORE_BUCKETS = 5


def get_customer_sales(purchases: DataFrame) -> DataFrame:
    """Return lines with a customer ID, an invoice date and a positive quantity, adding a ``day`` column."""
    sales = filter_non_empty(purchases, "customer_id").where("quantity > 0")
    return sales.where(col("invoice_date").isNotNull()).withColumn(
        "day", col("invoice_date").cast("date")
    )


def customer_behavior(
    purchases: DataFrame, reviews: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate purchase line count, spend, review count and positive review count per customer ID.

    The inputs are unioned and aggregated instead of joined, so streaming DataFrames also work.
    ``extra_aggs`` can reference any other column present in both inputs.
    """
    common_cols = [name for name in purchases.columns if name in reviews.columns]
    purchase_events = purchases.select(
        "customer_id", *common_cols, lit(1).alias("line"), line_amount().alias("spent")
    )
    review_events = reviews.select(
        col("cid").alias("customer_id"),
        *common_cols,
        keyword_flag(col("review_str")).alias("flag"),
    )
    activity = filter_non_empty(
        purchase_events.unionByName(review_events, allowMissingColumns=True),
        "customer_id",
    )
    return activity.groupBy("customer_id").agg(
        count("line").alias("n_purchase_lines"),
        total_amount(col("spent")).alias("amount_spent"),
        count("flag").alias("review_count"),
        total("flag").alias("review_score"),
        *extra_aggs,
    )


def find_customers_with_multiple_ids(behavior: DataFrame) -> DataFrame:
    """Return combined ``customer_behavior`` metrics for customers whose ID appears in multiple formats.

    ``7``, ``007`` and ``7.0`` differ as strings, but are the same ID reformatted by upstream tools.
    """
    normalized_id = regexp_extract("customer_id", r"\A *0*([0-9]+)(?:\.0*)? *\z", 1)
    return (
        behavior.groupBy(normalized_id.alias("plain_id"))
        .agg(
            count("*").alias("n_spellings"),
            *(F.sum(name).alias(name) for name in behavior.columns[1:]),
        )
        .where("plain_id != '' AND n_spellings > 1")
    )


def compute_rfm_metrics(purchases: DataFrame) -> Snapshot:
    """Compute recency, frequency and monetary value (RFM) per customer from paid purchases.

    Recency is in days, relative to the latest paid purchase by any customer. Frequency is the
    number of distinct purchase days.
    """
    snapshot = create_snapshot(
        get_customer_sales(purchases)
        .where("unit_price > 0")
        .groupBy("customer_id")
        .agg(
            F.max("day").alias("last_day"),
            count_distinct("day").alias("frequency"),
            total_amount(line_amount()).alias("monetary"),
        ),
        latest=F.max("last_day"),
    )
    recency = datediff(lit(snapshot.figures["latest"]).cast("date"), "last_day")
    return snapshot.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def customer_value_scores(purchases: DataFrame) -> DataFrame:
    """Assign each customer quintile scores from 1 to 5 for recency, frequency and monetary value.

    A score is 1 + floor(5 * fraction of customers strictly worse), so ties get the same score.
    This needs only four exact quantiles per metric, which avoids a global ranking of customers.
    """
    rfm = compute_rfm_metrics(purchases)
    metrics = {
        "recency": -col("recency_days"),
        "frequency": col("frequency"),
        "monetary": col("monetary"),
    }
    metrics = {name: metric.cast("decimal(38,3)") for name, metric in metrics.items()}
    histogram = (
        rfm.rows.select(*(metric.alias(name) for name, metric in metrics.items()))
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(count("*").alias("n"))
    )
    # A value above the k-th smallest means that at least k customers are strictly worse.
    quantile_ranks = [
        -(-bucket * rfm.n_rows // NUM_SCORE_BUCKETS)
        for bucket in range(1, NUM_SCORE_BUCKETS)
    ]
    cutoffs = dict(
        add_running_totals(histogram, ["measure"], "merit", "n")
        .groupBy("measure")
        .agg(array(*(kth_smallest("merit", "n", lit(k)) for k in quantile_ranks)))
        .collect()
    )
    return rfm.rows.withColumns(
        {
            f"{name}_score": sum(
                ((metric > cutoff).cast("int") for cutoff in cutoffs.get(name, [])),
                lit(1),
            )
            for name, metric in metrics.items()
        }
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by month of first purchase."""
    # Both windows have small partitions: at most one row per calendar month.
    activity = get_customer_sales(purchases).select(
        "customer_id", trunc("day", "month").alias("month")
    )
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    active_counts = (
        activity.distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("n_active"))
    )
    months_since = (year("month") - year("cohort_month")) * 12 + (
        month("month") - month("cohort_month")
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_month"))
    return active_counts.select(
        "cohort_month",
        months_since.alias("months_since"),
        "n_active",
        cohort_size.alias("cohort_size"),
    ).withColumn("retention", col("n_active") / col("cohort_size"))

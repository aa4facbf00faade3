"""Sales metrics from the typed purchase lines. A return is a line with a negative quantity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    grouping_id,
    lit,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from loadbay.functions.missing import null_if_empty
from loadbay.functions.values import line_amount, total, total_amount
from loadbay.operators.ordering import as_of_join, top_n_per_group
from loadbay.operators.rows import filter_non_empty

# 2**15 hashes per sketch give a standard error of 0.55%, and exact counts below that cardinality.
_SKETCH_SIZE_BITS = 15


def invoice_totals(purchases: DataFrame) -> DataFrame:
    """Aggregate to one row per invoice, using the minimum date, customer ID or country if lines conflict."""
    lines = purchases.where(col("invoice_number").isNotNull())
    # min() on strings requires a sort, so deduplicate first to leave only a few rows per invoice.
    attributes = lines.select("invoice_number", "customer_id", "country").distinct()
    headers = attributes.groupBy("invoice_number").agg(
        *(F.min(name).alias(name) for name in attributes.columns[1:])
    )
    metrics = lines.groupBy("invoice_number").agg(
        F.min("invoice_date").alias("invoice_date"),
        count("*").alias("n_lines"),
        count_distinct("stock_code").alias("n_products"),
        total("quantity").alias("total_quantity"),
        total_amount(line_amount()).alias("amount"),
    )
    return metrics.join(headers, "invoice_number").select(
        *metrics.columns[:2], *headers.columns[1:], *metrics.columns[2:]
    )


def revenue_rollup(purchases: DataFrame) -> DataFrame:
    """Aggregate sales, returns, invoices and customers by month and country, with subtotals and a grand total."""
    # Pre-aggregate per invoice so that the cube expands invoices instead of individual lines.
    invoices = (
        purchases.dropna(subset=["invoice_date", "quantity", "unit_price"])
        .groupBy(
            trunc(col("invoice_date").cast("date"), "month").alias("sales_month"),
            "country",
            null_if_empty("invoice_number").alias("invoice_number"),
            null_if_empty("customer_id").alias("customer_id"),
        )
        .agg(
            F.sum(when(col("quantity") > 0, line_amount())).alias("sold"),
            F.sum(when(col("quantity") < 0, line_amount())).alias("returned"),
            F.sum(line_amount()).alias("net"),
        )
    )
    grouping_level = get(
        lit(["month_country", "month", "country", "total"]), grouping_id().cast("int")
    )
    metrics = invoices.cube("sales_month", "country").agg(
        grouping_level.alias("grouping_level"),
        *(
            total_amount(col(name)).alias(f"{name}_amount")
            for name in ("sold", "returned", "net")
        ),
        count_distinct("invoice_number").alias("n_invoices"),
        count_distinct("customer_id").alias("n_customers"),
    )
    return metrics.select(
        "grouping_level", "sales_month", "country", *metrics.columns[3:]
    )


def top_products_by_country(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by net revenue per country, breaking ties by stock code ascending."""
    product_sales = (
        purchases.dropna(subset=["country", "stock_code", "quantity", "unit_price"])
        .groupBy("country", "stock_code")
        .agg(
            total_amount(line_amount()).alias("net_amount"),
            total("quantity").alias("net_quantity"),
        )
    )
    top_products = top_n_per_group(
        product_sales,
        ["country"],
        [desc("net_amount"), "stock_code"],
        n,
        "product_rank",
    )
    return top_products.select(
        "country", "product_rank", "stock_code", "net_amount", "net_quantity"
    )


def match_returns(purchases: DataFrame) -> DataFrame:
    """As-of join each return to the latest sale for the same customer and product, if any.

    Timestamp ties are broken by highest invoice number, then highest price.
    Matching does not consume the sold quantity, so one sale can match multiple returns.
    """
    join_keys = ["customer_id", "stock_code"]
    valid_lines = filter_non_empty(purchases, *join_keys).where(
        col("invoice_date").isNotNull()
    )
    returns = valid_lines.where("quantity < 0").select(
        "invoice_number", *join_keys, "quantity", "invoice_date"
    )
    sales = valid_lines.where("quantity > 0").select(
        *join_keys, "invoice_date", "invoice_number", "unit_price"
    )
    return as_of_join(returns, sales, join_keys, "invoice_date", "sale").select(
        *returns.columns,
        col("sale.invoice_number").alias("sale_invoice_number"),
        col("sale.invoice_date").alias("sale_date"),
        col("sale.unit_price").alias("sale_unit_price"),
    )


def approx_distinct_counts(purchases: DataFrame) -> DataFrame:
    """Estimate distinct customers, invoices and products per month, per year and overall (``all``).

    Monthly theta sketches are merged into the longer periods, so the lines are read once and
    never shuffled. Sketches are unaffected by input order or duplicates.
    """
    sketch_cols = {
        "customers": "customer_id",
        "invoices": "invoice_number",
        "products": "stock_code",
    }

    def build_sketch(name: str) -> Column:
        return theta_sketch_agg(null_if_empty(name), lit(_SKETCH_SIZE_BITS))

    def estimate_distinct(name: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(name, lit(_SKETCH_SIZE_BITS)))

    monthly_sketches = (
        purchases.where(col("invoice_date").isNotNull())
        .groupBy(trunc(col("invoice_date").cast("date"), "month").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            *(build_sketch(c).alias(name) for name, c in sketch_cols.items()),
        )
    )
    month = col("month").cast("string")
    periods = array(substring(month, 1, 7), substring(month, 1, 4), lit("all"))
    return (
        monthly_sketches.withColumn("period_name", explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(estimate_distinct(n).alias(f"approx_{n}") for n in sketch_cols),
        )
    )

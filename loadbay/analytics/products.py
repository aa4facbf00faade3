"""Product analytics from purchase lines: catalog, price history, families and market basket analysis."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    size,
    struct,
    translate,
    trim,
    when,
)

from loadbay.operators.components import connected_components
from loadbay.operators.itemsets import (
    frequent_items,
    frequent_itemsets,
    pairs_with_supports,
)
from loadbay.operators.joins import join_lookup
from loadbay.operators.rows import filter_non_empty
from loadbay.operators.snapshots import materialize


def product_catalog(purchases: DataFrame) -> DataFrame:
    """Return each stock code's most common description, first/last seen dates and latest positive price.

    Ties resolve to the lexicographically smallest description and the highest price.
    """
    is_priced = col("invoice_date").isNotNull() & (col("unit_price") > 0)
    # Including the price in the grouping key lets the full scan use a hash aggregate.
    price_stats = (
        filter_non_empty(purchases, "stock_code")
        .groupBy(
            "stock_code", nullif(trim("detail"), lit("")).alias("detail"), "unit_price"
        )
        .agg(
            count("*").alias("n_lines"),
            F.min("invoice_date").alias("first_seen"),
            F.max("invoice_date").alias("invoice_date"),
        )
    )
    description_stats = price_stats.groupBy("stock_code", "detail").agg(
        F.sum("n_lines").alias("n_lines"),
        F.min("first_seen").alias("first_seen"),
        F.max("invoice_date").alias("last_seen"),
        F.max(when(is_priced, struct("invoice_date", "unit_price"))).alias("latest"),
    )
    frequency_sort_key = when(
        col("detail").isNotNull(), struct(-col("n_lines"), "detail")
    )
    return description_stats.groupBy("stock_code").agg(
        F.min(frequency_sort_key)["detail"].alias("detail"),
        count("detail").alias("n_descriptions"),
        F.sum("n_lines").alias("n_lines"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("latest")["unit_price"].alias("latest_price"),
    )


def product_price_history(purchases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product, with an exclusive ``valid_to`` date.

    The daily price is the highest paid that day. Each window partition has one row per day with sales.
    """
    daily_prices = (
        filter_non_empty(purchases, "stock_code")
        .where("invoice_date IS NOT NULL AND quantity > 0 AND unit_price > 0")
        .groupBy("stock_code", col("invoice_date").cast("date").alias("valid_from"))
        .agg(F.max("unit_price").alias("unit_price"))
    )
    product_window = Window.partitionBy("stock_code").orderBy("valid_from")
    price_changes = daily_prices.withColumn(
        "previous", lag("unit_price").over(product_window)
    ).where("NOT (unit_price <=> previous)")
    return price_changes.select(
        "stock_code",
        row_number().over(product_window).alias("version_no"),
        "unit_price",
        "valid_from",
        lead("valid_from").over(product_window).alias("valid_to"),
    )


def product_families(purchases: DataFrame) -> DataFrame:
    """Map each stock code to its product family's smallest code and size.

    A family is a connected component of codes that share a description, ignoring padding and ASCII
    case. Lines without a positive price are excluded because they hold notes instead of descriptions.
    Each code is linked only to the smallest code per description, which avoids all-pairs edges.
    """
    code_details = (
        filter_non_empty(purchases, "stock_code")
        .where("unit_price > 0")
        .select("stock_code", "detail")
        .distinct()
    )
    description = translate(
        trim("detail"), string.ascii_uppercase, string.ascii_lowercase
    )
    codes = materialize(
        code_details.select("stock_code", description.alias("description"))
    )
    shared_descriptions = (
        filter_non_empty(codes, "description")
        .groupBy("description")
        .agg(
            F.min("stock_code").alias("least_code"),
            F.max("stock_code").alias("greatest_code"),
        )
        .where("least_code != greatest_code")
    )
    edges = join_lookup(codes, shared_descriptions, ["description"]).select(
        "stock_code", "least_code"
    )
    components = connected_components(edges).toDF("stock_code", "family_code")
    family_sizes = components.groupBy("family_code").agg(
        count("*").alias("family_size")
    )
    families = join_lookup(components, family_sizes, ["family_code"])
    return join_lookup(
        codes.select("stock_code").distinct(), families, ["stock_code"], "left"
    ).select(
        "stock_code",
        coalesce("family_code", "stock_code").alias("family_code"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )


def products_bought_together(purchases: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that co-occur on at least ``min_baskets`` invoices, with their lift.

    A lift above 1 means that the pair co-occurs more often than expected by chance.
    """
    basket_items = get_basket_items(purchases)
    n_baskets = _count_baskets(basket_items)
    support_product = col("n_a").cast("double") * col("n_b")
    return pairs_with_supports(basket_items, min_baskets).select(
        col("item_a").alias("stock_code_a"),
        col("item_b").alias("stock_code_b"),
        col("n_baskets").alias("n_both"),
        "n_a",
        "n_b",
        (col("n_baskets").cast("double") * n_baskets / support_product).alias("lift"),
    )


def frequent_baskets(
    purchases: DataFrame, min_baskets: int = 10, support_divisor: int = 500
) -> DataFrame:
    """Find itemsets on at least ``min_baskets`` invoices with support of at least ``1 / support_divisor``.

    The support threshold also caps the number of frequent products at ``support_divisor`` times
    the mean basket size.
    """
    basket_items = get_basket_items(purchases)
    n_baskets = _count_baskets(basket_items)
    min_count = max(min_baskets, -(-n_baskets // support_divisor))
    frequent_basket_items = join_lookup(
        basket_items, frequent_items(basket_items, min_count), ["item"], "semi"
    )
    return frequent_itemsets(frequent_basket_items, min_count).select(
        col("items").alias("stock_codes"), size("items").alias("set_size"), "n_baskets"
    )


def get_basket_items(purchases: DataFrame) -> DataFrame:
    """Materialize the distinct products sold on each invoice as ``basket`` and ``item`` columns."""
    sales = filter_non_empty(purchases, "invoice_number", "stock_code").where(
        "quantity > 0"
    )
    return materialize(
        sales.select("invoice_number", "stock_code").toDF("basket", "item").distinct()
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()

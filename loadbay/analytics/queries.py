"""Analytical reports over the datasets in a data directory.

Reports that accept a ``table`` overwrite its rows. If it is omitted, they write to a scratch table
in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadbay.analytics import charts, customers, loans, products, reviews, sales
from loadbay.sources.catalog import create_scratch_table_name, save_table
from loadbay.sources.datasets import read_dataset, read_stop_words_df, read_stop_words


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase lines into one row per invoice."""
    return sales.invoice_totals(_purchases(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, returns and distinct customers by month and country, with subtotals."""
    return sales.revenue_rollup(_purchases(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue in each country."""
    return sales.top_products_by_country(_purchases(spark, data_dir))


def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned line to the customer's most recent purchase of that product."""
    return sales.match_returns(_purchases(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, invoices and products per month, per year and overall."""
    return sales.approx_distinct_counts(_purchases(spark, data_dir))


def customer_behavior_metric(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write a table of spend and review metrics per customer."""
    metrics = customers.customer_behavior(
        _purchases(spark, data_dir), _reviews(spark, data_dir)
    )
    return save_table(
        metrics, table or create_scratch_table_name(spark, "customer_behavior")
    )


def find_split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose purchases and reviews use multiple ID formats, such as 7 and 7.0."""
    behavior = customers.customer_behavior(
        _purchases(spark, data_dir), _reviews(spark, data_dir)
    )
    return customers.find_customers_with_multiple_ids(behavior)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_value_scores(_purchases(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    return customers.cohort_retention(_purchases(spark, data_dir))


def product_catalog(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write a product table with one description and the latest price per stock code."""
    catalog = products.product_catalog(_purchases(spark, data_dir))
    return save_table(catalog, table or create_scratch_table_name(spark, "product"))


def product_price_history(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 table of product prices with validity dates."""
    history = products.product_price_history(_purchases(spark, data_dir))
    return save_table(
        history, table or create_scratch_table_name(spark, "product_price")
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes into product families based on shared descriptions."""
    return products.product_families(_purchases(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur on at least five invoices, with their lift."""
    return products.products_bought_together(_purchases(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size among products on the same invoice."""
    return products.frequent_baskets(_purchases(spark, data_dir))


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into lowercase tokens."""
    return reviews.tokenize_reviews(_reviews(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the stop words from each review's tokens."""
    return reviews.filter_stop_words(
        _reviews(spark, data_dir), read_stop_words(spark, data_dir)
    )


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, reviews and reviews flagged positive for each term."""
    return reviews.review_term_counts(
        _reviews(spark, data_dir), read_stop_words_df(spark, data_dir)
    )


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms per review by TF-IDF."""
    return reviews.review_keywords(
        _reviews(spark, data_dir), read_stop_words_df(spark, data_dir)
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent review terms with approximate counts."""
    return reviews.approx_frequent_terms(
        _reviews(spark, data_dir), read_stop_words_df(spark, data_dir)
    )


def keyword_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the keyword rule and two variants against manual labels."""
    labels = read_dataset(spark, data_dir, "review_label")
    return reviews.keyword_rule_audit(_reviews(spark, data_dir), labels)


def artist_chart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's chart performance and rank all artists by revenue."""
    return charts.artist_chart_summary(read_dataset(spark, data_dir, "chart"))


def chart_market_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three songs per month in each of the six markets."""
    return charts.chart_market_leaders(read_dataset(spark, data_dir, "chart"))


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each song's runs of consecutive months on the chart."""
    return charts.chart_runs(read_dataset(spark, data_dir, "chart"))


def loan_summary_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loan applications and applicant incomes by county and purpose."""
    return loans.loan_summary_by_county(
        read_dataset(spark, data_dir, "loan_application")
    )


def loan_applicant_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan applications by purpose, applicant ethnicity and sex, including all subtotals."""
    return loans.loan_applicant_cube(read_dataset(spark, data_dir, "loan_application"))


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate applicant income quantiles per state and loan purpose."""
    return loans.approx_income_quantiles(
        read_dataset(spark, data_dir, "loan_application")
    )


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "user_purchase")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "movie_review")

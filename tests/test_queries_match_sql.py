"""Tests that every query with an exact result returns the same rows as its reference SQL."""

import inspect

import pytest

from loadbay.analytics import queries as analytics
from loadbay.plain_sql import plain_sql, list_statement_names
from loadbay.plans import queries as plans
from loadbay.quality import queries as quality
from loadbay.streaming import queries as streaming
from tests.comparing import assert_matches_sql, connect_duckdb

QUERIES = {
    name: query
    for module in (plans, quality, analytics, streaming)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and name in list_statement_names()
}

QUERIES_WITH_ROWS_FOR_EMPTY_INPUT = (
    "null_counts",
    "shape_report",
    "column_profile",
    "keyword_rule_audit",
)
QUERIES_WITH_LOOKUP_JOINS = (
    "land_files",
    "chart_refresh_diff",
    "find_redelivered_files",
    "match_returns",
    "product_families",
    "products_bought_together",
    "review_keywords",
)


def assert_query_matches_sql(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), connect_duckdb(data_dir), plain_sql(name)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_data(spark, small_dir, name):
    assert_query_matches_sql(spark, name, small_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_ROWS_FOR_EMPTY_INPUT)
def test_matches_sql_on_empty_datasets(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUP_JOINS)
def test_matches_sql_without_broadcast_joins(
    spark, odd_dir, nothing_is_broadcast, name
):
    assert_query_matches_sql(spark, name, odd_dir)

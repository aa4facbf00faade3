"""Tests for physical plan properties that affect performance at scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from loadbay.analytics import queries as analytics
from loadbay.plans.reviews import flag_reviews
from loadbay.quality import queries as quality
from loadbay.sources.csv_files import read_csv
from tests.building import write_files


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


def test_flag_reviews_uses_no_shuffle_or_python_udf(spark, tmp_path):
    write_files(tmp_path, {"a.csv": "cid,review_str,id_review\n"})
    plan = get_query_plan(flag_reviews(read_csv(spark, tmp_path)))
    assert count("Exchange", plan) == 0 and "Python" not in plan


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_dir):
    plan = get_query_plan(analytics.cohort_retention(spark, small_dir))
    assert (
        "ReadSchema: struct<quantity:int,invoice_date:timestamp_ntz,customer_id:string>"
        in plan
    )
    assert "GreaterThan(quantity,0)" in plan


@pytest.mark.parametrize(
    "query", [analytics.top_products_by_country, analytics.chart_market_leaders]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(query(spark, small_dir))
    )


def test_preview_avoids_global_sort(spark, small_dir):
    plan = get_query_plan(quality.preview_purchases(spark, small_dir))
    assert count("TakeOrderedAndProject", plan) == 1 and count("Exchange", plan) == 0


def test_null_counts_scans_each_dataset_once(spark, small_dir):
    assert (
        count("Scan parquet", get_query_plan(quality.null_counts(spark, small_dir)))
        == 3
    )


def test_date_is_parsed_once_per_record(spark, small_dir):
    assert (
        get_query_plan(quality.coerce_purchase_types(spark, small_dir)).count(
            "regexp_replace"
        )
        == 1
    )

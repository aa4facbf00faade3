"""Test that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit

from loadbay.analytics import loans, queries, sales
from loadbay.plain_sql import plain_sql
from tests.comparing import connect_duckdb, collect_rows


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else str(data_root / request.param)


def test_distinct_counts_within_error_bounds(spark, data_dir):
    exact_rows = connect_duckdb(data_dir).execute("""
        SELECT period, count(*), count(DISTINCT nullif(customer_id, '')),
               count(DISTINCT nullif(invoice_number, '')), count(DISTINCT nullif(stock_code, ''))
        FROM user_purchase,
             unnest([strftime(invoice_date, '%Y-%m'), strftime(invoice_date, '%Y'), 'all']) AS p(period)
        WHERE invoice_date IS NOT NULL
        GROUP BY period ORDER BY period
        """).fetchall()
    approx_rows = sorted(
        collect_rows(queries.approx_distinct_customers(spark, data_dir))
    )
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_distinct_counts_ignore_duplicates_beyond_sketch_size(spark):
    id_columns = {
        name: col("id").cast("string")
        for name in ("customer_id", "invoice_number", "stock_code")
    }
    invoice_date = lit("2021-03-01").cast("timestamp_ntz")
    purchases_df = spark.range(300_000).withColumns(
        {**id_columns, "invoice_date": invoice_date}
    )
    baseline_counts = sorted(collect_rows(sales.approx_distinct_counts(purchases_df)))
    counts_with_duplicates = sorted(
        collect_rows(sales.approx_distinct_counts(purchases_df.union(purchases_df)))
    )
    assert [row[2:] for row in baseline_counts] == [
        row[2:] for row in counts_with_duplicates
    ]
    assert baseline_counts[0][2] == pytest.approx(300_000, rel=0.05)


def test_quantiles_within_error_bounds(spark, data_dir):
    groups = connect_duckdb(data_dir).execute(f"""
        SELECT state_name, loan_purpose_name, list(income ORDER BY income)
        FROM ({plain_sql("loan_incomes")}) WHERE income IS NOT NULL GROUP BY ALL
        """).fetchall()
    incomes = {(state, purpose): values for state, purpose, values in groups}
    approx_rows = collect_rows(queries.approx_income_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in approx_rows} == {
        key: len(values) for key, values in incomes.items()
    }
    for state, purpose, row_count, *estimates in approx_rows:
        values = incomes[state, purpose]
        for quantile, estimate in zip(loans.INCOME_QUANTILES.values(), estimates):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * row_count
            assert bisect_right(values, estimate) >= (quantile - 0.005) * row_count


def test_frequent_terms_within_error_bounds(spark, data_dir):
    exact_rows = (
        connect_duckdb(data_dir).execute(plain_sql("review_term_counts")).fetchall()
    )
    exact_counts = {term: count for term, count, *_ in exact_rows}
    exact_total = sum(exact_counts.values())
    approx_rows = collect_rows(queries.approx_frequent_terms(spark, data_dir))
    assert {
        term for term, count in exact_counts.items() if count >= 0.001 * exact_total
    } <= {row[0] for row in approx_rows}
    for term, approx_count, reported_total in approx_rows:
        assert reported_total == exact_total
        assert (
            exact_counts[term]
            >= 0.0005 * exact_total
            >= abs(approx_count - exact_counts[term])
        )

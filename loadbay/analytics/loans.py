"""Loan application metrics by location, purpose and demographics. Non-integer incomes are treated as null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping_id,
    percentile_approx,
    try_divide,
)

from loadbay.functions.values import parse_integer, total
from loadbay.operators.ordering import kth_smallest, add_running_totals
from loadbay.operators.rows import derive_once

INCOME_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def loan_summary_by_county(loans: DataFrame) -> DataFrame:
    """Compute application counts, mean income and exact median income per county and loan purpose.

    The median is computed from a histogram, so no task has to hold all of a county's incomes.
    """
    group_cols = ["county_code", "county_name", "loan_purpose_name"]
    histogram = (
        _with_income(loans)
        .groupBy(*group_cols, "income")
        .agg(count("*").alias("n"), count("income").alias("n_incomes"))
    )
    lower_median, upper_median = (
        kth_smallest(
            "income", "n_incomes", F.expr(f"(weight_total + {offset}) div 2")
        ).cast("double")
        for offset in (1, 2)
    )
    income_sum = F.sum(col("income").cast("decimal(10,0)") * col("n_incomes")).cast(
        "double"
    )
    return (
        add_running_totals(histogram, group_cols, "income", "n_incomes")
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_applications"),
            F.sum("n_incomes").alias("n_with_income"),
            try_divide(income_sum, F.sum("n_incomes")).alias("mean_income_000s"),
            ((lower_median + upper_median) / 2).alias("median_income_000s"),
        )
    )


def loan_applicant_cube(loans: DataFrame) -> DataFrame:
    """Aggregate applications and income by purpose, ethnicity and sex, including all subtotals.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up columns (purpose = 4,
    ethnicity = 2, sex = 1) that distinguishes subtotals from null values.
    """
    group_cols = ["loan_purpose_name", "applicant_ethnicity", "applicant_sex_name"]
    metrics = {
        "n_applications": count("*"),
        "n_with_income": count("income"),
        "total_income_000s": F.sum("income"),
    }
    # Pre-aggregate at the finest grain, because the cube expands each input row into eight.
    aggregated = (
        _with_income(loans)
        .groupBy(*group_cols)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    cube = aggregated.cube(*group_cols).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(total(name).alias(name) for name in metrics),
    )
    return cube.select("rolled_up", *group_cols, *metrics)


def approx_income_quantiles(loans: DataFrame) -> DataFrame:
    """Count incomes and estimate four quantiles per state and loan purpose using a mergeable sketch."""
    group_cols = ["state_name", "loan_purpose_name"]
    estimates = percentile_approx(
        "income", list(INCOME_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        _with_income(loans)
        .where(col("income").isNotNull())
        .groupBy(*group_cols)
        .agg(count("*").alias("n_incomes"), estimates.alias("estimates"))
        .select(
            *group_cols,
            "n_incomes",
            *(
                get("estimates", index).alias(name)
                for index, name in enumerate(INCOME_QUANTILES)
            ),
        )
    )


def _with_income(loans: DataFrame) -> DataFrame:
    return derive_once(loans, {"income": parse_integer(col("applicant_income_000s"))})

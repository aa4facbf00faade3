"""Repeat purchase prediction from each customer's purchase recency, frequency and tenure."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    exp,
    get,
    lit,
    log1p,
    struct,
    when,
)

from loadbay.analytics.customers import get_customer_sales
from loadbay.models.holdout import (
    HELD_OUT_DAYS,
    EvaluationResult,
    report_evaluation,
    with_age,
)
from loadbay.operators.snapshots import create_snapshot
from loadbay.runtime import Location

_REGULARIZATION = 0.01
_MAX_ITERATIONS = 25

# Smooths the purchase rate so that it is not inflated for new customers.
_PRIOR_DAYS = 30


def predict_repeat_purchase(
    purchases: DataFrame, report_dir: Location | None = None
) -> EvaluationResult:
    """Return the ``probability`` of a holdout-period purchase and the actual outcome per customer with history.

    The model is trained one period earlier, with features as of 90 days before the history ends and
    labels from its last 90 days. This prevents holdout data from leaking into the predictions.
    """
    purchase_days = (
        with_age(get_customer_sales(purchases)).select("customer_id", "age").distinct()
    )
    customers = create_snapshot(
        purchase_days.groupBy("customer_id")
        .agg(
            _build_example_as_of(HELD_OUT_DAYS).alias("now"),
            _build_example_as_of(2 * HELD_OUT_DAYS).alias("earlier"),
        )
        .where(col("now").isNotNull()),
        n_examples=count("earlier"),
        n_positive=count_if("earlier.bought"),
    )

    n_examples = customers.figures["n_examples"]
    n_positive = customers.figures["n_positive"]
    if 0 < n_positive < n_examples:
        probability = _fit_logistic_regression(
            customers.rows.where("earlier IS NOT NULL").select("earlier.*")
        )
    else:
        probability = lit((n_positive + 1) / (n_examples + 2))

    result = create_snapshot(
        customers.rows.select("customer_id", "now.*").select(
            "customer_id",
            col("bought").alias("bought_again"),
            probability.alias("probability"),
        ),
        n_bought=count_if("bought_again"),
        mean_probability=avg("probability"),
    )
    n_bought = result.figures["n_bought"]
    return report_evaluation(
        result.rows,
        "repeat_purchase",
        report_dir,
        area_under_roc=(
            _area_under_roc(result.rows) if 0 < n_bought < result.n_rows else None
        ),
        mean_probability=result.figures["mean_probability"],
        share_bought_again=n_bought / result.n_rows if result.n_rows else None,
    )


def _build_example_as_of(days_ago: int) -> Column:
    """Build an aggregate of a customer's ``features`` as of ``days_ago`` and a ``bought`` label for the next 90 days."""
    age = col("age") - days_ago
    observed_age = when(age >= 0, age)
    recency = F.min(observed_age)
    tenure = F.max(observed_age)
    n_days = count(observed_age)
    normalized_recency = recency * n_days / (tenure + _PRIOR_DAYS)
    recent_counts = [
        count_if(observed_age < n_periods * HELD_OUT_DAYS) for n_periods in (1, 3)
    ]
    features = array(
        *map(log1p, (recency, tenure, n_days, normalized_recency, *recent_counts))
    )
    label = bool_or(age.between(-HELD_OUT_DAYS, -1))
    return when(n_days > 0, struct(features.alias("features"), label.alias("bought")))


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit a logistic regression of ``bought`` on ``features`` and return its probability as a column expression."""
    labelled = examples.select(
        array_to_vector(col("features")).alias("features"),
        col("bought").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARIZATION, maxIter=_MAX_ITERATIONS).fit(
        labelled
    )
    terms = (
        get("features", index) * weight
        for index, weight in enumerate(model.coefficients.tolist())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _area_under_roc(predictions: DataFrame) -> float:
    labelled = predictions.withColumn("label", col("bought_again").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )

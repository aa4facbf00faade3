"""Time-based holdout split of purchases, for evaluating models on unseen days."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit

from loadbay.operators.snapshots import save_report, create_metrics_df
from loadbay.runtime import Location

log = logging.getLogger(__name__)

HELD_OUT_DAYS = 90


@dataclass(frozen=True)
class EvaluationResult:
    """A model's output and its ``metrics`` on held-out data. A metric is None if there is no data to compute it."""

    rows: DataFrame
    metrics: Mapping[str, float | None]


def with_age(sales: DataFrame) -> DataFrame:
    """Add ``age``, the days between a sale's ``day`` and the latest sale. Rows with an age below 90 are held out."""
    latest_day = sales.agg(F.max("day")).first()[0]
    return sales.withColumn("age", datediff(lit(latest_day).cast("date"), "day"))


def report_evaluation(
    rows: DataFrame, model: str, report_dir: Location | None, **metrics: float | None
) -> EvaluationResult:
    """Log a model's metrics and save them as a report."""
    log.info("%s: %s", model, metrics)
    metric_rows = [{"metric": name, "value": value} for name, value in metrics.items()]
    metrics_df = create_metrics_df(
        rows.sparkSession, metric_rows, "metric string, value double"
    )
    save_report(metrics_df, f"{model}_metrics", report_dir)
    return EvaluationResult(rows, metrics)

"""Daily pipeline: import purchases, export them, and classify reviews.

Completed steps are logged in the staging area under the run ID, so an interrupted run
resumes from the first incomplete step when restarted.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from loadbay.definitions import IMPORTED_PURCHASES_SCHEMA
from loadbay.operators.snapshots import create_metrics_df
from loadbay.plans.loading import bulk_load
from loadbay.plans.purchases import export_purchases
from loadbay.plans.reviews import classify_reviews
from loadbay.runtime import Location, qualify_uri, join_path
from loadbay.sources import catalog
from loadbay.sources.raw_area import encode_object_path

log = logging.getLogger(__name__)

STEPS = ("import_purchases", "export_purchases", "classify_reviews")
IMPORT_ATTEMPTS = 2

_LOG_SCHEMA = "step_name string, rows_read bigint, rows_written bigint"


@dataclass(frozen=True)
class RunLog:
    """A persistent log of one run's completed steps, stored in a dedicated folder."""

    spark: SparkSession
    folder: str

    def rows(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return create_metrics_df(self.spark, [], _LOG_SCHEMA)

    def entries(self) -> list[Row]:
        return self.rows().collect()

    def record(self, **entry: object) -> None:
        create_metrics_df(self.spark, [entry], _LOG_SCHEMA).write.mode(
            "append"
        ).parquet(self.folder)


def run_daily_staging(
    spark: SparkSession,
    run_id: str,
    purchase_source: Location,
    review_source: Location,
    table: str,
    staging_area: Location,
    run_time: datetime | None = None,
    last_step: str = STEPS[-1],
) -> DataFrame:
    """Run the pending steps through ``last_step`` and return the row counts of each completed step.

    Purchases are staged in ``user_purchase`` and reviews in ``movie_review``, under the staging
    area. A failed import is retried once before the run fails.
    """
    run_log = RunLog(
        spark, join_path(staging_area, f"runs/{encode_object_path(f'{run_id}.log')}")
    )
    report_dir = join_path(staging_area, "reports")

    def import_step() -> tuple[int, int]:
        return _retry(
            lambda: _import_once(spark, purchase_source, table, run_log, report_dir)
        )

    def export_step() -> tuple[int, int]:
        rows_read = catalog.read_table(spark, table).count()
        return rows_read, export_purchases(
            spark, table, join_path(staging_area, "user_purchase")
        )

    def classify_step() -> tuple[int, int]:
        destination = join_path(staging_area, "movie_review")
        n_reviews = classify_reviews(
            spark, review_source, destination, run_time, report_dir=report_dir
        )
        return n_reviews, n_reviews

    completed_steps = {entry.step_name for entry in run_log.entries()}
    actions = zip(
        STEPS[: STEPS.index(last_step) + 1], (import_step, export_step, classify_step)
    )
    for step, action in actions:
        if step in completed_steps:
            log.info("run %s has already finished %s", run_id, step)
            continue
        rows_read, rows_written = action()
        run_log.record(step_name=step, rows_read=rows_read, rows_written=rows_written)
    return run_log.rows()


def _retry(action: Callable[[], tuple[int, int]]) -> tuple[int, int]:
    for _ in range(IMPORT_ATTEMPTS - 1):
        try:
            return action()
        except Exception:
            log.exception("the import failed and is tried again")
    return action()


def _import_once(
    spark: SparkSession, source: Location, table: str, run_log: RunLog, report_dir: str
) -> tuple[int, int]:
    """Append the accepted files, unless an earlier attempt of this run already did.

    The other steps overwrite their output and are idempotent, but an append is not. The run log's URI
    is therefore used as the load ID, and each load ID is applied to the table only once.
    """
    catalog.create_table(spark, table, IMPORTED_PURCHASES_SCHEMA)
    result = bulk_load(
        spark, source, table, report_dir, load_id=qualify_uri(spark, run_log.folder)
    )
    return result.rows_read, result.rows_loaded

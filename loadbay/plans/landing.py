"""Ingest remote datasets into the raw area and record the outcome of each download attempt."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when

from loadbay.functions.missing import is_non_empty
from loadbay.operators.joins import join_lookup
from loadbay.operators.snapshots import save_report, create_snapshot
from loadbay.runtime import Location
from loadbay.sources.raw_area import fetch_urls, store_bodies

log = logging.getLogger(__name__)


def land_responses(
    attempts_df: DataFrame, raw_area: Location, report_dir: Location | None = None
) -> DataFrame:
    """Store the latest successful response for each ``object_name`` and report every attempt.

    An attempt is successful if it has HTTP status 200, a body and an object name. Its ``outcome`` is then
    ``landed``, with the stored ``n_bytes`` and ``sha256``, or ``superseded``. Other attempts are ``failed``.
    """
    succeeded = (
        col("http_status").eqNullSafe(200)
        & col("response_body").isNotNull()
        & is_non_empty("object_name")
    )
    # Select only the IDs of the latest downloads to avoid shuffling the response bodies.
    latest_downloads_df = create_snapshot(
        attempts_df.where(succeeded)
        .groupBy("object_name")
        .agg(
            F.max(struct("fetched_at", "download_id"))["download_id"].alias(
                "download_id"
            )
        )
    )
    bodies_df = join_lookup(
        attempts_df, latest_downloads_df, ["download_id"], "semi"
    ).select(
        "download_id", "object_name", col("response_body").cast("binary").alias("body")
    )
    stored_df = store_bodies(bodies_df, raw_area).drop("object_name")
    outcome = (
        when(col("sha256").isNotNull(), "landed")
        .when(col("succeeded"), "superseded")
        .otherwise("failed")
    )
    outcomes_df = join_lookup(
        attempts_df.select("download_id", "object_name", succeeded.alias("succeeded")),
        stored_df,
        ["download_id"],
        "left",
    ).select(
        "download_id", "object_name", outcome.alias("outcome"), "n_bytes", "sha256"
    )
    return _save_landing_report(outcomes_df, report_dir)


def land_urls(
    manifest_df: DataFrame,
    raw_area: Location,
    timeout_seconds: float = 60,
    report_dir: Location | None = None,
    range_bytes: int = 256 << 20,
) -> DataFrame:
    """Download each ``url`` in a manifest to its ``object_name``, which must be non-empty and unique.

    A URL is a web address or the URI of a file in another store, such as ``s3a://bucket/a.csv``. Stores are
    accessed with the session's configuration, and files larger than ``range_bytes`` are fetched by multiple tasks.
    Returns the manifest with ``outcome``, ``n_bytes``, ``sha256`` and ``error``. A failed download
    neither creates nor overwrites an object.
    """
    name_counts_df = manifest_df.groupBy("object_name").count()
    invalid_row = name_counts_df.where(
        (col("count") > 1) | ~is_non_empty("object_name")
    ).first()
    if invalid_row:
        raise ValueError(
            f"the object name {invalid_row.object_name!r} is empty or listed twice"
        )
    outcome = when(col("error").isNull(), "landed").otherwise("failed").alias("outcome")
    fetched_df = fetch_urls(manifest_df, raw_area, timeout_seconds, range_bytes)
    return _save_landing_report(
        fetched_df.select("url", "object_name", outcome, "n_bytes", "sha256", "error"),
        report_dir,
    )


def _save_landing_report(
    outcomes_df: DataFrame, report_dir: Location | None
) -> DataFrame:
    n_failed = count_if(col("outcome") == "failed")
    report = save_report(outcomes_df, "landing", report_dir, n_failed=n_failed)
    if report.figures["n_failed"]:
        log.warning(
            "%d downloads failed, see %s", report.figures["n_failed"], report.path
        )
    return report.rows

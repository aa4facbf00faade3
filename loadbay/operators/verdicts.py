"""File-level validation: a single invalid record causes its entire file to be rejected.

A job parses its input once and materializes the validated records. One scan aggregates errors per file,
and a second filters out the rejected files. A file's records are never collected into one task, so files
can be any size. If the records are stored with an audit subset, the first scan only needs that subset.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, when

from loadbay.functions.values import total
from loadbay.operators.joins import join_lookup
from loadbay.operators.snapshots import Snapshot, save_report, materialize_parquet
from loadbay.runtime import Location, session_settings

log = logging.getLogger(__name__)

_BYTES_PER_FILE_ID = 16
# A task falls back to sorting by partition at this many open files. The records and audit subset need only two.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 3}


@dataclass(frozen=True)
class FileValidationReport:
    """A saved report with one row per file. ``reason`` is null for an accepted file.

    ``totals`` holds ``n_records`` and the job's custom metrics, summed over all files.
    """

    files: DataFrame
    path: str
    n_refused: int
    totals: Mapping[str, Any]

    @property
    def refused(self) -> DataFrame:
        return self.files.where(col("reason").isNotNull())

    def accepted(self, records: DataFrame) -> DataFrame:
        """Filter out records that belong to rejected files."""
        if not self.n_refused:
            return records
        size_bytes = self.n_refused * _BYTES_PER_FILE_ID
        rejected_ids = Snapshot(
            self.refused.select("file_id"), self.n_refused, size_bytes, {}
        )
        return join_lookup(records, rejected_ids, ["file_id"], "anti")


def materialize_with_audit_subset(
    records: DataFrame, name: str, has_figures: Column | bool = False
) -> DataFrame:
    """Materialize records with per-part counts and, in the same pass, an audit subset for file validation.

    Records with a ``fault`` or an ``n_in_part`` are copied to a separate audit partition. Only that partition
    retains ``file_path``, which is often longer than the record. Use ``split_audit_subset`` to separate the two.

    If ``judge_files`` will aggregate metrics, ``has_figures`` must be true for every record that contributes to one.
    """
    is_audit_record = (
        col("fault").isNotNull() | col("n_in_part").isNotNull() | has_figures
    )
    subset_flags = when(is_audit_record, lit([False, True])).otherwise(lit([False]))
    exploded = records.withColumn("in_excerpt", explode(subset_flags))
    output_df = exploded.withColumn(
        "file_path", when(col("in_excerpt"), col("file_path"))
    )
    with session_settings(records.sparkSession, _UNSORTED_WRITE_SETTINGS):
        return materialize_parquet(output_df, name, partition_by="in_excerpt")


def split_audit_subset(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``materialize_with_audit_subset`` into all records and the audit subset.

    Each DataFrame reads only its own partition.
    """
    records = df.where("NOT in_excerpt").drop("in_excerpt", "file_path", "n_in_part")
    return records, df.where("in_excerpt").drop("in_excerpt")


def judge_files(
    records: DataFrame, job: str, report_dir: Location | None = None, **figures: Column
) -> FileValidationReport:
    """Accept or reject each ``file_id`` based on its records' ``fault``, and sum the metrics in ``figures``.

    A rejected file is reported with ``n_bad_records`` and the location, ``reason``,
    ``column_name`` and ``value`` of one error (the first, if ``record_no`` is present).
    If ``file_path`` is present, the report uses that error's path, falling back to the file's first part.
    If ``n_in_part`` is present, it supplies the record count, so the audit subset yields the same report
    as the full dataset.
    """
    record_no_cols, path_cols = (
        [name] if name in records.columns else [] for name in ("record_no", "file_path")
    )
    is_record = col("record_no").isNotNull() if record_no_cols else lit(True)
    metric_exprs = {"n_records": is_record.cast("int"), **figures}
    record_indicator = metric_exprs["n_records"]
    if "n_in_part" in records.columns:
        metric_exprs["n_records"] = col("n_in_part")
    error = when(col("fault").isNotNull(), struct(*record_no_cols, *path_cols, "fault"))
    # Group by error first so the scan over all records can use a hash aggregate.
    metrics_by_error = records.groupBy("file_id", *path_cols, error.alias("bad")).agg(
        F.sum(record_indicator).alias("n_seen"),
        *(F.sum(metric).alias(name) for name, metric in metric_exprs.items()),
    )
    file_summary = metrics_by_error.groupBy("file_id").agg(
        *(coalesce(F.min("bad")[name], F.min(name)).alias(name) for name in path_cols),
        *(F.sum(name).alias(name) for name in metric_exprs),
        total(when(col("bad").isNotNull(), col("n_seen"))).alias("n_bad_records"),
        F.min("bad").alias("bad"),
    )
    report = save_report(
        file_summary.select(
            *file_summary.columns[:-1],
            *(f"bad.{name}" for name in record_no_cols),
            "bad.fault.*",
        ),
        f"{job}_files",
        report_dir,
        n_refused=count("reason"),
        **{name: F.sum(name) for name in metric_exprs},
    )
    n_rejected = report.figures["n_refused"]
    if n_rejected:
        log.warning(
            "%s refused %d of %d files, see %s",
            job,
            n_rejected,
            report.n_rows,
            report.path,
        )
    totals = {name: report.figures[name] or 0 for name in metric_exprs}
    return FileValidationReport(report.rows, report.path, n_rejected, totals)

"""Build the Parquet extract of loan applications used by the loan reports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from loadbay.definitions import LOAN_EXTRACT_SCHEMA
from loadbay.operators.rows import project
from loadbay.runtime import Location, require_disjoint_paths
from loadbay.sources.csv_files import read_csv_by_name, write_leniently
from loadbay.sources.datasets import write_parquet

log = logging.getLogger(__name__)


def extract_loans(
    spark: SparkSession,
    source: Location,
    destination: Location,
    report_dir: Location | None = None,
) -> int:
    """Overwrite the destination with six columns of the loan CSV and return the record count.

    Columns are selected by name and remain strings, so county ``007`` keeps its leading zeros. Records are
    counted during the write, so the input is read only once. A malformed record is parsed up to the end
    of its line and reported.
    """
    require_disjoint_paths(spark, source, destination)

    def write_extract(df: DataFrame) -> None:
        write_parquet(project(df, LOAN_EXTRACT_SCHEMA.names), destination)

    records_df = read_csv_by_name(spark, source, LOAN_EXTRACT_SCHEMA.names)
    n_records = write_leniently(records_df, write_extract, "extract_loans", report_dir)
    log.info("extracted %d loan applications to %s", n_records, destination)
    return n_records

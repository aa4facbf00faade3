"""Load tab-separated music chart files by full refresh, row-level load or monthly overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from loadbay.definitions import CHARTS_SCHEMA, FILE_ID, TableSchema, Field
from loadbay.operators.conform import get_valid_rows
from loadbay.operators.joins import join_lookup
from loadbay.operators.snapshots import materialize, create_snapshot
from loadbay.operators.verdicts import judge_files
from loadbay.plans.loading import FileLoadResult, RowLoad, validate_files, write_load
from loadbay.runtime import Location
from loadbay.sources import catalog
from loadbay.sources.keyed_tables import replace_matching
from loadbay.sources.tab_files import check_lines

CHART_QUARANTINE = TableSchema.of(
    FILE_ID,
    Field("line_no", "bigint"),
    Field("line_text"),
    Field("reason"),
    Field("column_name"),
)


def refresh_charts(
    spark: SparkSession,
    source: Location,
    table: str,
    file_format: str = "tab",
    report_dir: Location | None = None,
) -> FileLoadResult:
    """Overwrite the chart table with rows from the files that have no invalid lines.

    An existing table keeps its schema, and lines are validated against it. Missing input fails
    before the table is modified. If there is nothing to load, the existing rows are preserved.
    """
    table_exists = catalog.table_exists(spark, table)
    schema = (
        catalog.get_table_definition(spark, table) if table_exists else CHARTS_SCHEMA
    )
    validated = validate_files(spark, source, schema, file_format)
    validation_report = judge_files(validated, "refresh_charts", report_dir)
    catalog.create_table(spark, table, schema)
    valid_rows = get_valid_rows(validation_report.accepted(validated))
    return FileLoadResult(
        catalog.replace_rows(valid_rows, table, keep_if_empty=True), validation_report
    )


def load_chart_lines(
    lines: DataFrame, table: str, quarantine_table: str, load_id: str
) -> RowLoad:
    """Load valid lines and quarantine each invalid line with its location and first error.

    ``lines`` must have ``file_id``, ``line_no`` and ``line_text``. Rerunning a ``load_id`` is safe.
    """
    validated = check_lines(lines, CHARTS_SCHEMA)
    return RowLoad(
        write_load(get_valid_rows(validated), table, CHARTS_SCHEMA, load_id),
        _quarantine_bad_lines(validated, quarantine_table, load_id),
    )


def replace_chart_months(
    lines: DataFrame, table: str, quarantine_table: str, load_id: str
) -> RowLoad:
    """Atomically overwrite the months that have valid lines, leaving other months unchanged.

    Months are matched by exact, null-safe string comparison. Invalid lines are quarantined. For a table
    keyed by ``chart_month``, only the incoming rows are written; an unkeyed table is fully rewritten.
    """
    spark = lines.sparkSession
    catalog.create_table(spark, table, CHARTS_SCHEMA)
    validated = check_lines(lines, catalog.get_table_definition(spark, table))
    n_quarantined = _quarantine_bad_lines(validated, quarantine_table, load_id)

    incoming = create_snapshot(get_valid_rows(validated))
    replace_matching(incoming.rows, table, ["chart_month"])
    return RowLoad(incoming.n_rows, n_quarantined)


def chart_refresh_diff(lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts a refresh would change, with the counts as ``n_old`` and ``n_new``.

    Only months present on both sides are compared, and invalid lines are ignored.
    """
    incoming = materialize(get_valid_rows(check_lines(lines, CHARTS_SCHEMA)))
    combined = chart.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    common_months = (
        combined.groupBy("chart_month")
        .agg((F.max("is_new") & ~F.min("is_new")).alias("on_both_sides"))
        .where("on_both_sides")
    )
    return (
        join_lookup(combined, common_months, ["chart_month"], "semi")
        .groupBy(*CHARTS_SCHEMA.names)
        .agg(count_if(~col("is_new")).alias("n_old"), count_if("is_new").alias("n_new"))
        .where("n_old != n_new")
    )


def _quarantine_bad_lines(
    validated: DataFrame, quarantine_table: str, load_id: str
) -> int:
    invalid_lines = validated.where("NOT fits").select(
        "file_id", "line_no", "line_text", "fault.*"
    )
    return write_load(
        invalid_lines.select(*CHART_QUARANTINE.names),
        quarantine_table,
        CHART_QUARANTINE,
        load_id,
    )

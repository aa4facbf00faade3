"""Data quality reports for raw purchase records: string columns plus ``file_id`` and ``arrived_at``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    count_distinct,
    expr,
    sha2,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from loadbay.definitions import IMPORTED_PURCHASES_SCHEMA, PURCHASES_SCHEMA, TableSchema
from loadbay.functions.missing import is_non_empty, is_incomplete
from loadbay.functions.values import (
    format_timestamp,
    line_amount,
    parse_timestamp,
    total,
    total_amount,
)
from loadbay.operators.conform import validate_records
from loadbay.operators.joins import join_lookup
from loadbay.operators.ordering import kth_smallest, add_running_totals
from loadbay.operators.rows import derive_once
from loadbay.operators.snapshots import materialize
from loadbay.runtime import session_settings, get_small_task_settings

FIELDS = PURCHASES_SCHEMA.names

LATE_AFTER_MINUTES = 7 * 24 * 60

_AUDITED_ROWS_PER_TASK = 500_000
_DIGEST_PARTS = 4
_HEX_DIGITS_PER_PART = 15


def parse_invoice_dates(records: DataFrame) -> DataFrame:
    """Return each distinct date string with its row count and its parsed and formatted values (null if unparseable)."""
    return (
        records.groupBy("invoice_date")
        .agg(count("*").alias("n_rows"))
        .withColumn("parsed_at", parse_timestamp(col("invoice_date")))
        .withColumn("formatted", format_timestamp(col("parsed_at")))
    )


def coerce_purchase_types(records: DataFrame) -> DataFrame:
    """Cast the numeric and date fields. Malformed fields become null and are listed in ``failed_columns``."""
    non_string_schema = TableSchema.of(
        *(f for f in IMPORTED_PURCHASES_SCHEMA.fields if f.type != "string")
    )
    return validate_records(records, non_string_schema).select(
        "file_id", "invoice_number", "stock_code", "typed.*", "failed_columns"
    )


def purchase_file_audit(records: DataFrame) -> DataFrame:
    """Report each file's total, incomplete, invalid and exact duplicate row counts, and the amount that would load."""
    distinct_df = records.groupBy("file_id", *FIELDS).agg(
        count("*").alias("n"), F.min("arrived_at").alias("arrived_at")
    )

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, col("n")))

    amount = line_amount("typed.quantity", "typed.unit_price") * col("n").cast(
        "decimal(18,0)"
    )
    audit_df = (
        validate_records(distinct_df, PURCHASES_SCHEMA)
        .groupBy("file_id")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.sum("n").alias("n_rows"),
            count_rows_where(is_incomplete(FIELDS)).alias("n_incomplete"),
            count_rows_where(~is_non_empty("customer_id")).alias("n_without_customer"),
            count_rows_where(~col("fits")).alias("n_unfit"),
            (F.sum("n") - count("*")).alias("n_repeats"),
            total_amount(when(col("fits"), amount)).alias("amount"),
        )
    )
    # Use small tasks: nearly all rows are distinct, so each task holds its entire input while aggregating.
    spark = records.sparkSession
    with session_settings(
        spark, get_small_task_settings(spark, records.count() // _AUDITED_ROWS_PER_TASK)
    ):
        return materialize(audit_df)


def compare_cleaning_rules(records: DataFrame) -> DataFrame:
    """Count rows and files for each pair of outcomes from cleaning and the known-customer load.

    Cleaning drops incomplete rows before parsing dates; the load parses every date first.
    """
    has_invalid_date = parse_timestamp(col("invoice_date")).isNull()
    cleaning_outcome = when(is_incomplete(FIELDS), "dropped").when(
        col("undated"), "error"
    )
    loading_outcome = when(col("undated"), "error").when(
        ~is_non_empty("customer_id"), "dropped"
    )
    return (
        derive_once(records, {"undated": has_invalid_date})
        .groupBy(
            cleaning_outcome.otherwise("kept").alias("cleaning_verdict"),
            loading_outcome.otherwise("kept").alias("loading_verdict"),
        )
        .agg(count("*").alias("n_rows"), count_distinct("file_id").alias("n_files"))
    )


def find_redelivered_files(records: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file: the same rows with the same counts, in any order.

    A file's checksum is the sum of its row hashes. Sums are order-independent and allow partial aggregation,
    so no records are shuffled and no files are compared pairwise. A fast hash finds candidate duplicates,
    and only their rows are rehashed with 240 bits of SHA-256.
    """
    candidate_files = _find_matching_checksums(records, [xxhash64(*FIELDS)])
    digest = sha2(to_json(array(*FIELDS)), 256)
    start_positions = range(
        1, _DIGEST_PARTS * _HEX_DIGITS_PER_PART, _HEX_DIGITS_PER_PART
    )
    digest_parts = [
        conv(substring("digest", start, _HEX_DIGITS_PER_PART), 16, 10).cast("bigint")
        for start in start_positions
    ]
    candidate_records = join_lookup(records, candidate_files, ["file_id"], "semi")
    matching_files = _find_matching_checksums(
        derive_once(candidate_records, {"digest": digest}), digest_parts
    )
    return matching_files.where("file_id != original_file_id")


def late_arrival_report(records: DataFrame) -> DataFrame:
    """Report undated, future-dated and late record counts, and the exact median and max delay, per arrival date.

    Delays are rounded down to whole minutes. For an even count, the median is the lower middle value.
    """
    delay_interval = col("arrived_at") - parse_timestamp(col("invoice_date"))
    delay_micros = (delay_interval.cast("decimal(19,6)") * 1_000_000).cast("bigint")
    micros_per_minute = 60_000_000
    delay = col("delay")
    histogram = (
        derive_once(records, {"waited": delay_micros})
        .groupBy(
            col("arrived_at").cast("date").alias("arrival_date"),
            expr(
                f"(waited - pmod(waited, {micros_per_minute})) div {micros_per_minute}"
            ).alias("delay"),
        )
        .agg(count("*").alias("n"), count("waited").alias("n_dated"))
    )
    median_rank = expr("(weight_total + 1) div 2")
    return (
        add_running_totals(histogram, ["arrival_date"], "delay", "n_dated")
        .groupBy("arrival_date")
        .agg(
            F.sum("n").alias("n_rows"),
            total(when(delay.isNull(), col("n"))).alias("n_undated"),
            total(when(delay < 0, col("n"))).alias("n_future"),
            total(when(delay > LATE_AFTER_MINUTES, col("n"))).alias("n_late"),
            kth_smallest("delay", "n_dated", median_rank).alias("median_delay_minutes"),
            F.max(delay).alias("max_delay_minutes"),
        )
    )


def _find_matching_checksums(
    records: DataFrame, hash_cols: Sequence[Column]
) -> DataFrame:
    """Return files whose sums of ``hash_cols`` match another file's, each with the ID of the earliest arrival."""
    hash_sums = [F.sum(hash_col.cast("decimal(28,0)")) for hash_col in hash_cols]
    file_checksums = materialize(
        records.groupBy("file_id").agg(
            F.min("arrived_at").alias("arrived_at"),
            count("*").alias("n_rows"),
            array(*hash_sums).alias("fingerprint"),
        )
    )
    original_files = (
        file_checksums.groupBy("n_rows", "fingerprint")
        .agg(
            F.min(struct("arrived_at", "file_id"))["file_id"].alias("original_file_id"),
            count("*").alias("n_files"),
        )
        .where("n_files > 1")
    )
    matching_files = join_lookup(
        file_checksums, original_files, ["n_rows", "fingerprint"]
    )
    return matching_files.select("file_id", "original_file_id", "n_rows")

"""Movie reviews: keyword classification, staging the flags, and upserting the latest flag per review."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from loadbay.definitions import ARRIVED_AT, RAW_REVIEWS_SCHEMA, TableSchema, Field
from loadbay.functions.missing import is_non_empty, null_if_empty
from loadbay.functions.text import POSITIVE_KEYWORD, keyword_flag
from loadbay.operators.joins import join_lookup
from loadbay.operators.rows import add_run_timestamp
from loadbay.operators.snapshots import create_snapshot, materialize_parquet
from loadbay.plans.loading import write_load
from loadbay.runtime import Location, require_disjoint_paths
from loadbay.sources import catalog
from loadbay.sources.csv_files import (
    infer_types,
    read_csv_by_name,
    write_csv,
    write_leniently,
)
from loadbay.sources.keyed_tables import create_keyed_table, upsert_rows

STAGED_FLAGS = "cid string, is_positive int, review_id string, insert_date timestamp"

# The review text is stored as the tiebreaker between versions with the same arrival time.
CURRENT_FLAGS = TableSchema.of(
    Field("review_id"),
    Field("cid"),
    Field("is_positive", "int"),
    Field("updated_at", "timestamp_ntz"),
    Field("review_str"),
)


def flag_reviews(
    reviews: DataFrame, *extra_cols: str, keyword: str = POSITIVE_KEYWORD
) -> DataFrame:
    """Return ``cid``, ``is_positive`` and ``review_id`` for every review, followed by ``extra_cols``.

    IDs remain strings, and empty IDs become null. The keyword is matched against the raw text, not the tokens.
    """
    return reviews.withColumnRenamed("id_review", "review_id").select(
        null_if_empty("cid").alias("cid"),
        keyword_flag(col("review_str"), keyword).alias("is_positive"),
        null_if_empty("review_id").alias("review_id"),
        *extra_cols,
    )


def classify_reviews(
    spark: SparkSession,
    source: Location,
    destination: Location,
    run_time: datetime | None = None,
    keyword: str = POSITIVE_KEYWORD,
    report_dir: Location | None = None,
) -> int:
    """Flag the reviews in CSV files, add the run timestamp and overwrite the destination directory.

    Returns the number of reviews staged. A malformed record is parsed up to the end of its line and reported.
    """
    require_disjoint_paths(spark, source, destination)

    def write_flags(reviews: DataFrame) -> None:
        write_csv(
            add_run_timestamp(flag_reviews(reviews, keyword=keyword), run_time),
            destination,
        )

    return write_leniently(
        _read_reviews(spark, source), write_flags, "classify_reviews", report_dir
    )


def classify_reviews_typed(
    spark: SparkSession,
    source: Location,
    destination: Location,
    keyword: str = POSITIVE_KEYWORD,
    report_dir: Location | None = None,
) -> int:
    """Stage ``cid``, ``positive_review`` and ``review_id``, normalizing numeric IDs.

    An ID column is inferred as numeric only if all its values are: a single ``guest`` keeps it a string,
    preserving leading zeros. Each file's header may name the review ID ``id_review`` or ``review_id``.
    """
    require_disjoint_paths(spark, source, destination)
    flag = keyword_flag(col("review_str"), keyword)
    flagged_df = materialize_parquet(
        _read_reviews(spark, source)
        .withColumn("positive_review", flag)
        .drop("review_str"),
        "flags",
    )

    def write_flags(reviews: DataFrame) -> None:
        write_csv(
            reviews.select(
                "cid", "positive_review", col("id_review").alias("review_id")
            ),
            destination,
        )

    typed_df = infer_types(
        flagged_df, ("cid", "id_review"), types=("bigint",), padded=False
    )
    return write_leniently(typed_df, write_flags, "classify_reviews_typed", report_dir)


def upsert_review_flags(
    reviews: DataFrame, table: str, quarantine_table: str, load_id: str
) -> None:
    """Upsert the latest flag per review ID, and quarantine reviews without an ID.

    Versions are ranked by arrival time, then text, then author, all descending. Existing rows are
    included in the ranking, so loads are idempotent and may arrive out of order.
    """
    spark = reviews.sparkSession
    has_id = is_non_empty("id_review")
    write_load(
        reviews.where(~has_id),
        quarantine_table,
        RAW_REVIEWS_SCHEMA.plus(ARRIVED_AT),
        load_id,
    )

    create_keyed_table(spark, table, CURRENT_FLAGS, ["review_id"])
    existing_df = catalog.read_table(spark, table)
    column_mapping = {"id_review": "review_id", "arrived_at": "updated_at"}
    incoming = create_snapshot(
        _get_latest_reviews(reviews.where(has_id).withColumnsRenamed(column_mapping))
    )
    matched_df = join_lookup(existing_df, incoming, ["review_id"], "semi")
    upsert_rows(
        _get_latest_reviews(incoming.rows.unionByName(matched_df)), table, ["review_id"]
    )


def _read_reviews(spark: SparkSession, source: Location) -> DataFrame:
    return read_csv_by_name(
        spark, source, RAW_REVIEWS_SCHEMA.names, {"id_review": "review_id"}
    )


def _get_latest_reviews(versions: DataFrame) -> DataFrame:
    latest_version = F.max(struct("updated_at", "review_str", "cid")).alias("newest")
    return (
        versions.groupBy("review_id")
        .agg(latest_version)
        .select("review_id", "newest.*")
        .withColumn("is_positive", keyword_flag(col("review_str")))
    )

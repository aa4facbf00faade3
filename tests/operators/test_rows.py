"""Test row-level transformations, audit timestamps and schema enforcement."""

from datetime import datetime, timedelta, timezone

import pytest

from loadbay.definitions import PURCHASES_SCHEMA
from loadbay.operators import rows as steps
from loadbay.operators.conform import enforce_schema
from loadbay.plans.queries import stamp_load_time
from loadbay.quality.profiles import row_count
from loadbay.sources.datasets import read_dataset
from tests.building import create_df
from tests.comparing import assert_same_rows, collect_rows

MISSING_VALUE_ROWS = [("1", "x"), ("0", "NA"), (" ", "na"), ("", "x"), (None, "x")]


def test_project_treats_column_names_literally(spark):
    df = create_df(spark, "a int, b int", [(1, 2)]).toDF("unit.price", "odd `name`")
    assert collect_rows(steps.project(df, ["odd `name`", "unit.price"])) == [(2, 1)]


def test_missing_value_filters_and_row_count(spark):
    df = create_df(spark, "id string, note string", MISSING_VALUE_ROWS)
    assert_same_rows(steps.filter_non_empty(df, "id"), MISSING_VALUE_ROWS[:3])
    assert_same_rows(steps.drop_incomplete(df, df.columns), [("1", "x"), (" ", "na")])
    assert collect_rows(row_count(df)) == [(5,)]
    assert collect_rows(row_count(df.limit(0))) == [(0,)]


def test_naive_run_timestamp_is_treated_as_utc(spark):
    timestamped_df = steps.add_run_timestamp(spark.range(1), datetime(2024, 1, 8, 6))
    assert_same_rows(timestamped_df, [(0, datetime(2024, 1, 8, 6))])


def test_query_timestamp_is_identical_across_tasks(spark):
    timestamped_df = steps.add_query_timestamp(spark.range(0, 100, numPartitions=4))
    (timestamp,) = {timestamp for _, timestamp in collect_rows(timestamped_df)}
    assert abs(datetime.now(timezone.utc) - timestamp) < timedelta(minutes=1)


def test_load_timestamp_is_constant_per_load_and_increases(spark, odd_dir):
    ids = collect_rows(
        read_dataset(spark, odd_dir, "movie_review").select("cid", "id_review")
    )
    previous_timestamp = datetime.now(timezone.utc)
    for _ in range(2):
        timestamped_rows = collect_rows(stamp_load_time(spark, odd_dir))
        (timestamp,) = {row[2] for row in timestamped_rows}
        assert previous_timestamp < timestamp < datetime.now(timezone.utc)
        assert_same_rows([row[:2] for row in timestamped_rows], ids)
        previous_timestamp = timestamp


def test_only_missing_columns_get_defaults(spark):
    df = create_df(
        spark, "country string, customer_id string", [("UK" + " " * 40, None)]
    )
    assert_same_rows(
        enforce_schema(df, PURCHASES_SCHEMA),
        [("1", "", "", 0, None, 1, None, "UK" + " " * 28)],
    )


def test_rejects_string_exceeding_max_length(spark):
    with pytest.raises(Exception, match="country is longer than 30"):
        enforce_schema(
            create_df(spark, "country string", [("x" * 31,)]), PURCHASES_SCHEMA
        ).collect()

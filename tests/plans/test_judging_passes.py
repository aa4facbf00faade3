"""Test that validating files from an audit subset gives the same results as validating all records."""

import pytest

from loadbay.definitions import PURCHASES_SCHEMA
from loadbay.operators.verdicts import judge_files, split_audit_subset
from loadbay.plans import purchases
from loadbay.plans.loading import validate_files
from loadbay.runtime import session_settings
from loadbay.sources.csv_files import read_csv_by_position
from loadbay.sources.csv_parts import WHOLE_FILE_SETTING
from tests.building import (
    PURCHASE_HEADER,
    make_purchase,
    make_purchase_csv,
    record,
    write_files,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import stages_run

CSV_LINE = ",".join(record())

# The edge-case and malformed records are synthetic test data.
EDGE_CASE_FILES = {
    1: make_purchase_csv(*[record(detail="two\r\nlines, \n" * 20)] * 30),
    2: make_purchase_csv(
        (None,) * 8, record(), record(detail="NA", country=""), (None,) * 8
    ),
    3: make_purchase_csv(
        record(invoice_date="soon"),
        record(),
        record(invoice_date="soon"),
        record(quantity="x"),
    ),
    4: f'"{PURCHASE_HEADER}\n{CSV_LINE}\n{CSV_LINE}',
    5: f'\n{PURCHASE_HEADER}\n\n{CSV_LINE}\n6" plate\n{CSV_LINE},surplus\n\n',
    6: make_purchase_csv(),
    7: "",
    8: '"only a broken header',
    "file_id=9/a.csv": make_purchase_csv(),
    "file_id=9/b.csv": make_purchase_csv(record(), record()),
    "file_id=9/c.csv": make_purchase_csv(record()),
}


@pytest.fixture(params=["whole", "in blocks"])
def odd_source(request, spark, tmp_path):
    block_settings = {WHOLE_FILE_SETTING: 0, "spark.sql.files.maxPartitionBytes": 2048}
    with session_settings(
        spark, block_settings if request.param == "in blocks" else {}
    ):
        yield write_files(tmp_path / "in", EDGE_CASE_FILES)


@pytest.fixture
def rows_judged(spark, monkeypatch):
    """Track how many rows each purchase job reads during file validation."""
    rows_read_by_job = {}

    def judge_files_spy(records, job, *args, **kwargs):
        with stages_run(spark) as stages:
            result = judge_files(records, job, *args, **kwargs)
        rows_read_by_job[job] = sum(stage.inputRecords() for stage in stages)
        return result

    monkeypatch.setattr(purchases, "judge_files", judge_files_spy)
    return rows_read_by_job


def test_audit_subset_validation_matches_full_validation(spark, odd_source):
    full_df = validate_files(spark, odd_source, PURCHASES_SCHEMA)
    records_df, audit_df = split_audit_subset(
        validate_files(spark, odd_source, PURCHASES_SCHEMA, with_excerpt=True)
    )
    flat_columns = ("file_id", "typed.*", "fits", "fault.*")
    assert_same_rows(
        records_df.select(*flat_columns), collect_rows(full_df.select(*flat_columns))
    )
    files_df = judge_files(audit_df, "excerpt").files
    assert_same_rows(files_df, collect_rows(judge_files(full_df, "whole").files))
    expected_counts = [
        (1, 30, 0),
        (2, 4, 0),
        (3, 4, 3),
        (4, 3, 1),
        (5, 3, 2),
        (8, 1, 1),
        (9, 3, 0),
    ]
    assert_same_rows(
        files_df.select("file_id", "n_records", "n_bad_records"), expected_counts
    )


def test_refresh_validates_load_without_scanning_valid_records(
    spark, table, tmp_path, rows_judged
):
    files = {
        1: make_purchase_csv(*[record()] * 500),
        2: make_purchase_csv(*[record()] * 500, record(quantity="x")),
    }
    with stages_run(spark) as stages:
        result = purchases.refresh_purchases(
            spark, write_files(tmp_path / "in", files), table
        ).load
    assert (result.rows_read, result.verdicts.n_refused) == (1001, 1)
    assert_same_rows(spark.table(table), [make_purchase()] * 500)
    assert rows_judged["refresh_purchases"] == 3
    assert {
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords() >= 1001
    } == {0}


def test_refresh_from_empty_files_has_no_validation_results(spark, table, tmp_path):
    result = purchases.refresh_purchases(
        spark, write_files(tmp_path / "in", {1: make_purchase_csv(), 2: ""}), table
    )
    assert (result.load.rows_read, result.load.rows_loaded) == (0, 0)
    assert (
        result.cleaning.verdicts.files.isEmpty()
        and result.load.verdicts.files.isEmpty()
    )


def test_cleaning_validates_without_scanning_valid_records(
    spark, tmp_path, rows_judged
):
    source = write_files(
        tmp_path / "in",
        {1: make_purchase_csv(*[record()] * 500, *[record(customer_id=None)] * 4)},
    )
    totals = purchases.clean_purchases(spark, source, tmp_path / "out").verdicts.totals
    assert (totals["n_records"], totals["n_incomplete"]) == (504, 4)
    assert rows_judged["clean_purchases"] == 5


def test_cleaning_counts_and_profiles_edge_case_records(spark, tmp_path, odd_source):
    result = purchases.clean_purchases(spark, odd_source, tmp_path / "out")
    files_df = result.verdicts.files.select(
        "file_id", "n_records", "n_incomplete", "n_bad_records", "reason"
    )
    accepted = [(1, 30, 0, 0, None), (2, 4, 3, 0, None), (9, 3, 0, 0, None)]
    rejected = [
        (3, 4, 0, 2, "bad_value"),
        (4, 3, 0, 1, "broken"),
        (5, 3, 1, 2, "broken"),
        (8, 1, 1, 1, "broken"),
    ]
    assert_same_rows(files_df, accepted + rejected)
    raw_stats = [("raw", 48, 8, "detail", 5), ("raw", 48, 8, "invoice_number", 2)]
    cleaned_stats = [
        ("cleaned", 34, 8, "detail", 0),
        ("cleaned", 34, 8, "invoice_number", 0),
    ]
    assert_same_rows(
        result.profile.where("column_name IN ('detail', 'invoice_number')"),
        raw_stats + cleaned_stats,
    )
    staged_df = read_csv_by_position(spark, tmp_path / "out", PURCHASES_SCHEMA.names)
    assert_same_rows(staged_df.groupBy("file_id").count(), [(1, 30), (2, 1), (9, 3)])

"""Test the purchase cleaning, load and export jobs, including file rejection and reruns."""

from datetime import date, datetime

import pytest

from loadbay.definitions import PURCHASES_SCHEMA
from loadbay.plans import loading, purchases
from loadbay.sources import catalog
from loadbay.sources.csv_files import read_csv_by_position
from loadbay.sources.datasets import DATASETS
from tests.building import (
    create_df,
    make_purchase,
    make_purchase_csv,
    record,
    write_files,
)
from tests.comparing import assert_same_rows

EXISTING_ROWS = [make_purchase(detail="old")]
RAW_SCHEMA = DATASETS["user_purchase_raw"].schema
MONDAY = datetime(2023, 1, 2, 23, 59)
TUESDAY = datetime(2023, 1, 3)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes one purchase file per list of records, numbered from 1."""
    return lambda *files: write_files(
        tmp_path / "in",
        {
            file_id: make_purchase_csv(*records)
            for file_id, records in enumerate(files, start=1)
        },
    )


@pytest.fixture
def filled(spark, table):
    catalog.create_table(spark, table, PURCHASES_SCHEMA)
    catalog.append_rows(create_df(spark, PURCHASES_SCHEMA.schema, EXISTING_ROWS), table)
    return table


def get_rejection_reasons(validation_result):
    return validation_result.refused.select("file_id", "reason", "column_name")


def test_cleaning_drops_incomplete_rows_before_parsing_dates(spark, tmp_path, deliver):
    source = deliver(
        [record(customer_id=" 07 "), record(detail="NA", invoice_date="soon")],
        [record(), record(invoice_date="soon")],
    )
    result = purchases.clean_purchases(spark, source, tmp_path / "out")
    staged_df = read_csv_by_position(
        spark, tmp_path / "out", PURCHASES_SCHEMA.names
    ).drop("file_path", "fault")
    assert_same_rows(
        staged_df, [(1, *record(customer_id=" 07 ", invoice_date="2023-03-12 02:30"))]
    )
    assert_same_rows(
        get_rejection_reasons(result.verdicts), [(2, "bad_value", "invoice_date")]
    )
    profile_df = result.profile.where("column_name = 'detail'")
    assert_same_rows(
        profile_df, [("raw", 4, 8, "detail", 1), ("cleaned", 1, 8, "detail", 0)]
    )


def test_load_known_customers_parses_dates_before_filtering(spark, table, deliver):
    source = deliver(
        [record(detail=None), record(customer_id=None, quantity="many")],
        [record(), record(customer_id="", invoice_date="soon")],
        [record(), record(customer_id=" ")],
    )
    result = purchases.load_known_customers(spark, source, table)
    assert_same_rows(
        catalog.read_table(spark, table), [make_purchase(detail="", customer_id=7)]
    )
    expected_rejections = [
        (2, "bad_value", "invoice_date"),
        (3, "bad_value", "customer_id"),
    ]
    assert_same_rows(get_rejection_reasons(result.verdicts), expected_rejections)


def test_import_appends_on_rerun_and_rejects_entire_files(spark, table, deliver):
    source = deliver([record(customer_id=None, detail="NA")], [record(), record()[:7]])
    for _ in range(2):
        result = purchases.import_purchases(spark, source, table)
    assert (result.rows_read, result.rows_loaded) == (3, 1)
    assert_same_rows(
        catalog.read_table(spark, table),
        [make_purchase(customer_id=None, detail="NA")] * 2,
    )
    assert_same_rows(get_rejection_reasons(result.verdicts), [(2, "field_count", None)])


def test_invalid_part_rejects_all_parts_with_same_file_id(
    spark, tmp_path, table, nothing_is_broadcast
):
    valid = make_purchase_csv(record())
    invalid = make_purchase_csv(record(quantity="x"))
    source = write_files(
        tmp_path,
        {
            "file_id=1/a.csv": valid,
            "file_id=1/b.csv": invalid,
            "file_id=2/a.csv": valid,
        },
    )
    result = purchases.import_purchases(spark, source, table)
    assert result.rows_loaded == 1
    parts_df = result.verdicts.files.selectExpr(
        "substring_index(file_path, '=', -1)", "n_records", "reason"
    )
    assert_same_rows(parts_df, [("1/b.csv", 2, "bad_value"), ("2/a.csv", 1, None)])


def test_refresh_is_idempotent(spark, filled, deliver):
    source = deliver(
        [record(customer_id="7.0"), record(country=None)],
        [record(), record(unit_price="1e2")],
    )
    for _ in range(2):
        result = purchases.refresh_purchases(spark, source, filled)
        assert_same_rows(
            catalog.read_table(spark, filled), [make_purchase(customer_id="7.0")]
        )
    assert_same_rows(
        get_rejection_reasons(result.load.verdicts), [(2, "bad_value", "unit_price")]
    )
    assert catalog.get_table_definition(spark, filled) == PURCHASES_SCHEMA


def test_refresh_without_valid_input_preserves_existing_rows(
    spark, tmp_path, filled, deliver
):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        purchases.refresh_purchases(spark, tmp_path / "absent", filled)
    purchases.refresh_purchases(spark, deliver([record(quantity="x")]), filled)
    assert_same_rows(catalog.read_table(spark, filled), EXISTING_ROWS)


def test_export_overwrites_only_target_directory(spark, tmp_path, filled):
    write_files(
        tmp_path, {"purchases/stale.csv": "x\n1\n", "reviews/kept.csv": "x\n1\n"}
    )
    assert (
        purchases.export_purchases(
            spark, filled, tmp_path / "purchases", ";", single_file=True
        )
        == 1
    )
    (exported_file,) = (tmp_path / "purchases").glob("*.csv")
    expected_lines = [
        ";".join(PURCHASES_SCHEMA.names),
        "501;A;old;2;2023-03-12 02:30:00;1.500;7;UK",
    ]
    assert exported_file.read_text().splitlines() == expected_lines
    assert (tmp_path / "reviews/kept.csv").exists()


@pytest.mark.parametrize(
    "offered", [[], [record(), record(quantity="")]], ids=["empty", "unfit"]
)
def test_invalid_snapshot_leaves_table_unchanged(spark, filled, offered):
    result = loading.refresh_from_snapshot(
        create_df(spark, PURCHASES_SCHEMA.as_text().schema, offered), filled
    )
    assert not result.replaced
    assert_same_rows(catalog.read_table(spark, filled), EXISTING_ROWS)


def test_load_is_idempotent_for_target_and_quarantine_tables(spark, table):
    raw_df = create_df(
        spark,
        RAW_SCHEMA,
        [(*record(), 1, MONDAY), (*record(quantity="x", unit_price=""), 1, MONDAY)],
    )
    for _ in range(2):
        loading.load_or_quarantine(
            raw_df, PURCHASES_SCHEMA, table, f"{table}_bad", "it's {monday}"
        )
    assert_same_rows(
        catalog.read_table(spark, table).drop("load_id"), [(1, *make_purchase())]
    )
    quarantine_df = catalog.read_table(spark, f"{table}_bad").select(
        "quantity", "failed_columns"
    )
    assert_same_rows(quarantine_df, [("x", ["quantity", "unit_price"])])

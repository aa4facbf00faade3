"""Test the size of a reconciliation's intermediate files and the row counts it reads back."""

from decimal import Decimal

import pytest

from loadbay.plans import purchases
from loadbay.runtime import session_settings
from loadbay.sources.csv_parts import WHOLE_FILE_SETTING
from tests.building import make_purchase_csv, record, write_files
from tests.comparing import assert_same_rows
from tests.measuring import get_folder_bytes

LARGE_FILES_CONF = {WHOLE_FILE_SETTING: 0, "spark.sql.files.maxPartitionBytes": 4096}


def test_intermediate_cleaned_files_are_compressed(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(purchases, "fresh_folder", lambda *_: str(tmp_path / "cleaned"))
    source = write_files(
        tmp_path / "in", {1: make_purchase_csv(*[record(detail="a\r\nb")] * 1000)}
    )
    report_df = purchases.reconcile_clean_load_export(
        spark, source, table, tmp_path / "export"
    )
    assert_same_rows(
        report_df.select("n_raw", "n_loaded", "n_exported"), [(1000, 1000, 1000)]
    )
    assert_same_rows(spark.table(table).select("detail").distinct(), [("a\r\nb",)])
    assert (
        get_folder_bytes(tmp_path / "cleaned")
        < get_folder_bytes(tmp_path / "export") / 4
    )


def test_reconciles_edge_case_records_in_large_export(spark, table, tmp_path):
    # The edge-case strings are synthetic test data.
    edge_case_records = [
        record(detail=text)
        for text in ('6" plate, "blue"', "a\r\nb\n\n1,2", "end\r", "\n")
    ]
    files = {
        1: make_purchase_csv(
            *edge_case_records * 50, record(customer_id=None), (None,) * 8
        ),
        2: make_purchase_csv(record(), record(quantity="x")),
        3: make_purchase_csv(record(country="")),
        4: make_purchase_csv(),
    }
    source = write_files(tmp_path / "in", files)
    with session_settings(spark, LARGE_FILES_CONF):
        report_df = purchases.reconcile_clean_load_export(
            spark, source, table, tmp_path / "export"
        )
    assert_same_rows(
        report_df,
        [
            (1, 202, 2, 0, 200, 200, Decimal(600)),
            (2, 2, 0, 2, 0, 0, Decimal(0)),
            (3, 1, 1, 0, 0, 0, Decimal(0)),
        ],
    )

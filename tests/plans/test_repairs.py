"""Test that quarantined records are repaired only when their values are unambiguous."""

from loadbay.definitions import PURCHASES_SCHEMA
from loadbay.plans.loading import load_or_quarantine
from loadbay.plans.repairs import reload_quarantine
from loadbay.sources import catalog
from loadbay.sources.csv_files import read_csv_by_position
from tests.building import make_purchase, make_purchase_csv, record, write_files
from tests.comparing import assert_same_rows

REPAIRABLE_RECORDS = [
    record(quantity="2.0", detail=" NA "),
    record(quantity="２\t", unit_price="1,50"),
    record(invoice_date=" 2023-03-12T02:30:00", unit_price="N/A"),
]
AMBIGUOUS_RECORDS = [
    record(quantity="1.5"),
    record(unit_price="1,200"),
    record(invoice_date="3/12/23 2:30"),
    record(invoice_date="3/12/2023 2:30:01"),
    record(quantity="2.0", country="x" * 31),
    record()[:7],
]


def test_reload_is_idempotent_and_loads_only_repairable_records(spark, tmp_path, table):
    source = write_files(
        tmp_path,
        {1: make_purchase_csv(record(), *REPAIRABLE_RECORDS, *AMBIGUOUS_RECORDS)},
    )
    raw_df = read_csv_by_position(spark, source, PURCHASES_SCHEMA.names)
    load_or_quarantine(raw_df, PURCHASES_SCHEMA, table, f"{table}_bad", "monday")
    for _ in range(2):
        assert reload_quarantine(spark, f"{table}_bad", table) == len(
            REPAIRABLE_RECORDS
        )
    expected = [
        make_purchase(),
        make_purchase(detail=" NA "),
        make_purchase(),
        make_purchase(unit_price=None),
    ]
    assert_same_rows(
        catalog.read_table(spark, table).select(PURCHASES_SCHEMA.names), expected
    )
    assert catalog.read_table(spark, f"{table}_bad").count() == len(
        REPAIRABLE_RECORDS + AMBIGUOUS_RECORDS
    )

"""Test that intermediate results round-trip unchanged and skip dictionary encoding for faster writes."""

from urllib.parse import urlsplit

from pyarrow import parquet

from loadbay.definitions import PURCHASES_SCHEMA
from loadbay.operators.snapshots import materialize_parquet
from loadbay.sources import catalog
from tests.building import create_df, make_purchase
from tests.comparing import assert_same_rows


def has_dictionary_pages(df):
    footers = [parquet.read_metadata(urlsplit(uri).path) for uri in df.inputFiles()]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    return any(
        group.column(i).has_dictionary_page
        for group in row_groups
        for i in range(group.num_columns)
    )


def test_dictionary_encoding_is_used_for_tables_but_not_intermediate_results(
    spark, table
):
    rows = [make_purchase(), make_purchase(detail=""), (None,) * 8] * 200
    materialized_df = materialize_parquet(
        create_df(spark, PURCHASES_SCHEMA.schema, rows), "lines"
    )
    assert_same_rows(materialized_df, rows)
    assert not has_dictionary_pages(materialized_df)

    catalog.create_table(spark, table, PURCHASES_SCHEMA)
    catalog.append_rows(materialized_df, table)
    assert has_dictionary_pages(catalog.read_table(spark, table))

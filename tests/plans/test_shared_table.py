"""Tests for jobs that share tables and for warehouse recovery after an interrupted load."""

import pytest

from loadbay.definitions import PURCHASES_SCHEMA
from loadbay.plans import warehouse
from loadbay.sources import catalog
from tests.building import create_df, make_purchase, record
from tests.comparing import assert_same_rows


def test_retried_warehouse_load_reuses_surrogate_keys(spark, monkeypatch, table):
    schema = table.partition(".")[0]
    warehouse.load_sales(
        create_df(
            spark,
            PURCHASES_SCHEMA.schema,
            [make_purchase(customer_id="m"), (None,) * 8],
        ),
        schema,
        1,
    )
    second_batch_df = create_df(
        spark,
        PURCHASES_SCHEMA.schema,
        [make_purchase(customer_id=customer_id) for customer_id in ("a", "m", "")],
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(warehouse, "write_load", None)
        warehouse.load_sales(second_batch_df, schema, 2)
    for _ in range(2):
        warehouse.load_sales(second_batch_df, schema, 2)
    sales_df = warehouse.read_sales(spark, schema).select(
        "load_no", "customer_key", "customer_id"
    )
    assert_same_rows(
        sales_df, [(1, 1, "m"), (1, 0, None), (2, 2, "a"), (2, 1, "m"), (2, 0, None)]
    )

    catalog.append_rows(
        create_df(spark, "customer_key bigint, customer_id string", [(1, "x")]),
        f"{schema}.dim_customer",
    )
    with pytest.raises(warehouse.IntegrityError, match="'dim_customer': 1"):
        warehouse.load_sales(second_batch_df, schema, 2)

"""Test that the parallelism of the pair and vote aggregations scales with purchase volume."""

from datetime import datetime

from loadbay.definitions import PURCHASES_SCHEMA
from loadbay.models import offers
from tests.building import create_df, make_purchase
from tests.comparing import assert_same_rows
from tests.measuring import stages_run

LINES = ", ".join(f"{field.name} {field.type}" for field in PURCHASES_SCHEMA.fields)


def test_task_count_scales_with_purchase_rows(spark, monkeypatch):
    monkeypatch.setattr(offers, "_LINES_PER_TASK", 1, raising=False)
    basket_items = [*((str(i), code) for i in range(11) for code in "AB"), ("new", "A")]
    rows = [
        make_purchase(invoice_number=customer, customer_id=customer, stock_code=code)
        for customer, code in basket_items
    ]
    purchases_df = create_df(
        spark, LINES, [*rows, make_purchase(invoice_date=datetime(2024, 1, 1))]
    )
    with stages_run(spark) as stages:
        assert_same_rows(
            offers.recommend_products(purchases_df).rows, [("new", 1, "B")]
        )
    assert 24 in {stage.numTasks() for stage in stages}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"

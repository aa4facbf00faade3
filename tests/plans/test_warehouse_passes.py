"""Tests that a warehouse load validates its records in a single pass."""

from pyspark.sql.functions import lit

from loadbay.definitions import PURCHASES_SCHEMA
from loadbay.plans import warehouse
from loadbay.plans.loading import RowLoad
from tests.building import create_df, record
from tests.comparing import assert_same_rows


def test_source_records_are_read_once(spark, table):
    schema = table.partition(".")[0]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = create_df(
        spark,
        ", ".join(f"{name} string" for name in PURCHASES_SCHEMA.names),
        [record(), record(quantity="x")],
    )
    records_df = raw_df.mapInArrow(count_rows, raw_df.schema).withColumn(
        "file_id", lit(1)
    )
    assert warehouse.load_sales_records(records_df, schema, 1) == RowLoad(1, 1)
    assert rows_read.value == 2
    assert_same_rows(
        spark.table(f"{schema}.quarantine").select(*PURCHASES_SCHEMA.names),
        [record(quantity="x")],
    )

"""Tests that sampling stored records first reduces scanning without changing the inferred types."""

from loadbay.functions.values import ALL_TYPES
from loadbay.sources.csv_files import infer_types
from tests.measuring import stages_run

LAST_ROW_INDEX = 29_999


def test_values_outside_sample_affect_inferred_type(spark):
    df = spark.range(0, LAST_ROW_INDEX + 1, numPartitions=1).selectExpr(
        f"if(id < {LAST_ROW_INDEX}, '1', 'x') AS text",
        f"if(id < {LAST_ROW_INDEX}, '1', '1.5') AS number",
        f"if(id < {LAST_ROW_INDEX}, NULL, 'true') AS late",
        "string(NULL) AS empty",
    )
    inferred_df = infer_types(df, df.columns, ALL_TYPES, look_first=True)
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "string",
        "double",
        "boolean",
        "string",
    ]


def test_column_sampled_as_string_skips_full_scan(spark, tmp_path):
    spark.range(0, LAST_ROW_INDEX + 1, numPartitions=1).selectExpr(
        "'x' || id AS text"
    ).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    with stages_run(spark) as stages:
        assert infer_types(df, ["text"], look_first=True).dtypes == [("text", "string")]
    assert sum(stage.inputRecords() for stage in stages) < LAST_ROW_INDEX

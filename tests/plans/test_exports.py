"""Test schema inference and loading files that have no declared schema."""

import itertools
from datetime import date, datetime

import pytest

from loadbay.functions.values import ALL_TYPES
from loadbay.plans.loading import load_inferred_table
from loadbay.quality.profiles import typed_profile
from loadbay.sources import catalog
from loadbay.sources.csv_files import infer_types, read_csv
from tests.building import write_files
from tests.comparing import assert_same_rows, collect_rows


def test_type_inference_matches_spark_infer_schema(spark, tmp_path):
    lines = [
        "small,large,number,day,time,mixed,truth,no_day,nothing,text",
        "1,3000000000,1,2023-02-28,2023-03-09 08:05:00,2023-03-09,true,2023-02-30,,1",
        "-7,2,2.5e-3,2024-02-29,2023-12-31 23:59:59,2023-03-09 08:05:00,FALSE,2023-02-01,,true",
    ]
    write_files(tmp_path, {"a.csv": "\n".join(lines)})
    raw_df = read_csv(spark, tmp_path)
    actual_df = infer_types(raw_df, raw_df.columns, ALL_TYPES)
    expected_df = spark.read.csv(str(tmp_path), header=True, inferSchema=True)
    assert [dtype.removesuffix("_ntz") for _, dtype in actual_df.dtypes] == [
        dtype for _, dtype in expected_df.dtypes
    ]
    string_casts = [f"string({name})" for name in raw_df.columns]
    assert_same_rows(
        actual_df.selectExpr(*string_casts),
        collect_rows(expected_df.selectExpr(*string_casts)),
    )
    assert {dtype for _, dtype in infer_types(raw_df, raw_df.columns).dtypes[3:]} == {
        "string"
    }


def test_load_infers_schema_from_all_files_and_rerun_overwrites_table(
    spark, tmp_path, table
):
    files = {
        "a.csv": "unit price,a.b,c\n 007 ,2023-03-12,0000-01-01\n",
        "b.csv": 'c,a.b,unit price\n"",,7\n',
    }
    for _ in range(2):
        assert load_inferred_table(spark, write_files(tmp_path, files), table) == 2
    assert_same_rows(
        spark.table(table), [(7, date(2023, 3, 12), "0000-01-01"), (7, None, None)]
    )
    expected = [
        ("unit price", "int", 2, 2, 1),
        ("a.b", "date", 2, 1, 1),
        ("c", "string", 2, 1, 1),
    ]
    assert_same_rows(typed_profile(spark.table(table)), expected)

    load_inferred_table(
        spark,
        write_files(
            tmp_path, {"b.csv": "c,a.b,unit price\nx,2023-03-12 02:30:00,.5\n"}
        ),
        table,
    )
    widened_rows = [
        (7.0, datetime(2023, 3, 12), "0000-01-01"),
        (0.5, datetime(2023, 3, 12, 2, 30), "x"),
    ]
    error_cases = {
        "c,a.b\n": "differ in their columns",
        'c,a.b,unit price\n"x': "broken record",
    }
    for text, error in error_cases.items():
        with pytest.raises(Exception, match=error):
            load_inferred_table(spark, write_files(tmp_path, {"b.csv": text}), table)
    assert_same_rows(spark.table(table), widened_rows)

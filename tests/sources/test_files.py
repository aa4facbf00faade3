"""Tests for CSV and TSV round trips and how each reader handles edge cases."""

import csv
import itertools

import pytest
from loadbay.operators.rows import markers_to_nulls
from loadbay.sources import csv_files
from tests.building import create_df, write_files
from tests.comparing import assert_same_rows
from tests.odd_rows import TEXTS

TEXT_PAIRS = list(itertools.product(TEXTS, repeat=2))


@pytest.mark.parametrize("sep", [",", "|"])
def test_csv_round_trip_distinguishes_null_from_empty_string(spark, tmp_path, sep):
    csv_files.write_csv(
        create_df(spark, "a string, b string", TEXT_PAIRS), tmp_path, sep
    )
    df = csv_files.read_csv_by_position(spark, tmp_path, ["a", "b"], sep=sep)
    assert_same_rows(
        df.select("a", "b", "fault"), [(*pair, None) for pair in TEXT_PAIRS]
    )


def test_single_file_output_is_readable_by_stdlib_csv(spark, tmp_path):
    csv_files.write_csv(
        create_df(spark, "a string, b string", TEXT_PAIRS),
        tmp_path,
        single_file=True,
        part_rows=9,
    )
    (path,) = tmp_path.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    assert header == ["a", "b"]
    assert_same_rows(records, [(a or "", b or "") for a, b in TEXT_PAIRS])


def test_part_rows_limits_rows_per_file(spark, tmp_path):
    csv_files.write_csv(spark.range(0, 25, numPartitions=1), tmp_path, part_rows=10)
    assert len(list(tmp_path.glob("*.csv"))) == 3


def test_permissive_read_pads_missing_fields_and_drops_extra_fields(spark, tmp_path):
    write_files(tmp_path, {"a.csv": 'a,b\n007\n"",NA,surplus\n'})
    assert_same_rows(csv_files.read_csv(spark, tmp_path), [("007", None), (None, "NA")])
    normalized_df = markers_to_nulls(csv_files.read_csv(spark, tmp_path), ["a", "b"])
    assert_same_rows(normalized_df, [("007", None), (None, None)])


def test_read_aligns_columns_by_name_and_rejects_missing_columns(spark, tmp_path):
    write_files(tmp_path, {"a.csv": "a,b\n1,2\n", "b.csv": "b,a\n2,1\n"})
    assert_same_rows(csv_files.read_csv(spark, tmp_path), [("1", "2")] * 2)
    write_files(tmp_path, {"c.csv": "a,c\n1,2\n"})
    with pytest.raises(Exception, match="c.csv has no column b"):
        csv_files.read_csv(spark, tmp_path).collect()


def test_types_are_inferred_from_all_values(spark, tmp_path):
    write_files(
        tmp_path, {"a.csv": "i,l,d,s,e\n 007 ,1,1,1,\n,3000000000,.5e-3,NaN,\n"}
    )
    inferred_df = csv_files.infer_types(csv_files.read_csv(spark, tmp_path), "ildse")
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert_same_rows(
        inferred_df,
        [(7, 1, 1.0, "1", None), (None, 3_000_000_000, 0.0005, "NaN", None)],
    )


def test_field_count_mismatch_is_detected_despite_column_pruning(spark, tmp_path):
    write_files(tmp_path, {1: "x,y\n1,2\n", 2: "x,y\n1\n1,2\n", 3: "x,y\n1,2,3\n"})
    df = csv_files.read_csv_by_position(spark, tmp_path, ["a", "b"])
    expected = [(1, None), (2, "field_count"), (2, None), (3, "field_count")]
    assert_same_rows(df.select("file_id", "fault.reason"), expected)


def test_unpartitioned_files_get_distinct_file_ids(spark, tmp_path):
    write_files(tmp_path, {"a.csv": "x\n1\n2\n", "b.csv": "x\n1\n"})
    df = csv_files.read_csv_by_position(spark, tmp_path, ["a"])
    assert_same_rows(df.groupBy("file_id").count().select("count"), [(2,), (1,)])

"""Tests for parsing CSV stored in a column, checked exhaustively on short inputs against a reference parser."""

import itertools

from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from loadbay.functions import csv_text
from loadbay.sources.csv_documents import explode_records, read_documents, with_headers
from tests.building import create_df, write_files
from tests.comparing import assert_same_rows, collect_rows


def reference_records(text):
    """Parse CSV text into records, or return None if it is malformed. Unquoted empty fields become None."""
    records, fields, pos = [], [], 0
    text += "" if text.endswith("\r") else "\n"
    while pos < len(text):
        if text[pos] == '"':
            value = ""
            while text[pos : pos + 1] == '"':
                end = text.find('"', pos + 1)
                if end < 0:
                    return None
                value, pos = value + text[pos:end], end + 1
            fields.append(value[1:])
        else:
            start = pos
            while text[pos] not in '",\r\n':
                pos += 1
            fields.append(text[start:pos] or None)
        separator = next(
            (
                candidate
                for candidate in (",", "\n", "\r\n")
                if text.startswith(candidate, pos)
            ),
            None,
        )
        if separator is None:
            return None
        pos += len(separator)
        if separator != ",":
            records = records + [fields] * (fields != [None])
            fields = []
    return records


def test_parser_matches_reference_on_all_short_inputs(spark):
    texts = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product('a",\r\n', repeat=n)
    ]
    values_expr = f"transform({csv_text.split_fields('record')}, field -> {csv_text.parse_field_value('field')})"
    records_expr = (
        f"transform({csv_text.split_records('text')}, record -> {values_expr})"
    )
    records_or_null_expr = (
        f"if({csv_text.is_well_formed('text')}, {records_expr}, NULL)"
    )
    parsed_df = create_df(spark, "text string", zip(texts)).selectExpr(
        "text", records_or_null_expr
    )
    assert dict(collect_rows(parsed_df)) == {
        text: reference_records(text) for text in texts
    }


def test_large_file_is_spread_across_partitions_without_stack_overflow(spark):
    text = "a,b\n" + '1,"x""y"\r\n' * 100_000 + '2,"' + 'z""' * 50_000 + '"'
    files_df = create_df(
        spark, "file_id bigint, file_text string", [(1, text), (2, "a\n1\n")]
    )
    records_df = explode_records(with_headers(files_df)).withColumn(
        "task", spark_partition_id()
    )
    counts_df = records_df.groupBy("file_id").agg(
        count_distinct("record_no"), F.max("record_no"), count("*")
    )
    assert_same_rows(counts_df, [(1, 100_001, 100_001, 100_001), (2, 1, 1, 1)])
    assert max(n for _, n in collect_rows(records_df.groupBy("task").count())) < 50_000


def test_read_documents_returns_one_row_per_file(spark, tmp_path):
    write_files(
        tmp_path, {"one.csv": '\ufeffa,"b"\r\n1,2', "deeper/two.csv": 'a\n"open'}
    )
    documents_df = with_headers(read_documents(spark, tmp_path, "loans"))
    expected = [("loans", False, ["a", "b"]), ("loans", True, None)]
    assert_same_rows(documents_df.select("dataset", "broken", "header"), expected)

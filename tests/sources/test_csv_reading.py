"""Tests for the CSV reader on hand-written valid and malformed input, read as whole files and in blocks."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id, udf

from loadbay.definitions import LOAN_EXTRACT_SCHEMA, PURCHASES_SCHEMA
from loadbay.plans import loading, loans, purchases, reviews
from loadbay.runtime import session_settings
from loadbay.sources import catalog, csv_parts
from loadbay.sources.csv_files import read_csv, read_csv_by_position
from tests.building import (
    PURCHASE_HEADER,
    create_df,
    make_purchase,
    make_purchase_csv,
    record,
    write_files,
)
from tests.comparing import assert_same_rows, collect_rows

CSV_LINE = ",".join(record())


@pytest.fixture(params=["whole", "in blocks"])
def any_size(request, spark, monkeypatch):
    monkeypatch.setattr(csv_parts, "_SMALLEST_BLOCK_BYTES", 1)
    with session_settings(
        spark, {csv_parts.WHOLE_FILE_SETTING: 0} if request.param == "in blocks" else {}
    ):
        yield


def test_preserves_quoted_newlines_and_accepts_mixed_line_endings(
    spark, tmp_path, table, any_size
):
    multiline_record = CSV_LINE.replace("mug", '"two\r\nlines"')
    files = {
        1: f"{PURCHASE_HEADER}\r\n{multiline_record}\r\n",
        2: f"\ufeff{PURCHASE_HEADER}\n{CSV_LINE}\r\n\r\n{CSV_LINE}\r\n",
        3: f"\n\n\n{PURCHASE_HEADER}\r\n{CSV_LINE}\n{CSV_LINE}",
        4: "",
        5: PURCHASE_HEADER,
    }
    result = purchases.import_purchases(spark, write_files(tmp_path, files), table)
    expected = [make_purchase(detail="two\r\nlines", customer_id=7)] + [
        make_purchase(customer_id=7)
    ] * 4
    assert_same_rows(catalog.read_table(spark, table), expected)
    assert result.verdicts.n_refused == 0


def test_malformed_files_are_rejected(spark, tmp_path, any_size):
    malformed_fields = ['6" plate', '"x"y', "lone\rreturn", '"never closed']
    files = {
        file_id: "\n".join(
            [PURCHASE_HEADER, CSV_LINE, CSV_LINE.replace("UK", field), *[CSV_LINE] * 98]
        )
        for file_id, field in enumerate(malformed_fields, start=1)
    }
    files |= {5: f'"{PURCHASE_HEADER}\n{CSV_LINE}\n', 6: make_purchase_csv(record())}
    result = purchases.clean_purchases(
        spark, write_files(tmp_path / "in", files), tmp_path / "out"
    )
    expected = [(file_id, 100, "broken") for file_id in range(1, 5)] + [
        (5, 2, "broken"),
        (6, 1, None),
    ]
    assert_same_rows(
        result.verdicts.files.select("file_id", "n_records", "reason"), expected
    )


def test_lenient_jobs_keep_all_records_and_report_malformed_ones(
    spark, tmp_path, caplog, any_size
):
    lines_by_job = {
        reviews.classify_reviews: ("cid,review_str,id_review", '7,"good,1', "7,good,1"),
        loans.extract_loans: (
            ",".join(LOAN_EXTRACT_SCHEMA.names),
            '"a,b,c,d,e,f',
            "a,b,c,d,e,f",
        ),
    }
    for job, (header, malformed_line, valid_line) in lines_by_job.items():
        source = write_files(
            tmp_path / job.__name__,
            {"a.csv": "\n".join([header, malformed_line, *[valid_line] * 99])},
        )
        assert (
            job(spark, source, tmp_path / "out", report_dir=tmp_path / "reports") == 100
        )
        (report,) = (tmp_path / "reports").glob(f"{job.__name__}_broken_records*")
        assert collect_rows(
            spark.read.parquet(str(report)).select("reason", "value")
        ) == [("broken", malformed_line)]
        with pytest.raises(Exception, match="has a broken record"):
            read_csv(spark, source).collect()
    assert caplog.text.count("1 broken records") == 2


def test_review_columns_are_resolved_from_each_file_header(spark, tmp_path, any_size):
    files = {
        "a.csv": "cid,review_str,id_review\n7,good,01\n",
        "b.csv": "review_id,cid,review_str\n2,8,bad\n",
    }
    reviews.classify_reviews_typed(
        spark, write_files(tmp_path / "in", files), tmp_path / "out"
    )
    assert_same_rows(
        read_csv(spark, tmp_path / "out"), [("7", "1", "1"), ("8", "0", "2")]
    )


@pytest.mark.parametrize("sep, batch_lines", [(",", 50), ("|", 700), ("\t", 10_000)])
def test_large_file_is_read_by_multiple_tasks(spark, tmp_path, sep, batch_lines):
    rng = random.Random(1)
    fragments = ["x", "é", '"', "\n", "\r\n", "\r", sep, "\n\n", " "]
    records = [
        ["".join(rng.choices(fragments, k=rng.randrange(1, 9))) for _ in "abc"]
        for _ in range(1500)
    ]
    records[700][1] = "a record over many blocks\n" * 2000
    with io.StringIO(newline="") as buffer:
        csv.writer(buffer, delimiter=sep).writerows(
            [["a", "line\nbreak", "c"], *records]
        )
        write_files(tmp_path, {"one.csv": buffer.getvalue()})
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines}
    ):
        with session_settings(
            spark,
            {
                "spark.sql.files.maxPartitionBytes": 8000,
                csv_parts.WHOLE_FILE_SETTING: 1000,
            },
        ):
            actual_df = read_csv_by_position(spark, tmp_path, ["a", "b", "c"], sep)
        assert_same_rows(
            actual_df.select("a", "b", "c", "fault"),
            [(*fields, None) for fields in records],
        )
    assert actual_df.select(spark_partition_id()).distinct().count() >= 4


@pytest.mark.parametrize(
    "job",
    [
        purchases.import_purchases,
        purchases.load_known_customers,
        purchases.refresh_purchases,
    ],
)
def test_load_accepts_custom_separator_and_parses_source_once(
    spark, tmp_path, monkeypatch, table, job
):
    source = write_files(
        tmp_path,
        {1: f"{PURCHASE_HEADER}\n{CSV_LINE}\n".replace(",", ";").replace("mug", "a,b")},
    )
    scan_count = spark.sparkContext.accumulator(0)

    class CountingCsvScan(csv_parts.CsvScan):
        def parts(self, *args):
            count_udf = udf(
                lambda path: scan_count.add(1) or True, "boolean"
            ).asNondeterministic()
            return (
                super()
                .parts(*args)
                .where(count_udf("file_path") if self.sep == ";" else "true")
            )

    monkeypatch.setattr("loadbay.sources.csv_files.CsvScan", CountingCsvScan)
    job(spark, source, table, sep=";")
    assert collect_rows(catalog.read_table(spark, table).select("detail")) == [("a,b",)]
    assert scan_count.value == 1


def test_restore_from_export_is_atomic(spark, tmp_path, table, any_size):
    rows = [
        make_purchase(detail='a;"b"\r\nc'),
        make_purchase(detail=""),
        make_purchase(detail=None),
        (None,) * 8,
    ]
    catalog.create_table(spark, table, PURCHASES_SCHEMA)
    catalog.append_rows(create_df(spark, PURCHASES_SCHEMA.schema, rows), table)
    purchases.export_purchases(spark, table, tmp_path / "export", ";", single_file=True)
    (export_path,) = (tmp_path / "export").glob("*.csv")
    text = export_path.read_bytes().decode()
    for i, malformed_text in enumerate(
        [text + '"', text + "1;2\n", text.replace("02:30:00", "02:30")]
    ):
        result = loading.restore_from_export(
            spark, write_files(tmp_path / str(i), {1: malformed_text}), table, ";"
        )
        assert (result.rows_loaded, result.verdicts.n_refused) == (0, 1)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        loading.restore_from_export(spark, tmp_path / "absent", table, ";")
    (tmp_path / "empty").mkdir()
    incomplete_export = write_files(
        tmp_path / "unfinished", {"_temporary/0/part.csv": text, "empty.csv": ""}
    )
    for source in (tmp_path / "empty", incomplete_export):
        with pytest.raises(FileNotFoundError, match="no data file"):
            loading.restore_from_export(spark, source, table, ";")
    assert_same_rows(catalog.read_table(spark, table), rows)
    header_only = write_files(tmp_path / "header", {1: text.partition("\n")[0]})
    assert loading.restore_from_export(spark, header_only, table, ";").rows_loaded == 0
    assert catalog.read_table(spark, table).isEmpty()
    assert loading.restore_from_export(
        spark, export_path, table, ";"
    ).rows_loaded == len(rows)
    assert_same_rows(catalog.read_table(spark, table), rows)

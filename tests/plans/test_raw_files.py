"""Test raw file rejection reports and malformed CSV recovery. The files are deliberately corrupted."""

from loadbay.definitions import PURCHASES_SCHEMA
from loadbay.plans import header_cleaning, raw_files
from loadbay.plans.queries import salvage_broken_csv
from loadbay.sources import catalog
from tests.building import create_df, make_purchase, make_purchase_csv, record
from tests.comparing import assert_same_rows


def create_files_df(spark, *file_contents):
    rows = [
        (file_id, "user_purchase", text)
        for file_id, text in enumerate(file_contents, start=1)
    ]
    return create_df(spark, "file_id bigint, dataset string, file_text string", rows)


def test_each_scan_mode_reports_rejected_files(spark):
    files_df = create_files_df(
        spark, "a,b\n1,2\n", 'a,b\n1,2"\n', "a,b\n1,2\n3\n", "a,b\n1,2,3\n", ""
    )
    expected_by_scan = {
        raw_files.scan_lenient: [(2, None, "broken")],
        raw_files.scan_with_markers: [(2, None, "broken"), (4, 1, "field_count")],
        raw_files.scan_strict: [
            (2, None, "broken"),
            (3, 2, "field_count"),
            (4, 1, "field_count"),
        ],
    }
    for scan, expected_rejections in expected_by_scan.items():
        validation_result = scan(files_df, ["a", "b"]).verdicts
        assert_same_rows(
            validation_result.refused.select("file_id", "record_no", "reason"),
            expected_rejections,
        )


def test_bulk_load_appends_only_accepted_files(spark, table):
    files_df = create_files_df(
        spark,
        make_purchase_csv(record()),
        make_purchase_csv(record(), record(quantity="x")),
        "",
    )
    raw_files.bulk_load_purchases(files_df, table)
    assert_same_rows(catalog.read_table(spark, table), [make_purchase()])


def test_rejects_file_with_unknown_or_duplicate_column_name(spark, table):
    files_df = create_files_df(
        spark, "quantity\n3\n", "Quantity\n3\n", "quantity,quantity\n"
    )
    result = raw_files.append_with_defaults(files_df, table, PURCHASES_SCHEMA)
    assert_same_rows(
        catalog.read_table(spark, table), [(1, "1", "", "", 3, None, 1, "1", None)]
    )
    rejected_df = result.verdicts.refused.select("file_id", "reason")
    assert_same_rows(rejected_df, [(2, "bad_header"), (3, "bad_header")])


def test_recovery_isolates_malformed_lines(spark, tmp_path):
    malformed_csv = 'a,b\n1,"two\nlines"\n2,6" plate\n3,"never closed\n4,plain\n5,"x"y\nshort\n6,""""\r7,\n'
    recovered_df = raw_files.salvage_broken_files(
        create_files_df(spark, "a,b\n0,whole\n", malformed_csv), tmp_path
    )
    expected = [
        (1, False, ["1", "two\nlines"]),
        (2, True, ["2", '6" plate']),
        (3, True, ["3", '"never closed']),
        (4, False, ["4", "plain"]),
        (5, True, ["5", '"x"y']),
        (7, False, ["6", '"']),
        (8, False, ["7", ""]),
    ]
    assert_same_rows(recovered_df.select("record_no", "repaired", "fields"), expected)
    (report_path,) = tmp_path.glob("unsalvageable_records_*")
    assert_same_rows(
        spark.read.parquet(str(report_path)).select("record_no", "text"), [(6, "short")]
    )


def test_recovers_intact_records_from_malformed_files(spark, odd_dir):
    intact_df = (
        salvage_broken_csv(spark, odd_dir)
        .where("NOT repaired")
        .select("dataset", "fields")
    )
    record_after_unclosed_quote = ["503", "B", "cup", "1", "", "1", "7", "UK"]
    expected = [record(), record(), record(), record_after_unclosed_quote]
    assert_same_rows(intact_df, [("user_purchase", fields) for fields in expected])


def test_clean_by_header_preserves_columns_and_reports_rejection_reasons(
    spark, tmp_path
):
    file_contents = [
        'a,"",InvoiceDate,a,invoice_date\n" x ","q""",3/9/2023 8:05,"1,2",kept\nNA,b,soon,c,d\nshort\n',
        "invoice_date\n",
        "",
        'invoice_date\n"broken',
        "date\n3/9/2023 8:05\n",
        "invoice_date\n3/9/2023 8:05,surplus\n",
        "invoice_date\nsoon\n",
    ]
    files_df = create_df(
        spark, "file_id bigint, file_text string", enumerate(file_contents)
    )
    for _ in range(2):
        result = header_cleaning.clean_by_header(files_df, tmp_path / "out")
    output_by_partition = {
        path.parent.name: path.read_text()
        for path in (tmp_path / "out").glob("*/part-*")
    }
    assert output_by_partition == {
        "file_id=0": 'a,"",InvoiceDate,a,invoice_date\n x ,"q""",2023-03-09 08:05,"1,2",kept\n',
        "file_id=1": "invoice_date\n",
    }
    expected_reasons = ["empty", "broken", "no_date_column", "field_count", "bad_value"]
    assert_same_rows(
        result.verdicts.refused.select("file_id", "reason"),
        enumerate(expected_reasons, start=2),
    )
    profile_df = result.profile.where("column_name = 'InvoiceDate'").drop("column_name")
    assert_same_rows(profile_df, [(0, "raw", 3, 5, 3, 1), (0, "cleaned", 3, 5, 1, 0)])

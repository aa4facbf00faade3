"""Tests for distributed reads and writes of many small files."""

from loadbay.plans.header_cleaning import clean_by_header, read_cleaned
from loadbay.sources.csv_documents import read_documents
from loadbay.sources.small_files import read_small_files
from tests.building import create_df, write_files
from tests.comparing import assert_same_rows, collect_rows
from tests.measuring import stages_run

FILES_SCHEMA = "file_id bigint, file_text string"


def test_task_count_does_not_grow_with_file_count(spark, tmp_path):
    files = [
        (file_id, f'InvoiceDate,n\n3/9/2023 8:05,"{file_id}\r\n"\n,1\n')
        for file_id in range(600)
    ]
    with stages_run(spark) as stages:
        profile_df = clean_by_header(
            create_df(spark, FILES_SCHEMA, files), tmp_path / "clean out"
        ).profile
    assert max(stage.numTasks() for stage in stages) <= 8
    assert len(list((tmp_path / "clean out").glob("*/*"))) == 600
    stats_df = (
        profile_df.where("column_no = 1")
        .groupBy("stage", "n_rows", "missing_count")
        .count()
    )
    assert_same_rows(stats_df, [("raw", 2, 1, 600), ("cleaned", 1, 0, 600)])
    cleaned_rows = sorted(collect_rows(read_cleaned(spark, tmp_path / "clean out")))
    assert [(file_id, list(fields)) for file_id, _, fields in cleaned_rows] == [
        (file_id, ["2023-03-09 08:05", f"{file_id}\r\n"]) for file_id in range(600)
    ]


def test_files_with_same_id_keep_their_headers(spark, tmp_path):
    clean_by_header(
        create_df(
            spark, FILES_SCHEMA, [(1, "InvoiceDate,a\n"), (1, "InvoiceDate,b\n")]
        ),
        tmp_path / "out",
    )
    output_df = read_documents(spark, tmp_path / "out", "user_purchase").select(
        "file_id", "file_text"
    )
    assert_same_rows(output_df, [(1, "InvoiceDate,a\n"), (1, "InvoiceDate,b\n")])


def test_hidden_files_are_not_read(spark, tmp_path):
    write_files(
        tmp_path, {"a.csv": "1", "b/c/d.csv": "2", "b/.e.csv": "3", "_f/g.csv": "4"}
    )
    assert_same_rows(
        read_small_files(spark, tmp_path).selectExpr("string(body)"), [("1",), ("2",)]
    )

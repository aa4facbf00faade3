"""End-to-end tests for the review, chart and loan jobs. The review data is synthetic."""

from datetime import datetime

import pytest

from loadbay.definitions import CHARTS_SCHEMA, LOAN_EXTRACT_SCHEMA, Field
from loadbay.plans import charts, loans, reviews
from loadbay.sources import catalog
from loadbay.sources.csv_files import read_csv, write_csv
from loadbay.sources.datasets import DATASETS, read_dataset
from tests.building import create_df, write_files
from tests.comparing import assert_same_rows, collect_rows

REVIEWS_CSV = 'cid,review_str,id_review\n007,"not ""good"",\nreally",01\n"",Good,9999999999\n8,,\n'


def chart_line(month="2023-01", artist="Ann", position="1"):
    return "\t".join([month, position, artist, "One", "0.5", *[r"\N"] * 6])


def test_classify_reviews_is_idempotent(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": REVIEWS_CSV})
    run_time = datetime(2024, 1, 8, 6)
    for _ in range(2):
        assert reviews.classify_reviews(spark, source, tmp_path / "out", run_time) == 3
    expected = [
        ("007", 1, "01", run_time),
        (None, 0, "9999999999", run_time),
        ("8", 0, None, run_time),
    ]
    assert_same_rows(read_csv(spark, tmp_path / "out", reviews.STAGED_FLAGS), expected)


@pytest.mark.parametrize("destination", [".", "in", "in/out"])
def test_rejects_overlapping_input_and_output_paths(spark, tmp_path, destination):
    source = write_files(tmp_path / "in", {"a.csv": REVIEWS_CSV})
    with pytest.raises(ValueError, match="apart"):
        reviews.classify_reviews(spark, source, tmp_path / destination)
    assert (source / "a.csv").exists()


@pytest.mark.parametrize("id_name", ["id_review", "review_id"])
def test_column_with_non_numeric_value_stays_string(spark, tmp_path, id_name):
    source = write_files(
        tmp_path / "in",
        {"a.csv": REVIEWS_CSV.replace("id_review", id_name) + "guest,x,+2\n"},
    )
    reviews.classify_reviews_typed(spark, source, tmp_path / "in typed")
    expected = [
        ("007", "1", "1"),
        (None, "0", "9999999999"),
        ("8", "0", None),
        ("guest", "0", "2"),
    ]
    assert_same_rows(read_csv(spark, tmp_path / "in typed"), expected)


def test_upsert_keeps_latest_review_version(spark, table):
    old = ("7", "good", "1", datetime(2021, 1, 1))
    new = ("7", "bad", "1", datetime(2022, 1, 1))
    for load_id, rows in [
        ("new", [new, ("7", "good", "", new[3])]),
        ("old", [old]),
        ("old", [old]),
    ]:
        batch_df = create_df(spark, DATASETS["movie_review"].schema, rows)
        reviews.upsert_review_flags(batch_df, table, f"{table}_bad", load_id)
    assert_same_rows(
        catalog.read_table(spark, table).select("review_id", "is_positive"), [("1", 0)]
    )
    assert catalog.read_table(spark, f"{table}_bad").count() == 1


def test_charts_are_validated_against_existing_table_schema(spark, tmp_path, table):
    narrow_schema = CHARTS_SCHEMA.with_fields(Field("artist", length=3))
    catalog.create_table(spark, table, narrow_schema)
    files = {
        1: chart_line(artist=r"a\tb") + "\r\n",
        2: chart_line(artist="Anna"),
        3: chart_line() + "\n\n",
    }
    for _ in range(2):
        result = charts.refresh_charts(spark, write_files(tmp_path, files), table)
    assert_same_rows(
        catalog.read_table(spark, table).select("artist", "us"), [("a\tb", None)]
    )
    rejected_df = result.verdicts.refused.select("file_id", "reason")
    assert_same_rows(rejected_df, [(2, "bad_value"), (3, "field_count")])
    assert catalog.get_table_definition(spark, table) == narrow_schema


def test_refresh_charts_accepts_csv(spark, tmp_path, table):
    source = write_files(
        tmp_path,
        {1: ",".join(CHARTS_SCHEMA.names) + '\n2023-01,1,"A, B",One,0.5,,,,,,\n'},
    )
    charts.refresh_charts(spark, source, table, file_format="csv")
    assert_same_rows(catalog.read_table(spark, table).select("artist"), [("A, B",)])


def test_chart_csv_export_round_trips(spark, odd_dir, tmp_path, table):
    chart_df = read_dataset(spark, odd_dir, "chart")
    write_csv(chart_df, tmp_path)
    charts.refresh_charts(spark, tmp_path, table, file_format="csv")
    assert_same_rows(catalog.read_table(spark, table), collect_rows(chart_df))


def test_missing_chart_input_creates_no_table(spark, tmp_path, table):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        charts.refresh_charts(spark, tmp_path / "absent", table)
    assert not catalog.table_exists(spark, table)


def test_only_months_with_valid_lines_are_replaced(spark, table):
    old_lines = [chart_line(month, "old") for month in ("2023-01", "2023-02", r"\N")]
    new_lines = [
        chart_line("2023-01", "new"),
        chart_line("2023-02", "new", "first"),
        chart_line(r"\N", "new"),
    ]
    for lines in (old_lines, new_lines, new_lines):
        lines_df = create_df(
            spark,
            DATASETS["chart_line"].schema,
            [(1, i, line) for i, line in enumerate(lines)],
        )
        charts.replace_chart_months(lines_df, table, f"{table}_bad", "delivery")
    actual_df = catalog.read_table(spark, table).select("chart_month", "artist")
    assert_same_rows(actual_df, [("2023-01", "new"), ("2023-02", "old"), (None, "new")])
    assert_same_rows(
        catalog.read_table(spark, f"{table}_bad").select("column_name"),
        [("chart_position",)],
    )


def test_loan_columns_are_selected_by_name(spark, tmp_path):
    header = ",".join(["note", *reversed(LOAN_EXTRACT_SCHEMA.names)])
    source = write_files(
        tmp_path / "in", {"a.csv": f'{header}\n"two\nlines", 52 ,NA,"",007,,Home\n'}
    )
    for _ in range(2):
        assert loans.extract_loans(spark, source, tmp_path / "out") == 1
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        [("Home", None, "007", None, "NA", " 52 ")],
    )

"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from loadbay import cli
from loadbay.plans.reviews import STAGED_FLAGS
from loadbay.sources.catalog import create_table, read_table
from loadbay.sources.csv_files import read_csv
from loadbay.sources.datasets import get_dataset_path
from tests.building import make_purchase, make_purchase_csv, record, write_files
from tests.comparing import assert_same_rows


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command on the test SparkSession and returns its stdout."""
    monkeypatch.setattr(cli, "start_session", lambda name: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("job", cli.JOBS)
def test_help_includes_job_description(capsys, job):
    with pytest.raises(SystemExit):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.split()[0] in capsys.readouterr().out


def test_classify_reviews(spark, run, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": "cid,review_str,id_review\n7,fine,1\n"}
    )
    options = ["--keyword=fine", "--run-time=2024-01-08T06:00"]
    assert run("classify-reviews", input_dir, tmp_path / "out", *options) == "rows: 1\n"
    staged_df = read_csv(spark, tmp_path / "out", STAGED_FLAGS)
    assert_same_rows(staged_df, [("7", 1, "1", datetime(2024, 1, 8, 6))])


def test_import_and_export_purchases(run, tmp_path, table):
    input_dir = write_files(
        tmp_path / "in",
        {1: make_purchase_csv(record()), 2: make_purchase_csv(record(quantity="x"))},
    )
    stdout = run("import-purchases", input_dir, table)
    assert "rows_loaded: 1" in stdout and "verdicts.n_refused: 1" in stdout
    assert (
        run("export-purchases", table, tmp_path / "out", "--single-file") == "rows: 1\n"
    )


def test_refresh_restore_and_table_maintenance(spark, run, tmp_path, table):
    run(
        "refresh-purchases",
        write_files(tmp_path / "monday", {1: make_purchase_csv(record())}),
        table,
    )
    tuesday_dir = write_files(
        tmp_path / "tuesday",
        {2: make_purchase_csv(record(quantity="5"), record(quantity="x"))},
    )
    assert "rows_quarantined: 1" in run(
        "refresh-or-quarantine", tuesday_dir, table, f"{table}_unfit", "tuesday"
    )
    assert_same_rows(read_table(spark, table), [make_purchase(quantity=5)])
    assert "number: 2" in run("restore-version", table)
    assert run("list-versions", table).count("__version_") == 3
    assert run("remove-old-versions", table).count("__version_") == 1

    run("copy-to-keyed-table", table, f"{table}_keyed", "invoice_number")
    run("compact-table", f"{table}_keyed")
    run(
        "export-query",
        f"SELECT quantity, invoice_date FROM {table}_keyed",
        tmp_path / "out",
        "--sep=|",
    )
    assert (
        run("load-inferred-table", tmp_path / "out", f"{table}_inferred", "--sep=|")
        == "rows: 1\n"
    )
    assert_same_rows(read_table(spark, f"{table}_inferred"), [make_purchase()[3:5]])


@pytest.mark.parametrize(
    ("command", "dataset", "last_arguments"),
    [
        ("merge-invoice-corrections", "user_purchase_raw", ["first"]),
        ("backfill-imports", "user_purchase_raw", ["2023-01-01", "2023-01-31"]),
        ("upsert-review-flags", "movie_review", ["first"]),
        ("replace-chart-months", "chart_line", ["first"]),
    ],
)
def test_load_from_parquet(
    spark, run, odd_dir, table, command, dataset, last_arguments
):
    run(
        command,
        get_dataset_path(odd_dir, dataset),
        table,
        f"{table}_bad",
        *last_arguments,
    )
    assert (
        not read_table(spark, table).isEmpty()
        and not read_table(spark, f"{table}_bad").isEmpty()
    )


def test_quarantine_and_reload(run, tmp_path, table):
    input_dir = write_files(
        tmp_path, {1: make_purchase_csv(record(), record(quantity="2.0"))}
    )
    stdout = run("load-or-quarantine", input_dir, table, f"{table}_bad", "first")
    assert stdout == "rows_loaded: 1\nrows_quarantined: 1\n"
    assert run("reload-quarantine", f"{table}_bad", table) == "rows: 1\n"


def test_report_is_saved_as_parquet(spark, run, odd_dir, tmp_path):
    run("report", "shape_report", odd_dir, tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 6

"""Test that the daily run resumes after an interruption at any point without duplicating imports."""

from functools import partial

import pytest

from loadbay.plans import daily
from loadbay.sources import catalog
from tests.building import make_purchase_csv, record, write_files
from tests.comparing import assert_same_rows

EXPECTED_COUNTS = [
    ("import_purchases", 3, 2),
    ("export_purchases", 2, 2),
    ("classify_reviews", 1, 1),
]


@pytest.fixture
def run(spark, tmp_path, table):
    purchase_files = {
        1: make_purchase_csv(record(), record()),
        2: make_purchase_csv(record(quantity="x")),
    }
    return partial(
        daily.run_daily_staging,
        spark,
        purchase_source=write_files(tmp_path / "purchases", purchase_files),
        review_source=write_files(
            tmp_path / "reviews", {"a.csv": "cid,review_str,id_review\n7,good,1\n"}
        ),
        table=table,
        staging_area=tmp_path / "staging",
    )


def inject_append_failures(
    monkeypatch, num_failures, after_commit=False, error=OSError
):
    original_append = catalog.append_once
    remaining_failures = iter(range(num_failures))

    def append_or_fail(*args):
        if next(remaining_failures, None) is None:
            return original_append(*args)
        if after_commit:
            original_append(*args)
        raise error("lost the storage")

    monkeypatch.setattr(catalog, "append_once", append_or_fail)


def test_completed_steps_are_skipped_on_restart_but_not_on_new_run(spark, run, table):
    assert_same_rows(run("monday", last_step="import_purchases"), EXPECTED_COUNTS[:1])
    assert_same_rows(run("monday"), EXPECTED_COUNTS)
    assert_same_rows(run("monday"), EXPECTED_COUNTS)
    run("tuesday", last_step="import_purchases")
    assert catalog.read_table(spark, table).count() == 4


def test_resumes_after_crash_between_commit_and_checkpoint(monkeypatch, run):
    inject_append_failures(monkeypatch, 1, after_commit=True, error=SystemExit)
    with pytest.raises(SystemExit):
        run("monday")
    assert_same_rows(run("monday"), EXPECTED_COUNTS)


@pytest.mark.parametrize("after_commit", [False, True])
def test_interrupted_run_resumes_after_another_run_appends(
    spark, monkeypatch, run, table, after_commit
):
    inject_append_failures(monkeypatch, 1, after_commit, error=SystemExit)
    with pytest.raises(SystemExit):
        run("monday")
    run("tuesday", last_step="import_purchases")
    assert_same_rows(run("monday", last_step="import_purchases"), EXPECTED_COUNTS[:1])
    assert catalog.read_table(spark, table).count() == 4


def test_failed_import_is_retried_once(monkeypatch, run):
    inject_append_failures(monkeypatch, 1)
    assert_same_rows(run("monday"), EXPECTED_COUNTS)


def test_run_fails_when_retry_fails(monkeypatch, tmp_path, run):
    inject_append_failures(monkeypatch, 2)
    with pytest.raises(OSError, match="lost the storage"):
        run("monday")
    assert not (tmp_path / "staging/user_purchase").exists()

"""Tests that steps buffering a whole partition use small input splits regardless of session settings."""

import pytest

from loadbay import runtime
from loadbay.plans import purchases
from tests.building import make_purchase_csv, record, write_files

N_FILES = 6


@pytest.fixture(autouse=True)
def one_large_task(spark):
    """Configure the session to pack all files in a scan into one partition by default."""
    settings = {
        "minPartitionNum": 1,
        "openCostInBytes": 8 << 20,
        "maxPartitionBytes": 1 << 30,
    }
    with runtime.session_settings(
        spark, {f"spark.sql.files.{name}": value for name, value in settings.items()}
    ):
        yield


@pytest.mark.parametrize("job", ["clean", "refresh"])
def test_cleaning_uses_small_input_splits(spark, table, tmp_path, job):
    input_dir = write_files(
        tmp_path / "in",
        {f"file_id=1/{n}.csv": make_purchase_csv(record()) for n in range(N_FILES)},
    )
    with runtime.session_settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        if job == "clean":
            purchases.clean_purchases(spark, input_dir, tmp_path / "out")
        else:
            purchases.refresh_purchases(spark, input_dir, table, tmp_path / "out")
    # The part file name prefix identifies the task that wrote it.
    assert (
        len({path.name[:10] for path in (tmp_path / "out").rglob("*.csv")}) == N_FILES
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 30)

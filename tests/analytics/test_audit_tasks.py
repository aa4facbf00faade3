"""The audit holds each task's rows in memory, so the task count must scale with the row count."""

from loadbay.definitions import PURCHASES_SCHEMA
from loadbay.quality import purchase_files
from loadbay.runtime import session_settings
from loadbay.sources.datasets import read_parquet
from tests.building import record, write_parquet
from tests.comparing import assert_same_rows
from tests.measuring import stages_run

RECORDS_SCHEMA = ", ".join(
    [*(f"{name} string" for name in PURCHASES_SCHEMA.names), "file_id bigint"]
)
SINGLE_TASK_CONF = {
    "spark.sql.files.minPartitionNum": 1,
    "spark.sql.files.openCostInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_scan_and_shuffle_tasks_scale_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(purchase_files, "_AUDITED_ROWS_PER_TASK", 1, raising=False)
    for file_id in range(6):
        write_parquet(
            tmp_path / f"{file_id}.parquet", RECORDS_SCHEMA, [(*record(), file_id)] * 2
        )
    with stages_run(spark) as stages, session_settings(spark, SINGLE_TASK_CONF):
        audit_df = purchase_files.purchase_file_audit(
            read_parquet(spark, tmp_path, "user_purchase_raw")
        )
        assert_same_rows(
            audit_df.select("file_id", "n_rows", "n_repeats"),
            [(file_id, 2, 1) for file_id in range(6)],
        )
    shuffle_write_stages = [
        stage for stage in stages if stage.shuffleWriteRecords() > 1
    ]
    assert {
        stage.numTasks() for stage in shuffle_write_stages if stage.inputRecords()
    } == {6}
    assert {
        stage.numTasks() for stage in shuffle_write_stages if stage.shuffleReadRecords()
    } == {12}

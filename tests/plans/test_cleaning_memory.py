"""Test that tasks write cleaned purchases without buffering rows in memory."""

from loadbay.plans import purchases
from loadbay.runtime import session_settings
from tests.building import make_purchase_csv, record, write_files
from tests.measuring import stages_run


def test_refresh_write_tasks_do_not_buffer_rows(spark, table, tmp_path):
    source = write_files(
        tmp_path / "in",
        {f"file_id={n}/a.csv": make_purchase_csv(*[record()] * 50) for n in range(3)},
    )
    with stages_run(spark) as stages:
        assert purchases.refresh_purchases(spark, source, table).load.rows_loaded == 150
    assert {
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords() == 150
    } == {0}


def test_writes_correct_partitions_when_concurrent_writer_limit_is_exceeded(
    spark, tmp_path
):
    files = {
        f"file_id={n}/{part}.csv": make_purchase_csv(record(detail=str(n)))
        for n in range(40)
        for part in "ab"
    }
    with session_settings(
        spark,
        {"spark.sql.files.minPartitionNum": 1, "spark.sql.files.openCostInBytes": 1},
    ):
        purchases.clean_purchases(
            spark, write_files(tmp_path / "in", files), tmp_path / "out"
        )
    for file_id in range(40):
        part_files = (tmp_path / f"out/file_id={file_id}").glob("*.csv")
        lines = [
            line for part in part_files for line in part.read_text().splitlines()[1:]
        ]
        assert lines == [f"501,A,{file_id},2,2023-03-12 02:30,1.5,7,UK"] * 2

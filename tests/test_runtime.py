"""Tests for the location of intermediate results and for restoring session settings."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from loadbay import runtime
from loadbay.operators.snapshots import materialize


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.fresh_folder(spark, "any").startswith(checkpoint_dir)
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
        and materialized_df.count() == 3
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_session_settings_are_restored_after_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": 99,
        "spark.sql.files.maxPartitionBytes": 1,
    }
    original_settings = {key: spark.conf.get(key) for key in settings}
    with pytest.raises(ZeroDivisionError), runtime.session_settings(spark, settings):
        raise ZeroDivisionError
    assert {key: spark.conf.get(key) for key in settings} == original_settings

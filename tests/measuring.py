"""Helpers for collecting shuffle, storage and stage metrics from Spark jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the local session so far."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()


def get_folder_bytes(folder: str | Path) -> int:
    return sum(
        path.stat().st_size for path in Path(folder).rglob("*") if path.is_file()
    )


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for each Spark stage completed inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    stages = []
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    yield stages
    jvm_context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_context.dagScheduler().nextStageId()):
        # A stage may be missing: long-running sessions evict skipped stages from the status store first.
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stages.append(jvm_context.statusStore().lastStageAttempt(stage_id))
    stages[:] = [stage for stage in stages if stage.numCompleteTasks()]

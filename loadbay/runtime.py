"""Utilities for the Spark session and the shared directory where jobs store intermediate results."""

from __future__ import annotations

import pickle
import sys
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from os import PathLike

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Location = str | PathLike

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# In memory, Parquet rows take about 25 times their on-disk size, and shuffled rows about 5 times.
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Validating records costs far more than opening a file, so tasks are balanced mainly by bytes.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults. Every job also works with a caller-provided session."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        # Streaming file listing uses the session-level setting, which by default runs one task per directory.
        spark.conf.set(
            LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it up for ``DataFrame.checkpoint`` if needed.

    The path comes from ``spark.checkpoint.dir``. Only a local session may leave that unset,
    in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="loadbay-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a directory, schema or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def join_path(base_path: Location, name: str) -> str:
    """Append ``name`` to a path or URI."""
    return f"{str(base_path).rstrip('/')}/{name}"


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return join_path(
        get_shared_folder(spark), f"loadbay/{generate_unique_name(prefix)}"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting such as ``128m`` in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


def get_small_task_settings(
    spark: SparkSession, min_partitions: int = 0
) -> dict[str, int]:
    """Return settings that cap partition size for stages that sort or group all the rows of each task.

    Spark sizes partitions by compressed bytes, so by default a task's rows can take gigabytes in memory.
    With the cap, more input means more tasks. Shuffles use at least ``min_partitions`` partitions.
    """
    size_settings = {
        key: min(get_setting_bytes(spark, key), max_bytes)
        for key, max_bytes in _SMALL_TASK_BYTES.items()
    }
    return {
        **size_settings,
        "spark.sql.shuffle.partitions": max(
            get_shuffle_partitions(spark), min_partitions
        ),
    }


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class, whose module must be registered with ``register_module_by_value``."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


class _PickledPayload(bytes):
    """A wrapper for pickled bytes that unpickles directly to the original object."""

    def __reduce_ex__(self, protocol: int) -> tuple:
        return pickle.loads, (bytes(self),)


def require_disjoint_paths(
    spark: SparkSession, source: Location, destination: Location
) -> None:
    """Raise ``ValueError`` if the destination equals, contains or is nested inside the source.

    Overwriting a parent would delete the input, and a subdirectory would be read as input on the next run.
    """
    outer, inner = sorted(
        join_path(qualify_uri(spark, path), "") for path in (source, destination)
    )
    if inner.startswith(outer):
        raise ValueError(
            f"the destination {destination} must lie apart from the source {source}"
        )


def qualify_uri(spark: SparkSession, location: Location) -> str:
    """Return the fully qualified URI that Spark resolves a path to, for code that opens files without Spark."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return (
        path.getFileSystem(get_hadoop_conf(spark))
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )


def get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration used by the session's readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf()

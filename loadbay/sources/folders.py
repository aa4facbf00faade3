"""Overwrite an output directory so that a failed run leaves the previous output intact.

Spark's overwrite mode clears the directory first. This module instead writes to a hidden sibling staging directory
and swaps it in with two renames. The previous output is archived in ``.<name>.replaced`` under its replacement
timestamp, where ``restore_output`` can recover it until a retention policy deletes it. On an object store,
a rename copies the files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from loadbay.runtime import Location, get_hadoop_conf, join_path, generate_unique_name


class HadoopFiles:
    """A wrapper around the session's Hadoop ``FileSystem`` for a location."""

    def __init__(self, spark: SparkSession, location: Location):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(str(location)).getFileSystem(get_hadoop_conf(spark))

    def qualified(self, location: Location) -> str:
        return self._system.makeQualified(self._path(str(location))).toString()

    def exists(self, location: str) -> bool:
        return self._system.exists(self._path(location))

    def names(self, directory: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def sizes(self, directory: str) -> dict[str, int]:
        return {
            status.getPath().getName(): status.getLen()
            for status in self._system.listStatus(self._path(directory))
        }

    def read(self, location: str) -> bytes:
        stream = self._system.open(self._path(location))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, location: str, content: bytes) -> None:
        stream = self._system.create(self._path(location))
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Succeeds if another process has already made the same move."""
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(
            self._path(source), self._path(target)
        ) and self.exists(source):
            raise OSError(f"{source} could not be moved to {target}")

    @contextmanager
    def draft_folder(self, prefix: str) -> Iterator[str]:
        """Yield a unique staging path with the given prefix, and delete it if the ``with`` block raises."""
        staging_dir = generate_unique_name(prefix)
        try:
            yield staging_dir
        except Exception:
            self._system.delete(self._path(staging_dir), True)
            raise

    @contextmanager
    def scratch_folder(self, prefix: str) -> Iterator[str]:
        """Yield a temporary path like ``draft_folder``, but delete it on success as well."""
        with self.draft_folder(prefix) as temp_dir:
            yield temp_dir
        self._system.delete(self._path(temp_dir), True)


@contextmanager
def replacing(spark: SparkSession, destination: Location) -> Iterator[str]:
    """Yield a staging directory path that replaces the destination if the ``with`` block succeeds.

    Readers see either the previous output or the new one, except between the two renames, when the directory is
    missing. If the job is killed in that window, the next run first restores the previous output. Concurrent
    writers to the same destination are not supported.
    """
    output = _StagedOutput(spark, destination)
    output.settle()
    with output.files.draft_folder(f"{output.hidden}.draft") as staging_dir:
        yield staging_dir
        output.publish(staging_dir)


def restore_output(spark: SparkSession, destination: Location) -> None:
    """Roll back to the output that the last run replaced, or was replacing when it was killed.

    No files are rewritten, and the newer output is archived, so a second call undoes the first.
    """
    output = _StagedOutput(spark, destination)
    was_missing = not output.files.exists(output.target)
    output.settle()
    if was_missing and output.files.exists(output.target):
        return
    backups = (
        output.files.names(output.replaced)
        if output.files.exists(output.replaced)
        else []
    )
    if not backups:
        raise LookupError(f"no earlier output of {destination} is kept")
    output.publish(join_path(output.replaced, max(backups)))


class _StagedOutput:
    """A destination and its hidden sibling directories for staging and backups."""

    def __init__(self, spark: SparkSession, destination: Location):
        self._spark = spark
        self.files = HadoopFiles(spark, destination)
        self.target = self.files.qualified(destination)
        parent, _, name = self.target.rpartition("/")
        if not name:
            raise ValueError(
                f"the destination {destination} must be a folder inside its store"
            )
        self.hidden = join_path(parent, f".{name}")
        self.replaced, self._outgoing = (
            f"{self.hidden}.replaced",
            f"{self.hidden}.outgoing",
        )

    def publish(self, source_dir: str) -> None:
        try:
            if self.files.exists(self.target):
                self.files.move(self.target, self._outgoing)
            self.files.move(source_dir, self.target)
        finally:
            self.settle()
        self._spark.catalog.refreshByPath(self.target)

    def settle(self) -> None:
        """Archive the outgoing directory if the swap completed; otherwise restore it."""
        if self.files.exists(self._outgoing):
            backup_dir = join_path(
                self.replaced, f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
            )
            self.files.move(
                self._outgoing,
                backup_dir if self.files.exists(self.target) else self.target,
            )

"""Exactly-once commit protocol for appending a load's files to a table folder.

Files are first written to a hidden staging folder inside the table. A single rename then publishes a small commit
record that points to that folder. Before the rename the table is unchanged; after it, the next reader or writer
can finish moving the files into place. The record is then kept as the load's commit marker.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from loadbay.runtime import join_path, generate_unique_name
from loadbay.sources.folders import HadoopFiles

_PENDING_CHANGE_FILE = "_pending_change.json"


class TableFolder:
    """The data folder of an unpartitioned Parquet table."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._files = HadoopFiles(spark, location)

    def new_staging_folder(self) -> str:
        return join_path(self.location, f"_changes/{generate_unique_name('change')}")

    def commit(
        self, staging_dir: str, n_rows: int, marker_path: str | None = None
    ) -> None:
        """Commit the staged files and store the commit record at ``marker_path``."""
        record = {
            "staged": staging_dir,
            "n_rows": n_rows,
            "receipt": marker_path or join_path(staging_dir, "_change.json"),
        }
        temp_path = join_path(staging_dir, "_draft.json")
        self._files.write(temp_path, json.dumps(record).encode())
        self._files.move(temp_path, join_path(self.location, _PENDING_CHANGE_FILE))
        self.finish_pending()

    def finish_pending(self) -> None:
        """Move a committed load's remaining staged files into the table, resuming after any interruption."""
        pending_path = join_path(self.location, _PENDING_CHANGE_FILE)
        record = self.read_record(pending_path)
        if record is None:
            return
        for name in self._files.names(record["staged"]):
            if not name.startswith(("_", ".")):
                self._files.move(
                    join_path(record["staged"], name), join_path(self.location, name)
                )
        self._files.move(pending_path, record["receipt"])

    def read_record(self, path: str) -> dict | None:
        """Return the commit record at ``path``, or None if it does not exist."""
        return json.loads(self._files.read(path)) if self._files.exists(path) else None

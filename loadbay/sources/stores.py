"""Access files from Python tasks using the Spark session's storage configuration.

Python tasks cannot access Hadoop filesystems, so they use PyArrow's. The credentials, endpoints and mount points
in the session's Hadoop configuration are serialized with the task and passed to the matching PyArrow filesystem.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from urllib.parse import unquote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from loadbay.runtime import get_hadoop_conf, register_module_by_value

register_module_by_value(__name__)

# Maps PyArrow S3 options to their Hadoop key suffixes under ``fs.s3a.`` or ``fs.s3a.bucket.<name>.``.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "region": "endpoint.region",
    "endpoint_override": "endpoint",
}
_GCS_KEY_FILES = (
    "fs.gs.auth.service.account.json.keyfile",
    "google.cloud.auth.service.account.json.keyfile",
)
_FORWARDED_SETTINGS_PATTERN = (
    rf"^(fs\.s3a\..*({'|'.join(_S3_OPTIONS.values())})$"
    r"|fs\.gs\.|google\.cloud\.auth\.|fs\.azure\.account\.key\.|fs\.viewfs\.mounttable\.|dfs\.)"
)


def get_session_filesystems(spark: SparkSession) -> FileSystemRegistry:
    """Return a filesystem registry with the same storage settings as the session's readers and writers."""
    hadoop_settings = get_hadoop_conf(spark).getValByRegex(_FORWARDED_SETTINGS_PATTERN)
    return FileSystemRegistry(
        {
            entry.getKey(): entry.getValue()
            for entry in hadoop_settings.entrySet().toArray()
        }
    )


class FileSystemRegistry:
    """A cache of PyArrow filesystems built from Hadoop settings. Each is created lazily in the task that uses it."""

    def __init__(self, settings: Mapping[str, str]):
        self._settings, self._opened = dict(settings), {}

    def open(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a Hadoop-style URI to a filesystem and a path within it."""
        scheme, authority, path, _, _ = urlsplit(uri)
        if scheme == "viewfs":
            return self.open(self._mounted(authority or "default", path))
        if scheme not in _FILESYSTEM_FACTORIES:
            return fs.FileSystem.from_uri(uri)
        if (scheme, authority) not in self._opened:
            self._opened[scheme, authority] = _FILESYSTEM_FACTORIES[scheme](
                self._settings, authority
            )
        bucket = "" if scheme == "hdfs" else authority.partition("@")[0]
        return self._opened[scheme, authority], bucket + unquote(path)

    def _mounted(self, mount_table: str, path: str) -> str:
        prefix = f"fs.viewfs.mounttable.{mount_table}.link."
        mount_point = path
        while mount_point:
            if target := self._settings.get(prefix + unquote(mount_point)):
                return target.rstrip("/") + path[len(mount_point) :]
            mount_point = mount_point.rpartition("/")[0]
        raise ValueError(f"the mount table {mount_table} has no link for {path}")


def _create_s3_filesystem(settings: Mapping[str, str], bucket: str) -> fs.FileSystem:
    options = {
        option: settings.get(f"fs.s3a.bucket.{bucket}.{suffix}")
        or settings.get(f"fs.s3a.{suffix}")
        for option, suffix in _S3_OPTIONS.items()
    }
    if options["role_arn"]:
        # PyArrow assumes the role with the host's credentials and rejects explicit keys alongside role_arn.
        options.update(access_key=None, secret_key=None, session_token=None)
    if not (options["region"] or options["endpoint_override"]):
        options["region"] = fs.resolve_s3_region(bucket)
    return fs.S3FileSystem(**options)


def _create_gcs_filesystem(settings: Mapping[str, str], bucket: str) -> fs.FileSystem:
    if key_file := next(filter(None, map(settings.get, _GCS_KEY_FILES)), None):
        # PyArrow only accepts a service account key file through the environment.
        os.environ["GOOGLE_APPLICATION_CREDENTIALS"] = key_file
    return fs.GcsFileSystem(project_id=settings.get("fs.gs.project.id"))


def _create_azure_filesystem(
    settings: Mapping[str, str], authority: str
) -> fs.FileSystem:
    host = authority.partition("@")[2]
    return fs.AzureFileSystem(
        host.partition(".")[0], account_key=settings.get(f"fs.azure.account.key.{host}")
    )


def _create_hdfs_filesystem(
    settings: Mapping[str, str], authority: str
) -> fs.FileSystem:
    hdfs_settings = {
        key: value for key, value in settings.items() if key.startswith("dfs.")
    }
    return fs.HadoopFileSystem(
        f"hdfs://{authority}" if authority else "default",
        port=0,
        extra_conf=hdfs_settings,
    )


_FILESYSTEM_FACTORIES = {
    "s3": _create_s3_filesystem,
    "s3a": _create_s3_filesystem,
    "gs": _create_gcs_filesystem,
    "abfs": _create_azure_filesystem,
    "abfss": _create_azure_filesystem,
    "hdfs": _create_hdfs_filesystem,
}

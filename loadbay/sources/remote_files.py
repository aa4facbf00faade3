"""Read a remote file over HTTP or from any supported store, in full or by byte range."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from http import HTTPStatus
from http.client import HTTPException
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

from loadbay.runtime import register_module_by_value
from loadbay.sources.stores import FileSystemRegistry

register_module_by_value(__name__)

CHUNK_BYTES = 8 << 20


class FetchError(Exception):
    """Raised when the remote source fails. Raw area errors are not wrapped in this type, so they fail the task."""


class RemoteFile:
    """An open remote file, optionally limited to a half-open ``byte_range``.

    ``size`` is the size of the whole file, if known. ``version`` changes when the content changes, and is None
    if the file does not support ranged reads.
    """

    def __init__(
        self,
        filesystems: FileSystemRegistry,
        url: str | None,
        timeout_seconds: float,
        byte_range: tuple[int, int] | None = None,
    ):
        with _as_fetch_error():
            if urlsplit(url or "").scheme in ("http", "https"):
                self._request(url, timeout_seconds, byte_range)
            else:
                filesystem, path = filesystems.open(url or "")
                self._stream = filesystem.open_input_file(path)
                file_info = filesystem.get_file_info(path)
                self.size = file_info.size
                self.version = f"{file_info.size} {file_info.mtime_ns}"
                self._stream.seek(byte_range[0] if byte_range else 0)
        self._left = byte_range[1] - byte_range[0] if byte_range else self.size

    def __enter__(self) -> RemoteFile:
        return self

    def __exit__(self, *_: object) -> None:
        self._stream.close()

    def chunks(self) -> Iterator[bytes]:
        while self._left != 0:
            with _as_fetch_error():
                chunk = self._stream.read(min(CHUNK_BYTES, self._left or CHUNK_BYTES))
            if not chunk and self._left:
                raise FetchError("the answer ended before its declared length")
            if not chunk:
                return
            self._left = self._left and self._left - len(chunk)
            yield chunk

    def _request(
        self, url: str, timeout_seconds: float, byte_range: tuple[int, int] | None
    ) -> None:
        request_headers = (
            {"Range": f"bytes={byte_range[0]}-{byte_range[1] - 1}"}
            if byte_range
            else {}
        )
        self._stream = response = urlopen(
            Request(url, headers=request_headers), timeout=timeout_seconds
        )
        if response.status != (
            HTTPStatus.PARTIAL_CONTENT if byte_range else HTTPStatus.OK
        ):
            response.close()
            raise FetchError(f"HTTP status {response.status}")
        headers = response.headers
        self.size = (
            int(headers.get("Content-Range", "").rpartition("/")[2])
            if byte_range
            else response.length
        )
        validator = headers["ETag"] or headers["Last-Modified"]
        supports_ranges = byte_range or (
            headers["Accept-Ranges"] == "bytes" and self.size
        )
        self.version = (
            f"{self.size} {validator}" if supports_ranges and validator else None
        )


@contextmanager
def _as_fetch_error() -> Iterator[None]:
    try:
        yield
    except (OSError, HTTPException, ValueError) as error:
        raise FetchError(str(error)) from error

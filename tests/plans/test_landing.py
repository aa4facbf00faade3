"""Test raw file ingestion: byte-exact copies, safe object names, and no output on failure."""

import hashlib
import io
import itertools
import random
from datetime import datetime
from http.client import HTTPResponse
from pathlib import PurePosixPath
from types import SimpleNamespace

import pytest
from pyarrow import fs

from loadbay.plans.landing import land_responses, land_urls
from loadbay.runtime import session_settings
from loadbay.sources import remote_files
from loadbay.sources.datasets import DATASETS
from loadbay.sources.raw_area import RawArea, encode_object_path
from loadbay.sources.stores import FileSystemRegistry, get_session_filesystems
from tests.building import create_df, write_files
from tests.comparing import assert_same_rows

BODY = "\ufeffa,b\r\né,2"
MANIFEST_SCHEMA = "url string, object_name string"
WEB_FILE = {"url": "https://host.invalid/a.csv", "object_name": "a.csv"}


def make_http_response(head, body):
    """Build a fake HTTP response without opening a connection."""
    stream = io.BytesIO(f"HTTP/1.1 {head}\r\n\r\n".encode() + body)
    response = HTTPResponse(SimpleNamespace(makefile=lambda mode: stream))
    response.begin()
    return response


def read_stored_files(raw_area):
    return {
        str(p.relative_to(raw_area)): p.read_bytes()
        for p in raw_area.rglob("*")
        if p.is_file()
    }


def test_latest_successful_response_is_stored_byte_for_byte(spark, tmp_path):
    earlier = datetime(2023, 1, 1)
    later = datetime(2023, 1, 2)
    attempts = [
        (1, "u", "data/a.csv", earlier, 200, "old"),
        (2, "u", "data/a.csv", earlier, 200, BODY),
        (3, "u", "data/a.csv", later, 500, "error page"),
        (4, "u", "empty.csv.gz", later, 200, ""),
        (5, "u", "never.csv", later, None, None),
    ]
    for _ in range(2):
        land_responses(
            create_df(spark, DATASETS["download"].schema, attempts), tmp_path
        )
        assert read_stored_files(tmp_path) == {
            "data/a.csv": BODY.encode(),
            "empty.csv.gz": b"",
        }


def test_failed_download_does_not_overwrite_existing_file(spark, tmp_path):
    remote = write_files(tmp_path / "remote", {"a.csv": BODY})
    raw_area = write_files(tmp_path / "raw area", {"b.csv": "kept"})
    manifest = [((remote / name).as_uri(), name) for name in ("a.csv", "b.csv")] + [
        ("no url", "c.csv")
    ]
    report_df = land_urls(create_df(spark, MANIFEST_SCHEMA, manifest), raw_area)
    digest = hashlib.sha256(BODY.encode()).hexdigest()
    expected = [
        ("a.csv", "landed", digest),
        ("b.csv", "failed", None),
        ("c.csv", "failed", None),
    ]
    assert_same_rows(report_df.select("object_name", "outcome", "sha256"), expected)
    assert read_stored_files(raw_area) == {"a.csv": BODY.encode(), "b.csv": b"kept"}


@pytest.mark.parametrize(
    ("head", "error"),
    [
        ("200 OK\r\nContent-Length: 4", None),
        ("200 OK\r\nContent-Length: 9", "the answer ended before its declared length"),
        ("206 Partial Content", "HTTP status 206"),
    ],
)
def test_only_complete_responses_are_stored(monkeypatch, tmp_path, head, error):
    monkeypatch.setattr(
        remote_files,
        "urlopen",
        lambda request, timeout: make_http_response(head, b"body"),
    )
    assert (
        RawArea(FileSystemRegistry({}), tmp_path.as_uri())
        .fetch_or_begin(WEB_FILE, 1, 100)
        .get("error")
        == error
    )
    assert read_stored_files(tmp_path) == ({} if error else {"a.csv": b"body"})


def test_large_file_download_is_split_across_tasks(spark, tmp_path):
    content = random.Random(0).randbytes(1_000_003)
    remote = write_files(tmp_path / "remote", {"small.csv": BODY})
    (remote / "large.gz").write_bytes(content)
    manifest_df = create_df(
        spark,
        MANIFEST_SCHEMA,
        [
            ((remote / name).as_uri(), f"in/{name}")
            for name in ("large.gz", "small.csv")
        ],
    )
    spark.sparkContext.setJobGroup("landing", "one large file")
    report_df = land_urls(manifest_df, tmp_path / "raw", range_bytes=100_000)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    expected = {"in/large.gz": content, "in/small.csv": BODY.encode()}
    assert read_stored_files(tmp_path / "raw") == expected
    digests = [
        (name, len(body), hashlib.sha256(body).hexdigest())
        for name, body in expected.items()
    ]
    assert_same_rows(report_df.select("object_name", "n_bytes", "sha256"), digests)
    tracker = spark.sparkContext.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup("landing")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    # Stage info may be missing: long-running sessions evict skipped stages first.
    assert 11 in {
        info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info
    }


@pytest.mark.parametrize("in_place", [True, False])
@pytest.mark.parametrize("changes_at", [None, 8])
def test_byte_ranges_are_assembled_unless_etag_changes(
    monkeypatch, tmp_path, in_place, changes_at
):
    content = b"0123456789"

    def fake_urlopen(request, timeout):
        if not request.has_header("Range"):
            return make_http_response(
                '200 OK\r\nContent-Length: 10\r\nAccept-Ranges: bytes\r\nETag: "1"',
                content,
            )
        start, end = map(
            int, request.get_header("Range").removeprefix("bytes=").split("-")
        )
        head = f'206 Partial\r\nContent-Range: bytes {start}-{end}/10\r\nETag: "{1 + (start == changes_at)}"'
        return make_http_response(head, content[start : end + 1])

    monkeypatch.setattr(remote_files, "urlopen", fake_urlopen)
    # Simulate an object store by using a filesystem other than LocalFileSystem.
    filesystem = (
        fs.LocalFileSystem()
        if in_place
        else fs.SubTreeFileSystem("/", fs.LocalFileSystem())
    )
    root = str(tmp_path) if in_place else str(tmp_path).lstrip("/")
    raw_area = RawArea(SimpleNamespace(open=lambda uri: (filesystem, root)), "")
    row = WEB_FILE | raw_area.fetch_or_begin(WEB_FILE, 1, 4)
    errors = [
        raw_area.fetch_range(row | {"part": part}, 1, 4).get("error")
        for part in (2, 0, 1, 0)
    ]
    results = [
        raw_area.finish(row | {"n_parts": 3, "error": errors[0]}) for _ in range(2)
    ]
    if changes_at:
        assert "changed" in errors[0] and read_stored_files(tmp_path) == {}
    else:
        assert (
            results
            == [{"n_bytes": 10, "sha256": hashlib.sha256(content).hexdigest()}] * 2
        )
        assert read_stored_files(tmp_path) == {"a.csv": content}


def test_filesystems_use_session_config(spark, tmp_path):
    write_files(tmp_path, {"remote/a.csv": BODY})
    # The credentials and endpoint are dummy values; no connection is opened.
    settings = {
        "fs.viewfs.mounttable.lake.link./mounted": tmp_path.as_uri(),
        "fs.s3a.access.key": "made-up",
        "fs.s3a.secret.key": "made-up too",
        "fs.s3a.bucket.stock.access.key": "the bucket's own",
        "fs.s3a.endpoint": "host.invalid",
        "fs.s3a.endpoint.region": "nowhere-1",
    }
    with session_settings(spark, settings):
        manifest_df = create_df(
            spark, MANIFEST_SCHEMA, [("viewfs://lake/mounted/remote/a.csv", "a.csv")]
        )
        land_urls(manifest_df, "viewfs://lake/mounted/raw")
        filesystem, path = get_session_filesystems(spark).open(
            "s3a://stock/daily/a%20b.csv"
        )
    assert read_stored_files(tmp_path / "raw") == {"a.csv": BODY.encode()}
    options = {
        "secret_key": "made-up too",
        "endpoint_override": "host.invalid",
        "region": "nowhere-1",
    }
    assert (filesystem, path) == (
        fs.S3FileSystem(access_key="the bucket's own", **options),
        "stock/daily/a b.csv",
    )


def test_rejects_manifest_with_duplicate_object_names(spark, tmp_path):
    with pytest.raises(ValueError, match="listed twice"):
        land_urls(
            create_df(spark, MANIFEST_SCHEMA, [("x", "a.csv"), ("y", "a.csv")]),
            tmp_path,
        )


def test_object_path_encoding_prevents_collisions_and_path_traversal():
    names = [
        "".join(chars)
        for n in range(1, 6)
        for chars in itertools.product("a./_%", repeat=n)
    ]
    paths = {
        PurePosixPath(encode_object_path(name))
        for name in [*names, "x" * 5000, "x" * 5001]
    }
    assert len(paths) == len(names) + 2
    assert not any(
        part.startswith(("/", ".", "_")) for path in paths for part in path.parts
    )
    assert paths.isdisjoint(parent for path in paths for parent in path.parents)

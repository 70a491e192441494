"""Test filesystem access without Spark."""

import os

import pytest
from pyarrow import fs

from tests.support.folders import get_file_stats, write_files
from tickerlake import storage, stores


@pytest.mark.parametrize(
    "path", ["/a b/c:d%20", "file:/a b/c:d%20", "file:///a b/c:d%20"]
)
def test_local_paths_are_not_url_decoded(path):
    filesystem, resolved_path = storage.resolve_filesystem(path)
    assert (filesystem.type_name, resolved_path) == ("local", "/a b/c:d%20")


def test_failed_write_preserves_existing_file_and_leaves_no_temp_file(tmp_path):
    path = f"{tmp_path}/table"
    storage.write_text(path, "earlier")
    with pytest.raises(ConnectionError), storage.create_file(path) as stream:
        stream.write(b"half of the")
        raise ConnectionError
    assert storage.read_text(path) == "earlier" and os.listdir(tmp_path) == ["table"]


def test_move_falls_back_to_individual_files_on_object_store(tmp_path, monkeypatch):
    # Simulate a bucket with a local directory.
    bucket = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setitem(storage._connections, "s3://made-up/", (bucket, "made-up"))
    write_files(tmp_path / "made-up", {"staged/1": "a", "staged/deep/2": "b"})
    storage.move("s3a://made-up/staged", "s3a://made-up/set/table")
    assert set(get_file_stats(tmp_path / "made-up")) == {
        "set/table/1",
        "set/table/deep/2",
    }


def test_connect_prefers_per_bucket_credentials(monkeypatch):
    # These are dummy credentials.
    settings = {"fs.s3a.access.key": "common", "fs.s3a.bucket.b.access.key": "own"}
    settings["fs.s3a.secret.key"] = "secret"
    monkeypatch.setattr(stores.fs, "S3FileSystem", dict)
    connection = stores.connect("s3", "b", settings)
    assert connection == ({"access_key": "own", "secret_key": "secret"}, "b")

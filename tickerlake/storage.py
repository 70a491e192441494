"""File I/O for both the driver and executors, on any filesystem that Arrow supports.

Paths follow Spark's format: an optional scheme and no percent-encoding. Connections use the
session's settings, which are serialized to the executors along with these functions.
"""

import io
import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs

from tickerlake.stores import connect, resolve_viewfs_path

_URI_PATTERN = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<host>[^/]*))?(?P<inner>/.*)?", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_STORES_SUPPORTING_RENAME = ("local", "hdfs")


class _ConnectionCache(dict):
    def __reduce__(self):
        """Pickle as an empty dict so that each task opens its own connections."""
        return dict, ()


_connections: dict[str, tuple[fs.FileSystem, str]] = _ConnectionCache()
_settings: dict[str, str] = {}


def configure_storage(settings: Mapping[str, str]) -> None:
    """Apply Hadoop storage settings to this process and to all tasks defined afterwards."""
    if settings != _settings:
        _settings.update(settings)
        for key in _settings.keys() - settings.keys():
            del _settings[key]
        _connections.clear()


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve `path` to an Arrow filesystem and the path within that filesystem."""
    path = resolve_viewfs_path(path, _settings)
    uri = _URI_PATTERN.fullmatch(path)
    if uri is None:
        return fs.LocalFileSystem(), path
    if uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["inner"]
    scheme = _ARROW_SCHEMES.get(uri["scheme"], uri["scheme"])
    host = uri["host"] or ""
    store_uri = f"{scheme}://{host}/"
    if store_uri not in _connections:
        _connections[store_uri] = connect(scheme, host, _settings)
    filesystem, base_path = _connections[store_uri]
    return filesystem, base_path.rstrip("/") + (uri["inner"] or "")


def safe_join(root: str, relative_path: str) -> str:
    """Join `relative_path` to `root`, rejecting path traversal in untrusted downloaded names."""
    if ".." in relative_path.split("/"):
        raise ValueError(f"{relative_path!r} leads outside {root}")
    return f"{root}/{relative_path}"


def make_folder(path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, fs_path = resolve_filesystem(path)
    filesystem.create_dir(fs_path)


def file_info(path: str) -> fs.FileInfo:
    """Return the file type, size and modification time for `path`."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.get_file_info(fs_path)


def exists(path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    return file_info(path).type != fs.FileType.NotFound


def list_folder(
    path: str, recursive: bool = False
) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield each entry's relative path and file info, or nothing if the directory is missing."""
    filesystem, fs_path = resolve_filesystem(path)
    selector = fs.FileSelector(fs_path, recursive=recursive, allow_not_found=True)
    for entry in filesystem.get_file_info(selector):
        yield entry.path[len(fs_path) :].lstrip("/"), entry


def list_parquet_parts(location: str) -> list[tuple[str, int]]:
    """Return the path and size of each file in a Parquet table (a single file or a directory)."""
    info = file_info(location)
    if info.is_file:
        return [(location, info.size)]
    entries = list_folder(location)
    return [
        (f"{location}/{name}", e.size)
        for name, e in entries
        if name.endswith(".parquet")
    ]


def open_native(path: str) -> pa.NativeFile:
    """Open a seekable native file for use with Arrow readers."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


class _BufferedFile(io.BufferedReader):
    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        """Raise `OSError` when seeking before the start of the file, as `zipfile` expects."""
        try:
            return super().seek(offset, whence)
        except pa.ArrowInvalid as error:
            raise OSError(str(error)) from error


def open_buffered(path: str) -> io.BufferedReader:
    """Open a buffered, seekable file that can be read line by line."""
    return _BufferedFile(open_native(path), buffer_size=1 << 16)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file so that task retries are safe."""
    filesystem, fs_path = resolve_filesystem(path)
    parent_dir = posixpath.dirname(fs_path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        filesystem.move(temp_path, fs_path)
    except BaseException:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)
        raise


def read_text(path: str) -> str:
    """Read a small text file into memory."""
    with open_native(path) as stream:
        return stream.read().decode()


def write_text(path: str, text: str) -> None:
    """Write a small text file atomically."""
    with create_file(path) as stream:
        stream.write(text.encode())


def is_temp_file(name: str) -> bool:
    """Return whether `name` is a `create_file` temporary file, which executor loss can orphan."""
    return re.fullmatch(r"\.[0-9a-f]{32}\.draft", posixpath.basename(name)) is not None


def move(source: str, target: str) -> None:
    """Move a file or directory. Object stores lack directory renames, so files move one by one."""
    filesystem, fs_source = resolve_filesystem(source)
    _, fs_target = resolve_filesystem(target)
    filesystem.create_dir(posixpath.dirname(fs_target))
    if filesystem.type_name in _STORES_SUPPORTING_RENAME or file_info(source).is_file:
        filesystem.move(fs_source, fs_target)
        return
    for name, entry in list_folder(source, recursive=True):
        if entry.is_file:
            move(f"{source}/{name}", f"{target}/{name}")

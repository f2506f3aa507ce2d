"""File access by path or URI, for operations that Spark's readers and writers do not support."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3"}
# Cache of lazily created clients, one per remote store.
_CLIENTS: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically in Spark and in every task."""
    path = str(path).rstrip("/")
    if path.startswith("file:"):
        return "file:///" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return path
    default_fs = spark.sql("SET fs.defaultFS").first()["value"]
    if default_fs.startswith("file:"):
        return "file://" + posixpath.abspath(path)
    if not path.startswith("/"):
        raise ValueError(f"Give an absolute path or a URI, not {path!r}")
    return default_fs.rstrip("/") + path


def locate(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified URI to its file system and path. The path is used literally, without URL decoding."""
    scheme, _, rest = uri.partition("://")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), rest
    authority, _, path = rest.partition("/")
    store_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if store_uri not in _CLIENTS:
        _CLIENTS[store_uri] = arrow_fs.FileSystem.from_uri(store_uri)
    filesystem, root = _CLIENTS[store_uri]
    return filesystem, f"{root.rstrip('/')}/{path}"


def exists(uri: str) -> bool:
    filesystem, path = locate(uri)
    return filesystem.get_file_info(path).type != arrow_fs.FileType.NotFound


def list_entries(uri: str) -> list[arrow_fs.FileInfo]:
    """List a folder's entries non-recursively. Returns an empty list if the folder does not exist."""
    filesystem, path = locate(uri)
    return filesystem.get_file_info(arrow_fs.FileSelector(path, allow_not_found=True))


def names(uri: str) -> list[str]:
    return sorted(entry.base_name for entry in list_entries(uri))


def create_folder(uri: str) -> None:
    filesystem, path = locate(uri)
    filesystem.create_dir(path)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)


def read_text(uri: str) -> str:
    with open_file(uri) as source:
        return source.read().decode()


def write_text(uri: str, text: str) -> None:
    with replacing(uri) as sink:
        sink.write(text.encode())


@contextmanager
def replacing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file, then rename it, so failed or retried tasks leave no partial file at ``uri``."""
    folder = posixpath.dirname(uri)
    temp_uri = f"{folder}/.draft-{uuid.uuid4().hex}"
    create_folder(folder)
    filesystem, path = locate(temp_uri)
    sink = filesystem.open_output_stream(path)
    try:
        with sink:
            yield sink
    except Exception:
        filesystem.delete_file(path)
        raise
    move(temp_uri, uri)


def move(source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    filesystem, path = locate(target)
    filesystem.create_dir(posixpath.dirname(path))
    filesystem.move(locate(source)[1], path)


@contextmanager
def draft_folder(parent: str) -> Iterator[str]:
    """Create a temporary folder under ``parent`` that Spark's readers ignore, and delete it on exit."""
    uri = f"{parent}/_draft-{uuid.uuid4().hex}"
    filesystem, path = locate(uri)
    filesystem.create_dir(path)
    try:
        yield uri
    finally:
        filesystem.delete_dir(path)


def read_lines(source: pa.NativeFile, start: int, stop: int) -> bytes:
    """Read the complete lines that begin in bytes ``[start, stop)``. Adjacent ranges cover each line exactly once."""
    aligned_start = _next_line_start(source, start)
    aligned_stop = _next_line_start(source, stop)
    return (
        source.read_at(aligned_stop - aligned_start, aligned_start)
        if aligned_stop > aligned_start
        else b""
    )


def _next_line_start(source: pa.NativeFile, offset: int, step: int = 4096) -> int:
    size = source.size()
    if offset == 0:
        return 0
    for position in range(offset - 1, size, step):
        line_end = source.read_at(step, position).find(b"\n")
        if line_end >= 0:
            return position + line_end + 1
    return size

"""File I/O for task writes and byte-range reads on storage shared by all executors."""

import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def unique_attempt_filename() -> str:
    """Return a file name that is unique across tasks and task attempts."""
    return f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(uri).scheme
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        _ARROW_SCHEMES.get(scheme, scheme) + uri.removeprefix(scheme)
    )

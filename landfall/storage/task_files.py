"""Files that Python code opens inside a task, to read a byte range or write a format of its own.

Paths are fully qualified, as `StoragePath.qualified` gives them. They must be on storage that
PyArrow reaches from every executor: a shared mount, HDFS, S3, GCS or Azure.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def mounted_path(uri: str) -> str | None:
    """The operating system's name for a file, if it lies on a mounted file system."""
    found = re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri, re.DOTALL)
    return found[1] if found else None


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    system, path = _resolve_filesystem(uri)
    return system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name and give it its own once it is complete.

    A task that is lost midway therefore leaves nothing that readers see, and its retry writes
    the same file again.
    """
    system, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    system.create_dir(folder)
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(
        unfinished, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(unfinished, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if path := mounted_path(uri):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))

"""Helpers for opening files by their Spark URIs from within tasks."""

import re
from io import BufferedReader

from pyarrow.fs import FileSystem


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a URI on a shared mount, HDFS or an object store."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_for_reading(uri: str) -> BufferedReader:
    """Open the file at ``uri`` as a buffered, seekable reader."""
    file_system, path = resolve_filesystem(uri)
    return BufferedReader(file_system.open_input_file(path), 2**20)

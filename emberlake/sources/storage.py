"""File access from executor tasks, for the few steps that touch files directly.

Local paths and ``file:`` URIs use the local filesystem; other URIs go through
pyarrow's filesystem registry (HDFS, S3, GCS, ...).
"""

from __future__ import annotations

import os
from urllib.parse import unquote, urlparse


def filesystem_for(uri: str):
    """A pyarrow filesystem and the path inside it for a path or URI."""
    from pyarrow import fs

    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), os.path.abspath(uri)
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), unquote(urlparse(uri).path)
    return fs.FileSystem.from_uri(uri)


def read_first_line(uri: str, chunk: int = 65536) -> str:
    """The first line of a text file without its line end; reads only as far as needed."""
    filesystem, path = filesystem_for(uri)
    data = b""
    with filesystem.open_input_stream(path) as fh:
        while True:
            block = fh.read(chunk)
            data += block
            cut = data.find(b"\n")
            if cut >= 0:
                data = data[:cut]
                break
            if not block:
                break
    return data.decode("utf-8").rstrip("\r")

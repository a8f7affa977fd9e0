"""Files that tasks write to and read from storage shared by all executors.

A file appears under its name only when it is complete: it is written under a
name of its own and then moved.  A task that runs twice, after an executor was
lost or as a speculative copy, therefore leaves the same whole file.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path within it that a Spark path names."""
    if re.match(r"file:|/", uri):
        return fs.LocalFileSystem(), "/" + re.sub(r"^file:", "", uri).lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def write_whole(uri: str, write: Callable) -> None:
    """Call ``write`` with an output stream and publish what it wrote as ``uri``."""
    store, path = open_store(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    hidden = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    with store.open_output_stream(hidden, compression=None) as out:
        write(out)
    store.move(hidden, path)


def read_whole(uri: str) -> bytes:
    store, path = open_store(uri)
    with store.open_input_stream(path, compression=None) as source:
        return source.read()

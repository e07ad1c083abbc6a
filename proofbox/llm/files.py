"""Files of a shared folder as Python code on executors sees them.

Folders are those that Spark writes to, so their paths may name any store that pyarrow knows
(a local or mounted folder, HDFS, S3, GCS).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under its name only when complete. A task that runs twice writes
    the same content twice, so either copy will do."""
    system, name = store(path)
    folder = name.rpartition("/")[0]
    system.create_dir(folder, recursive=True)
    part = f"{folder}/.{uuid.uuid4().hex}"
    with system.open_output_stream(part, compression=None) as out:
        yield out
    system.move(part, name)


def open_file(path: str) -> pa.NativeFile:
    """Open for random access; a local file is mapped into memory."""
    system, name = store(path)
    if isinstance(system, fs.LocalFileSystem):
        return pa.memory_map(name)
    return system.open_input_file(name)

"""Files that tasks write and read themselves, in any file system that Arrow knows."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file in ``folder``, open for writing, and its path. Each attempt of a task gets a file of its own."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(path: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(path)
    return system.open_input_file(path)

"""Sorted arrays in the shared folder: tasks write them, later tasks map them into memory.

The folder may be on any file system that Arrow opens.  A local or mounted one is
mapped in place; from others a file is copied once per Python worker and unlinked as
soon as it is mapped, so nothing stays behind on the executor.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write under a name of this attempt, then rename: a repeated task leaves a whole file."""
    system, root = locate(folder)
    system.create_dir(root, recursive=True)
    attempt = f"{root}/{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(attempt) as out:
        out.write(np.ascontiguousarray(values).view(np.uint8).data if values.size else b"")
    system.move(attempt, f"{root}/{name}")


def map_array(folder: str, name: str, dtype: type) -> np.ndarray:
    """The array; empty where no task had anything to write."""
    system, root = locate(folder)
    path = f"{root}/{name}"
    if not system.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.NamedTemporaryFile(delete=False) as copy, system.open_input_stream(path) as data:
        while chunk := data.read(1 << 24):
            copy.write(chunk)
    mapped = np.memmap(copy.name, dtype, "r")
    os.unlink(copy.name)
    return mapped

"""Arrays in shared storage that tasks write once and all workers map into memory."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write one array; a task that runs again replaces it by the same content, never half written."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(part := f"{root}/{name}.{uuid.uuid4().hex}") as out:
        out.write(np.ascontiguousarray(values))
    store.move(part, f"{root}/{name}")


def map_array(folder: str, name: str, kind: str) -> np.ndarray:
    """An array of ``write_array``, mapped read-only; from remote storage through an unnamed local copy."""
    store, root = fs.FileSystem.from_uri(folder)
    size = store.get_file_info(f"{root}/{name}").size
    if not size:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{root}/{name}", kind, "r")
    with store.open_input_stream(f"{root}/{name}") as source, tempfile.TemporaryFile() as copy:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, kind, "r")

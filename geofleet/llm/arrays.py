"""Numpy arrays in a shared folder, written by tasks and memory-mapped by workers."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def save_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array under a name; a task that runs again replaces its file whole."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(array).tobytes())
    store.move(part, f"{path}/{name}")


def map_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """Memory-map an array. From a store that is no file system a copy is fetched first."""
    store, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    if not store.get_file_info(path).size:
        return np.array([], dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.TemporaryDirectory() as local, store.open_input_stream(path) as source:
        copy = os.path.join(local, name)
        with open(copy, "wb") as out:
            while chunk := source.read(1 << 24):
                out.write(chunk)
        return np.memmap(copy, dtype, "r")  # stays readable after its name is gone

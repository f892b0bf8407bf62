"""Files that tasks write themselves, in any store that pyarrow can reach.

A task writes under a name of its own and moves the complete file to its final
name.  What counts is the manifest: Spark commits one row per file, so files of
failed or repeated attempts are never read.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow.fs as pafs


@contextmanager
def new_file(path: str) -> Iterator:
    """A writable stream; ``path`` appears only after the whole file is written."""
    store, name = pafs.FileSystem.from_uri(path)
    store.create_dir(posixpath.dirname(name), recursive=True)
    draft = f"{name}.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(draft) as out:
        yield out
    store.move(draft, name)


def mapped(path: str, dtype: str) -> np.ndarray:
    """A file's numbers: memory-mapped where the file is local, else read."""
    store, name = pafs.FileSystem.from_uri(path)
    if store.get_file_info(name).size == 0:
        return np.empty(0, dtype)
    if isinstance(store, pafs.LocalFileSystem):
        return np.memmap(name, dtype=dtype, mode="r")
    with store.open_input_stream(name) as source:
        return np.frombuffer(source.read(), dtype)


def read_stream(path: str):
    """A buffered binary stream of a stored file."""
    store, name = pafs.FileSystem.from_uri(path)
    return store.open_input_stream(name, compression=None)


def child(folder: str, name: str) -> str:
    return os.path.join(folder, name)


def one_task_each(spark, manifest, n_files: int):
    """Deal the manifest's rows out evenly, about one file to a task."""
    return manifest.repartition(max(1, min(n_files, 10_000)))


Mapper = Callable[[Iterator], Iterator]

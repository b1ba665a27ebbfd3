"""Binary files in the cluster's shared folder, written and read by tasks.

Paths are plain paths or URIs that pyarrow's file systems open (``file``,
``hdfs``, ``s3``, ``gs``).  A file appears under its final name only once it is
complete, so an attempt that dies leaves nothing that a reader would meet.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


def opened(path: str) -> tuple[fs.FileSystem, str]:
    if "://" not in path and path.startswith("file:"):
        path = path[5:]
    return fs.FileSystem.from_uri(path)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[NativeFile]:
    """Write ``folder/name``; a second attempt of the same task replaces the same content."""
    system, root = opened(folder)
    system.create_dir(root, recursive=True)
    draft = f"{root}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft, compression=None) as stream:
        yield stream
    system.move(draft, f"{root}/{name}")


def read_file(path: str) -> NativeFile:
    """A file open for reads at any position."""
    system, name = opened(path)
    return system.open_input_file(name)

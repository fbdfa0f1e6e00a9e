"""Files that tasks write and read themselves, on any storage all executors reach."""

from __future__ import annotations

from pyarrow import fs


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)

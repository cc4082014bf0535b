"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import cached_property
from os import PathLike
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

Location = str | PathLike

# File system calls are I/O-bound, so several run concurrently.
MAX_CONCURRENT_CALLS = 8


def generate_unique_name(prefix: str) -> str:
    """Generate a unique name from `prefix`, a UTC timestamp and a random suffix."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


def run_in_parallel(func: Callable, items: Iterable) -> list:
    """Run independent file operations in threads and return the results. On failure, wait for in-flight calls and raise."""
    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


class Folder:
    """A path with the few file system operations that jobs need. Row data is only read and written through Spark."""

    def __init__(
        self, spark: SparkSession, path: Location, parent: Folder | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self)

    def __fspath__(self) -> str:
        return self.path

    __str__ = __fspath__

    @cached_property
    def _path(self):
        return self._path_class(self.path)

    @cached_property
    def _path_class(self):
        if self._parent is not None:
            return self._parent._path_class
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        if self._parent is not None:
            return self._parent._files
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def children(self, prefix: str = "") -> list[Folder]:
        """List the direct children whose name starts with `prefix`."""
        return [self / name for name in self.names() if name.startswith(prefix)]

    def file_count(self) -> int:
        """Count the files in the folder recursively."""
        return self._files.getContentSummary(self._path).getFileCount()

    def move_to(self, target: Folder) -> None:
        """Rename this path to `target`. Raises `FileExistsError` if the target exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def merge_into(self, target: Folder) -> None:
        """Move the contents into `target` in parallel, renaming whole subfolders that do not exist there yet.

        If interrupted, calling it again moves the remaining files.
        """

        def move_or_list_children(path: str) -> list[str]:
            source, destination = self / path, target / path
            if destination.exists() and self._files.isDirectory(source._path):
                return [f"{path}/{name}" for name in source.names()]
            source.move_to(destination)
            return []

        pending_paths = self.names()
        while pending_paths:
            pending_paths = [
                path
                for children in run_in_parallel(move_or_list_children, pending_paths)
                for path in children
            ]

    def read_json(self, name: str) -> Any:
        stream = self._files.open((self / name)._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file atomically by renaming a temporary file."""
        temp_file = self / generate_unique_name(".draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content, indent=1, default=str).encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def json_names(self) -> list[str]:
        return [name for name in self.names() if name.endswith(".json")]


class RemovableFolder(Folder):
    """A uniquely named folder created by this run. This is the only folder type that supports deletion."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, parent / generate_unique_name(prefix), parent)
        self.create()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits."""
        self._files.deleteOnExit(self._path)


class JsonRecordLog:
    """A log of small JSON records, numbered consecutively from 1. Lookups never require a directory listing."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def has(self, number: int) -> bool:
        return (self.folder / self._file(number)).exists()

    def count(self) -> int:
        """Return the latest record's number, found by binary search."""
        upper_bound = 1
        while self.has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda number: not self.has(number)
        )

    def read(self, number: int) -> dict[str, Any]:
        return self.folder.read_json(self._file(number))

    def newest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest `(number, record)`, or `(0, {})` if the log is empty."""
        number = self.count()
        return number, self.read(number) if number else {}

    def write(self, number: int, record: dict[str, Any]) -> None:
        """Write a record. Raises `FileExistsError` if one with this number already exists."""
        self.folder.write_json(self._file(number), record)

    def _file(self, number: int) -> str:
        return f"{number:010d}.json"

"""Read and write small marker files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession


class Folder:
    """A folder of JSON marker files, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._file_system.isDirectory(self._path)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._file_system.mkdirs(self._path)

    def create_until_exit(self) -> None:
        """Create the folder and mark it for deletion on exit. Fail if the path already exists."""
        if self._file_system.exists(self._path):
            raise FileExistsError(self.absolute_path())
        self.create()
        self._file_system.deleteOnExit(self._path)

    def remove_before_exit(self) -> None:
        """Delete the folder now. Fail unless this run created it with ``create_until_exit``."""
        if not self._file_system.cancelDeleteOnExit(self._path):
            raise PermissionError(
                f"{self.absolute_path()} is no temporary folder of this run"
            )
        self._file_system.delete(self._path, True)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden direct children; empty if the folder is missing."""
        if not self._file_system.exists(self._path):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._file_system.exists(self._path_class(self._path, name))

    def last_number(self, suffix: str) -> int:
        """Return the highest n among markers numbered consecutively 1, 2, ... n.

        Uses exponential search to avoid listing the folder.
        """
        upper = 1
        while self.has(f"{upper}{suffix}"):
            upper *= 2
        numbers = range(upper // 2 + 1, upper)
        return upper // 2 + bisect_left(
            numbers, True, key=lambda n: not self.has(f"{n}{suffix}")
        )

    def read_json(self, name: str) -> dict:
        """Read and parse a JSON marker file."""
        stream = self._file_system.open(self._path_class(self._path, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Write a JSON marker file atomically. An existing marker is never overwritten."""
        temp_path = self._path_class(self._path, f".{name}.{uuid.uuid4().hex}")
        target_path = self._path_class(self._path, name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, target_path):
            raise FileExistsError(
                f"Another run has already written {target_path.toString()}"
            )

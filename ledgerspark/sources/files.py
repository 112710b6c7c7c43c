"""Small-file access on any file system that Spark supports (local, HDFS, object stores)."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names matching a glob, or an empty list if the directory is missing."""
        return sorted(status.getPath().getName() for status in self._matches(pattern))

    def count(self, pattern: str = "*") -> int:
        """Count the entries that match a glob."""
        return len(self._matches(pattern))

    def exists(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file atomically. Fails if the file already exists."""
        temp_name = f"_{uuid.uuid4().hex}.tmp"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(json.dumps(content, indent=1).encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within the directory. Fails if the target already exists."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target):
            raise FileExistsError(f"{self.path}/{new_name} exists already")
        if not self._fs.rename(self._child(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def _matches(self, pattern: str) -> Any:
        return self._fs.globStatus(self._child(pattern)) or []

    def _child(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

"""Small-file I/O on Spark's configured file system, and a commit log built on top of it."""

from __future__ import annotations

import json
import re
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _child(self, name: str) -> Any:
        return self._path.suffix(f"/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the host and working directory."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def modified_at(self) -> int:
        """Return the modification time of the directory or file at this path, in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by someone else"
            )

    def remove_at_exit(self) -> None:
        """Mark a directory created by this application for deletion on exit."""
        self._files.deleteOnExit(self._path)

    def remove_early(self) -> None:
        """Delete the directory now if it was marked by ``remove_at_exit``; otherwise do nothing."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)


class CommitLog:
    """A log of numbered JSON entries recording the data directories in the current version of a table or model.

    A writer populates a new data directory and then commits an entry. Until then, readers see the complete previous
    version, so a job can safely stop at any point. Nothing is modified in place or deleted. Concurrent writers are
    not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._root = Folder(spark, self.path)
        self._entries = Folder(spark, f"{self.path}/_commits")

    @cached_property
    def version(self) -> int:
        """The latest committed version, or 0 if there are no commits."""
        versions = [
            int(name.removesuffix(".json"))
            for name in self._entries.names()
            if name.endswith(".json")
        ]
        return max(versions, default=0)

    @cached_property
    def current(self) -> dict[str, Any]:
        """The latest commit entry, or an empty dict if there are no commits."""
        return (
            json.loads(self._entries.read(f"{self.version:012d}.json"))
            if self.version
            else {}
        )

    def new_data_folder(self) -> str:
        """Return a unique directory name for the next version, relative to ``path``."""
        return f"v{self.version + 1}-{uuid.uuid4().hex}"

    def data_folders(self) -> list[str]:
        """List the data directories of all versions up to the current one, excluding any write in progress."""
        matches = (
            re.fullmatch(r"v(\d+)-[0-9a-f]{32}", name) for name in self._root.names()
        )
        return [
            match[0] for match in matches if match and int(match[1]) <= self.version
        ]

    def commit(self, entry: dict[str, Any]) -> None:
        self._entries.create(
            f"{self.version + 1:012d}.json", json.dumps(entry).encode()
        )
        self.version, self.current = self.version + 1, entry

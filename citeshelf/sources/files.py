"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

# Spark ignores names that start with a dot or an underscore.
VISIBLE_FILES_GLOB = "[!._]*"


class MissingInputError(FileNotFoundError):
    """Raised when a required table has no files."""


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rstrip("/").rpartition("/")[0])

    @property
    def pattern(self) -> str:
        """The path with glob metacharacters escaped, since Spark's readers interpret every path as a glob."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def _hadoop(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute_path(self) -> str:
        fs, path = self._hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def has_files(self, glob: str = VISIBLE_FILES_GLOB) -> bool:
        """Checks recursively for a file at or under this path whose name matches `glob`. Stops at the first match."""
        fs, path = self._hadoop()
        pending = [path] if fs.exists(path) else []
        while pending:
            statuses = fs.listStatusIterator(pending.pop())
            while statuses.hasNext():
                status = statuses.next()
                name = status.getPath().getName()
                if status.isFile() and fnmatchcase(name, glob):
                    return True
                if status.isDirectory() and fnmatchcase(name, VISIBLE_FILES_GLOB):
                    pending.append(status.getPath())
        return False

    def glob(self, pattern: str) -> list[Location]:
        fs, path = Location(self.spark, f"{self.pattern}/{pattern}")._hadoop()
        matches = sorted(
            status.getPath().toString() for status in fs.globStatus(path) or []
        )
        return [Location(self.spark, match) for match in matches]

    def size(self) -> int:
        """Returns the size in bytes of this file, or of all files in this directory."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def read_bytes(self) -> bytes:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode("utf-8-sig")

    def create(self, content: str | bytes = "") -> None:
        """Writes a new file. Fails if it already exists."""
        fs, path = self._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def rename(self, name: str) -> None:
        fs, path = self._hadoop()
        _, target = (self.parent / name)._hadoop()
        if not fs.rename(path, target):
            raise OSError(f"Could not rename {self} to {name}.")

    def new_temporary_folder(self, name: str) -> Location:
        """Creates a subdirectory that is deleted on application exit. Fails if it already exists."""
        folder = self / name
        fs, path = folder._hadoop()
        if fs.exists(path) or not fs.mkdirs(path):
            raise FileExistsError(f"Could not make the new folder {folder}.")
        fs.deleteOnExit(path)
        return folder

    @contextmanager
    def passing_folder(self, name: str) -> Iterator[Location]:
        """Yields a directory from `new_temporary_folder` and deletes it when the context exits."""
        folder = self.new_temporary_folder(name)
        try:
            yield folder
        finally:
            fs, path = folder._hadoop()
            fs.delete(path, True)

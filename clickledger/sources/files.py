"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import re
from collections.abc import Iterable

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def modification_times(spark: SparkSession, files: Iterable[str]) -> dict[str, int]:
    """Map each of a DataFrame's `inputFiles` to its modification time in epoch milliseconds."""
    mtimes, unique_files = {}, set(files)
    for parent in {file.rpartition("/")[0] for file in unique_files}:
        folder = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(parent))
        for status in folder.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(
            folder
        ):
            name = status.getPath().toUri().getRawPath().rpartition("/")[2]
            mtimes[f"{parent}/{name}"] = status.getModificationTime()
    return {file: mtimes[file] for file in unique_files}


class Folder:
    """A directory on a Hadoop file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether `name` exists in the directory."""
        return self._fs.exists(self._child(name))

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def names(self, pattern: str) -> list[str]:
        """List the base names of all paths matching a glob pattern, sorted by path."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names`, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, creating parent directories as needed."""
        stream = self._fs.create(self._child(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, name: str, new_name: str) -> bool:
        """Rename a subdirectory unless `new_name` exists. Return whether it was renamed."""
        if self.has(new_name):
            return False
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")
        # If the destination was created after the check above, Hadoop moves the source *into* it.
        if self.has(f"{new_name}/{name}"):
            self._fs.rename(self._child(f"{new_name}/{name}"), self._child(name))
            return False
        return True

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory if it exists."""
        self._fs.delete(self._child(name), True)

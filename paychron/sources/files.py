"""File and directory operations on any file system in the session's Hadoop configuration."""

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    path: str
    name: str
    modified_ms: int
    is_folder: bool


class Files:
    """A wrapper around the Hadoop `FileSystem` for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, for readers unaware of Hadoop's default file system."""
        return self._fs.makeQualified(self._path(path)).toString()

    def create(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def children(self, directory: str) -> list[FileEntry]:
        """List directory entries sorted by name, skipping hidden ones as Spark's readers do."""
        if not self.exists(directory):
            return []
        entries = []
        for status in self._fs.listStatus(self._path(directory)):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                modified_ms = status.getModificationTime()
                entries.append(
                    FileEntry(
                        f"{directory}/{name}", name, modified_ms, status.isDirectory()
                    )
                )
        return sorted(entries)

    def set_modified(self, path: str, modified_ms: int) -> None:
        self._fs.setTimes(self._path(path), modified_ms, -1)

    def rename(self, source: str, target: str) -> None:
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def remove_own(self, path: str, at_exit: bool = False) -> None:
        """Delete a directory created by this run, either immediately or on application exit."""
        if at_exit:
            self._fs.deleteOnExit(self._path(path))
        else:
            self._fs.delete(self._path(path), True)


def write_once(
    spark: SparkSession, write_fn: Callable[[str], None], target: str
) -> None:
    """Idempotently write the `target` directory with `write_fn`, skipping it if it already exists.

    Files are staged in a hidden directory that is renamed on completion, so readers never see
    partial output. Like a streaming checkpoint, this requires a file system with atomic renames.
    """
    files = Files(spark, target)
    if not files.exists(target):
        staging_dir = f"{target.rstrip('/').rpartition('/')[0]}/_attempt-{uuid4().hex}"
        write_fn(staging_dir)
        files.rename(staging_dir, target)

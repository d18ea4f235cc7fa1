"""Lightweight metadata operations on any file system that Spark can read."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillbook.session import scratch_path


@dataclass(frozen=True)
class StoragePath:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{child}")

    def __str__(self) -> str:
        return self.path

    def qualified(self) -> str:
        """Return the unescaped absolute path, including its scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString().rstrip("/")

    def resolved(self) -> str:
        """Return the qualified path after resolving any mount points. The path must exist."""
        fs, path = self._resolve()
        return fs.resolvePath(path).toString().rstrip("/")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def total_bytes(self) -> int:
        """Return the total size of all files at or under this path, which may be a glob."""
        fs, path = self._resolve()
        matches = fs.globStatus(path) or []
        return sum(
            fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    def child_names(self) -> list[str]:
        """Return the sorted entry names of a small directory, or an empty list if it is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def walk(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's qualified path, size and modification time in epoch seconds."""
        fs, path = self._resolve()
        stack = [fs.listStatusIterator(path)] if fs.exists(path) else []
        while stack:
            if not stack[-1].hasNext():
                stack.pop()
            elif (status := stack[-1].next()).isDirectory():
                stack.append(fs.listStatusIterator(status.getPath()))
            else:
                yield status.getPath().toString(), status.getLen(), status.getModificationTime() // 1000

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def read_note(self) -> str:
        """Read a small text file, or return an empty string if it is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return ""
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, text: str) -> None:
        """Write a small text file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file."""
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def copy_to(self, target: "StoragePath") -> None:
        """Copy this file to a temporary path, then rename it so `target` is never partially written."""
        temp_file = (
            StoragePath(self.spark, posixpath.dirname(target.path))
            / f".{uuid.uuid4().hex}"
        )
        fs, temp_path = temp_file._resolve()
        copy = self._java("org.apache.hadoop.fs.FileUtil").copy
        copy(*self._resolve(), fs, temp_path, False, fs.getConf())
        if not fs.rename(temp_path, target._resolve()[1]):
            raise OSError(f"Could not create {target}")

    def sha256(self) -> bytes:
        """Return the SHA-256 digest of this file. The file is streamed, so it can be of any size."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(
                self._java("org.apache.commons.codec.digest.DigestUtils").sha256(stream)
            )
        finally:
            stream.close()

    def _resolve(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class ManagedFolder:
    """A directory created by this process. The process may only delete directories it created."""

    def __init__(self, location: StoragePath):
        if location.exists():
            raise FileExistsError(f"{location} already exists")
        location.make_folder()
        self.location = location

    def remove(self) -> None:
        """Recursively delete the directory."""
        fs, path = self.location._resolve()
        fs.delete(path, True)


@contextmanager
def work_folder(spark: SparkSession, purpose: str) -> Iterator[StoragePath]:
    """Yield a temporary directory in shared scratch space for intermediate results; delete it on exit."""
    temp_dir = ManagedFolder(StoragePath(spark, scratch_path(spark, purpose)))
    try:
        yield temp_dir.location
    finally:
        temp_dir.remove()

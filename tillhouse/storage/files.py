"""Hadoop FileSystem helpers for file operations that the DataFrame API doesn't provide."""

import json
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession

# Write option to skip _SUCCESS markers. Output is never read before its job returns, so they
# would only add overhead.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class ConcurrentWriteError(RuntimeError):
    """Raised when another process modifies a journal between this process's read and write."""


def total_bytes(spark: SparkSession, file_uris: Iterable[str]) -> int:
    """Return the total size in bytes of files, given URIs as from ``DataFrame.inputFiles``."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)) for uri in file_uris]
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


class Folder:
    """A directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same directory on executors."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists at the relative path."""
        return self._fs.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._child(pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory."""
        return self._fs.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file unless it exists, and return whether this call created it.

        The text is written to a temp file and renamed, so readers never see a partial write.
        """
        temp_path = self._child(f"draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._fs.rename(temp_path, self._child(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory. The destination must not exist."""
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise ConcurrentWriteError(
                f"{name} could not be renamed to {new_name} in {self.uri()}"
            )

    def _child(self, name: str):
        return self._path_class(self._root, name)


class TempFolder(Folder):
    """A uniquely named temporary directory, safe to delete because it holds no pre-existing data."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self, name: str | None = None) -> None:
        """Recursively delete the directory, or only the relative path ``name`` if given."""
        self._fs.delete(self._child(name) if name else self._root, True)


class Journal:
    """Small persistent state stored as versioned JSON files. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._folder = Folder(spark, path)
        self._known: tuple[int, dict] = (0, {})

    def latest(self) -> tuple[int, dict]:
        """Return the latest ``(version, record)``, or ``(0, {})`` if the journal is empty."""
        version, step = self._known[0], 1
        # Exponential search finds the latest version without listing a large directory.
        while step:
            if self._folder.has(self._name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > self._known[0]:
            self._known = (
                version,
                json.loads(self._folder.read_text(self._name(version))),
            )
        return self._known

    def add(self, record: dict, after: int) -> None:
        """Commit ``record`` as version ``after + 1``, failing if that version already exists."""
        if not self._folder.create_text(self._name(after + 1), json.dumps(record)):
            raise ConcurrentWriteError(f"{self._path} was changed by another run")
        self._known = (after + 1, record)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

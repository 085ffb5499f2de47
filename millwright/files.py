"""Small-file I/O and directory listings on any file system Spark is configured for."""

from __future__ import annotations

from copy import copy
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# Skip `_SUCCESS` markers: nothing reads them, and they slow down the many small writes of a merge.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_VISIBLE_FILES_GLOB = "[!.]*"


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._locate().getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> HadoopDirectory:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def with_suffix(self, suffix: str) -> HadoopDirectory:
        """Return the sibling directory formed by appending `suffix` to this path."""
        sibling = copy(self)
        sibling.path += suffix
        return sibling

    def _locate(self, name: str = "") -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def qualified(self) -> HadoopDirectory:
        """Return this directory with a fully qualified path, including the scheme."""
        return HadoopDirectory(
            self.spark, self._file_system.makeQualified(self._locate()).toString()
        )

    def resolved(self) -> str:
        """Return the path with any mount points resolved. The directory must exist."""
        return self._file_system.resolvePath(self._locate()).toString()

    def create(self) -> None:
        self._file_system.mkdirs(self._locate())

    def create_for_this_run(self, prefix: str) -> HadoopDirectory:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        temp_dir.create()
        self._file_system.deleteOnExit(temp_dir._locate())
        return temp_dir

    def contains(self, name: str) -> bool:
        return self._file_system.exists(self._locate(name))

    def glob(self, pattern: str) -> list[str]:
        """Return sorted relative paths matching `pattern`; empty if the directory is missing."""
        statuses = self._file_system.globStatus(self._locate(pattern)) or ()
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries."""
        return self.glob(_VISIBLE_FILES_GLOB)

    def count(self) -> int:
        """Count non-hidden entries without fetching their names."""
        return len(
            self._file_system.globStatus(self._locate(_VISIBLE_FILES_GLOB)) or ()
        )

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._locate(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._locate(f".{name}.draft")
        stream = self._file_system.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._locate(name)):
            raise OSError(f"could not write {self.path}/{name}")

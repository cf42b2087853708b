"""Path utilities for any file system accessible to the Spark session."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the Hadoop FileSystem API, on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self._path}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob pattern, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._handle, glob_filter)
        )

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._handle)

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. An existing file is never overwritten."""
        stream = self._system.create(self._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: HadoopPath) -> None:
        """Move to `target` with a single rename. Raises `FileExistsError` if the target already exists."""
        self._system.mkdirs(target._handle.getParent())
        if target.exists() or not self._system.rename(self._handle, target._handle):
            error_cls = FileExistsError if target.exists() else OSError
            raise error_cls(f"Could not move {self} to {target}.")


class TempDirectory(HadoopPath):
    """A directory created by this process, and so safe to delete. It is deleted on exit unless removed earlier."""

    def __init__(self, path: HadoopPath):
        super().__init__(path.spark, str(path))
        if self.exists():
            raise FileExistsError(str(path))
        self.make_folder()
        self._system.deleteOnExit(self._handle)

    def remove(self) -> None:
        self._system.delete(self._handle, True)
        self._system.cancelDeleteOnExit(self._handle)

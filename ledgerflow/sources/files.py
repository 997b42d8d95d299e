"""File utilities for any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Lists, renames and writes metadata files via Hadoop, supporting HDFS and object stores."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted, non-hidden entry names, or an empty list if it is missing."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of a path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, raising if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}.")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, path: str, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes from the start of a file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

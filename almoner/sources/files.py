"""File and folder operations using the Hadoop FileSystem that Spark resolves for a path."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, posixpath.join(self.path, name))

    def uri(self) -> str:
        """Return the fully qualified URI, so that equivalent paths compare equal."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def create_empty_file(self) -> None:
        """Create an empty file. No-op if it already exists."""
        self._fs.createNewFile(self._path)

    def children(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def children_holding(self, file_name: str) -> list[str]:
        """Return the sorted names of the subfolders that contain `file_name`."""
        matches = self._fs.globStatus((self / f"*/{file_name}")._path) or []
        return sorted(status.getPath().getParent().getName() for status in matches)

    def signature(self) -> str:
        """Return a hash of the path, size and modification time of every file, recursively."""
        file_stats, folders = [], [self._path]
        while folders:
            for status in self._fs.listStatus(folders.pop()):
                if status.isDirectory():
                    folders.append(status.getPath())
                else:
                    path = status.getPath().toString()
                    file_stats.append(
                        (path, status.getLen(), status.getModificationTime())
                    )
        return hashlib.sha256(repr(sorted(file_stats)).encode()).hexdigest()


class TemporaryFolder(Location):
    """A newly created temporary folder. This is the only location type that can be deleted."""

    def __init__(self, parent: Location, name: str):
        super().__init__(parent.spark, posixpath.join(parent.path, name))
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

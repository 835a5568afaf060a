"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FolderEntry(NamedTuple):
    """A file or folder in a directory listing."""

    name: str
    is_folder: bool


class Folder:
    """A folder on HDFS, an object store or a local disk. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(location).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def entries(self, subfolder: str = "") -> list[FolderEntry]:
        """List entries sorted by name. Like Spark, skip names starting with ``_`` or ``.``."""
        if not self.has(subfolder):
            return []
        all_entries = (
            FolderEntry(status.getPath().getName(), status.isDirectory())
            for status in self._fs.listStatus(self._at(subfolder))
        )
        return sorted(
            entry for entry in all_entries if not entry.name.startswith(("_", "."))
        )

    def make(self, subfolder: str = "") -> None:
        self._fs.mkdirs(self._at(subfolder))

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted on application exit and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self.make(name)
        self._fs.deleteOnExit(self._at(name))
        return self / name

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the path of a temporary subfolder that is deleted when the context exits."""
        name = f"{prefix}-{uuid4().hex}"
        self.make(name)
        try:
            yield self / name
        finally:
            self._fs.delete(self._at(name), True)

    def move(self, name: str, target: str) -> None:
        """Move an entry to the full path ``target``, which must not exist."""
        destination = self._hadoop_path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._at(name), destination):
            raise OSError(f"could not move {self / name} to {target}")

    def first_line(self, name: str) -> str | None:
        """Return the first line of a UTF-8 file, or ``None`` if the file is empty."""
        io = self.spark._jvm.java.io
        stream = io.InputStreamReader(self._fs.open(self._at(name)), "UTF-8")
        with closing(io.BufferedReader(stream)) as reader:
            return reader.readLine()

    def create(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_pending-{uuid4().hex}"
        with closing(self._fs.create(self._at(temp_name), False)) as stream:
            stream.write(text.encode())
        self.move(temp_name, self / name)

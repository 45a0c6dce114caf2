"""Folder utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Empty marker file, written last to indicate that a folder is complete.
COMMIT_MARKER = "_COMMITTED"

# When a commit marker controls visibility, each task can safely commit its own files. Otherwise
# the driver renames them all at job commit, which object stores implement as a copy.
COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class Folder:
    """A path wrapper providing file operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def children_with(self, file_name: str) -> list[str]:
        """Return the names of the subfolders that contain ``file_name``."""
        fs, pattern = (self / "*" / file_name)._resolve()
        return [
            status.getPath().getParent().getName()
            for status in fs.globStatus(pattern) or []
        ]

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob pattern such as ``part-*``."""
        fs, pattern = (self / pattern)._resolve()
        return sorted(
            status.getPath().getName() for status in fs.globStatus(pattern) or []
        )

    def write_text(self, file_name: str, text: str) -> None:
        """Write a small UTF-8 file to this folder. Fails if the file already exists."""
        fs, path = (self / file_name)._resolve()
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def read_text(self, file_name: str) -> str:
        """Read a small UTF-8 file from this folder."""
        fs, path = (self / file_name)._resolve()
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Folder):
    """A uniquely named folder created by this run. Only these folders are ever deleted."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}{uuid.uuid4().hex}")

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)


@contextmanager
def draft_folder(parent: Folder, prefix: str) -> Iterator[OwnedFolder]:
    """Yield a new folder under ``parent`` and delete it if the block raises."""
    folder = OwnedFolder(parent, prefix)
    try:
        yield folder
    except BaseException:
        folder.remove()
        raise

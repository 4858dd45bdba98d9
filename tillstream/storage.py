"""File and directory operations on any file system that Spark supports: local, HDFS or cloud storage."""

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Storage:
    """A wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        # Fetch the paths from the JVM as one string, since a Py4J call per path is slow for large directories.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path(directory))
        )
        joined_paths = self._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString("\0")
        names = map(posixpath.basename, joined_paths.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def size_of(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_file(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_file(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory without overwriting. If several moves race for a target, only one succeeds."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise (
                FileExistsError(target)
                if self.exists(target)
                else OSError(f"could not move {source} to {target}")
            )
        # If the target directory was created concurrently, Hadoop has moved the source inside it. Roll that back.
        nested_path = f"{target}/{posixpath.basename(source)}"
        if not self.is_file(target) and self.exists(nested_path):
            self._fs.rename(self._path(nested_path), self._path(source))
            raise FileExistsError(target)


class ManagedFolders(Storage):
    """Storage that tracks the directories it creates and only allows those to be deleted."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._made: set[str] = set()

    def make_unique(self, prefix: str) -> str:
        """Create a uniquely named directory whose path starts with `prefix`."""
        directory = prefix + uuid.uuid4().hex
        self.make_folder(directory)
        self._made.add(directory)
        return directory

    def write_once(self, directory: str, write_fn: Callable[[str], None]) -> bool:
        """Write `directory` atomically. Return False if it already exists or a concurrent writer commits first.

        `write_fn` writes to a hidden sibling staging directory, which is then renamed. Like Spark's own streaming
        checkpoints, this requires a file system with atomic renames.
        """
        if self.exists(directory):
            return False
        staging_dir = f"{posixpath.dirname(directory)}/_draft-{uuid.uuid4().hex}"
        self._made.add(staging_dir)
        try:
            write_fn(staging_dir)
            self.move(staging_dir, directory)
        except FileExistsError:
            return False
        finally:
            self.discard(staging_dir)
        self._made.add(directory)
        return True

    def remember(self, directory: str, value: str) -> str:
        """Return the value stored in `directory`. The first call persists `value` for all later calls and runs."""
        self.write_once(
            directory, lambda staging_dir: self.make_folder(f"{staging_dir}/{value}")
        )
        return self.names_in(directory)[0]

    def discard(self, directory: str) -> None:
        """Delete `directory` if this instance created it; otherwise do nothing."""
        if directory in self._made:
            self._made.remove(directory)
            self._fs.delete(self._path(directory), True)

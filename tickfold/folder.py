"""Hadoop FileSystem helpers for operations that Spark's writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory identified by a path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._java = partial(getattr, spark._jvm)
        self._as_path = self._java("org.apache.hadoop.fs.Path")
        self._root = self._as_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        """Return the subdirectory with the given name."""
        return Folder(self._spark, f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._root)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        if not self._files.exists(self._root):
            return []
        # Join the paths in the JVM: one Py4J call per entry would be slow for a long-lived table.
        entries = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._root)
        )
        paths = self._java("scala.Predef").genericWrapArray(entries).mkString("\n")
        names = (path.rpartition("/")[2] for path in paths.splitlines())
        return sorted(name for name in names if name.startswith(prefix))

    def holds(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._entry(name))

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files under an entry."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def modified_millis(self) -> int:
        """Return the modification time of this directory or file, in epoch milliseconds."""
        return self._files.getFileStatus(self._root).getModificationTime()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        with closing(self._files.create(self._entry(name), False)) as stream:
            stream.write(text.encode())

    @contextmanager
    def staged(self, name: str) -> Iterator[str]:
        """Yield a hidden staging name, and rename that entry to ``name`` if the block succeeds."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_name
            if self._files.exists(self._entry(name)):
                raise FileExistsError(f"{self.path}/{name} was written by another job")
            if not self._files.rename(self._entry(staging_name), self._entry(name)):
                raise OSError(f"could not publish {self.path}/{name}")
        except BaseException:
            self.remove(staging_name)
            raise

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only for entries the caller created in this run."""
        self._files.delete(self._entry(name), True)

    def _entry(self, name: str) -> JavaObject:
        return self._as_path(f"{self.path}/{name}")

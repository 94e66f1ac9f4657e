"""Lightweight file operations on any file system Spark is configured for (HDFS, object stores, local)."""

from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder path, resolved through Spark's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        """The parent folder."""
        return Location(
            self.spark, self.path.rstrip("/").removesuffix(self.name) or "."
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same path in every session."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def is_folder(self) -> bool:
        """Return whether the path is a folder. Raises if it does not exist."""
        filesystem, path = self._resolve()
        return filesystem.getFileStatus(path).isDirectory()

    def names(self) -> list[str]:
        """List a folder's sorted entry names, or a file's own name; empty if the path does not exist."""
        filesystem, path = self._resolve()
        if not filesystem.exists(path):
            return []
        # Concatenate the paths in the JVM to avoid several Py4J round trips per entry.
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            filesystem.listStatus(path)
        )
        listing = (
            self._java_class("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            entry.rpartition("/")[2] for entry in listing.split("\0") if entry
        )

    def data_file_count(self) -> int:
        """Count the non-hidden entries Spark would read: 1 for a data file, 0 if the path does not exist."""
        return sum(not name.startswith(("_", ".")) for name in self.names())

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        filesystem, path = self._resolve()
        return filesystem.getContentSummary(path).getLength()

    def stamp(self) -> str:
        """Return a fingerprint that changes when files under this path are added, removed or rewritten."""
        filesystem, path = self._resolve()
        summary = filesystem.getContentSummary(path)
        mtime = filesystem.getFileStatus(path).getModificationTime()
        return f"{self.path}: {summary.getFileCount()} files, {summary.getLength()} bytes, modified {mtime}"

    def write_text(self, text: str) -> None:
        """Write a small text file. Raises if it already exists."""
        filesystem, path = self._resolve()
        stream = filesystem.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        filesystem, path = self._resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = self._java_class("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)

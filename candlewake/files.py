"""Lightweight metadata operations on any Hadoop-compatible file system."""

import uuid
from pathlib import Path

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
        return self._path.toString()

    def uri(self) -> str:
        """Return the absolute path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    def opens_unicode_names(self) -> bool:
        """Return False for a local folder if the JVM's locale makes it silently skip non-ASCII file names."""
        encoding = getattr(self._spark._jvm, "java.lang.System").getProperty(
            "sun.jnu.encoding"
        )
        return encoding == "UTF-8" or self._path.toUri().getScheme() != "file"

    def require_readable_names(self) -> None:
        """Raise RuntimeError if this folder contains a file name that the JVM would skip."""
        if self.opens_unicode_names():
            return
        for path in Path(self._path.toUri().getPath()).rglob("*"):
            if not path.name.isascii():
                raise RuntimeError(f"Spark must run in a UTF-8 locale to read {path}")

    def list_names(self, pattern: str = "*") -> list[str]:
        """List the names in this folder that match a glob pattern. Filtering happens in the JVM."""
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path, glob_filter)
        ]

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        self._fs.rename(self._path, target._path)


class OwnedFolder(SharedPath):
    """A uniquely named folder created by this process. The library only deletes folders of this type."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

"""Read and write small control files on any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a shared disk. File names are relative to the folder."""

    def __init__(self, spark: SparkSession | SparkContext, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._fs.makeQualified(self._resolve("")).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._resolve("")).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or folder exists."""
        return self._fs.exists(self._resolve(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List a subfolder's entry names in sorted order, excluding hidden entries that Spark ignores."""
        if not self.exists(subfolder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._resolve(subfolder))
        )
        return sorted(
            name
            for name in names
            if not name.startswith("." if "=" in name else (".", "_"))
        )

    def count(self, subfolder: str, pattern: str) -> int:
        """Count the files in a subfolder that match a glob pattern, without fetching their names."""
        return len(self._fs.globStatus(self._resolve(f"{subfolder}/{pattern}")))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a UTF-8 file with the same guarantees as :meth:`write_bytes`."""
        self.write_bytes(name, text.encode("utf-8"))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        target_path = self._resolve(name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self / name)

    def _resolve(self, name: str) -> JavaObject:
        return self._hadoop_path(self / name)


class TemporaryFolder(Folder):
    """A uniquely named temporary folder. This library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession | SparkContext, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._resolve(""), True)

    def remove_at_exit(self) -> None:
        """Create the folder now and delete it when the application exits."""
        self._fs.mkdirs(self._resolve(""))
        self._fs.deleteOnExit(self._resolve(""))

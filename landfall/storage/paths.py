"""Lightweight metadata operations on any file system that Spark can access."""

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory, identified by a local path or a Hadoop-compatible URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self.uri}/{name}")

    def handles(self):
        """Return the underlying Hadoop `FileSystem` and `Path` objects."""
        sc = self._spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        filesystem, path = self.handles()
        return filesystem.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        filesystem, path = self.handles()
        return filesystem.exists(path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        filesystem, path = self.handles()
        if not filesystem.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        filesystem, path = self.handles()
        if not filesystem.exists(path):
            raise FileNotFoundError(self.uri)
        return filesystem.getContentSummary(path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file, or return an empty string if it does not exist."""
        return self.read_bytes().decode() if self.exists() else ""

    def read_bytes(self) -> bytes:
        """Read a small file as bytes."""
        filesystem, path = self.handles()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file."""
        filesystem, path = self.handles()
        stream = filesystem.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "StoragePath") -> None:
        """Move this file or directory to `target`, which must not exist."""
        filesystem, path = self.handles()
        _, destination = target.handles()
        filesystem.mkdirs(destination.getParent())
        if filesystem.exists(destination) or not filesystem.rename(path, destination):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

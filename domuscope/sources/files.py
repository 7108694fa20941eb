"""Small-file I/O through the Hadoop FileSystem API, so that any cluster path works."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._location).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(self._location)
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._location).getLength()

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def first_line(self) -> bytes:
        """Read the bytes before the first line feed, decompressing only as much as needed."""
        hadoop = self.spark._jvm.org.apache.hadoop
        codec = hadoop.io.compress.CompressionCodecFactory(
            self._system.getConf()
        ).getCodec(self._location)
        stream = self._system.open(self._location)
        line = hadoop.io.Text()
        try:
            stream = codec.createInputStream(stream) if codec else stream
            hadoop.util.LineReader(stream, b"\n").readLine(line)
            return bytes(line.copyBytes())
        finally:
            stream.close()

    def create_file(self, content: bytes = b"") -> None:
        """Write a new file, creating parent folders as needed. Fail if the file already exists."""
        stream = self._system.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()


class ManagedTempFolder(SharedPath):
    """A uniquely named temporary folder, the only kind of path this library deletes.

    It is deleted when :meth:`discard` is called or when the application exits.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

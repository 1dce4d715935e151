"""Small-file operations on any file system Spark is configured to use."""

import copy
import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the qualified Hadoop Path and FileSystem via the JVM, as PySpark has no file API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system.makeQualified(hadoop_path), file_system


class Location:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path, self._fs = _resolve_hadoop_path(spark, path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def modified(self) -> int:
        """Return the file's last modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def set_modified(self, epoch_millis: int) -> None:
        self._fs.setTimes(self._path, epoch_millis, -1)


class TemporaryFolder:
    """A randomly named directory under `parent_dir`, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir}/changeflow-{uuid.uuid4().hex}"
        self._path, self._fs = _resolve_hadoop_path(spark, self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately instead of on exit."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

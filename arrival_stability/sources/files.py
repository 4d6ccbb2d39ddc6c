"""Basic file operations through the Hadoop FileSystem API, using the same file system as Spark for each path."""

from __future__ import annotations

from pyspark.sql import SparkSession

# By default, a streaming file source ignores files more than a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


class SharedPath:
    """A file or folder on local disk, HDFS or an object store. Intended for marker files, not bulk data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme, as reported by Spark's file readers."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def children(self) -> dict[str, float]:
        """Map each entry name in the folder to its modification time in epoch seconds."""
        if not self.exists():
            return {}
        statuses = self._system.listStatus(self._path)
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def matches(self, prefix: str) -> list[str]:
        """List the entry names that start with `prefix` (no glob characters). Filtering happens in the JVM."""
        if not self.exists():
            return []
        glob_filter = self._jvm.org.apache.hadoop.fs.GlobFilter(f"{prefix}*")
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path, glob_filter)
        ]

    def read_text(self) -> str:
        """Return the file's text, or an empty string if the file does not exist."""
        if not self.exists():
            return ""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, path: str) -> None:
        if not self._system.rename(
            self._path, self._jvm.org.apache.hadoop.fs.Path(path)
        ):
            raise OSError(f"Could not move {self.uri} to {path}.")

    def remove(self) -> None:
        """Delete the path recursively. Only use this on a uniquely named path that the caller has just created."""
        self._system.delete(self._path, True)

"""File operations that Spark's readers and writers do not provide.

These use the session's Hadoop FileSystem API, so they work on any location Spark can access,
with the same credentials.
"""

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def any_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob ``pattern``."""
        return bool(self._system.globStatus(self._path(pattern)))

    def names_in(self, directory: str) -> list[str]:
        """List the entry names directly under ``directory``, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        ]

    def describe(self, uri: str) -> tuple[str, int]:
        """Return the decoded path and modification time (epoch milliseconds) for a percent-encoded ``uri``."""
        status = self._system.getFileStatus(
            self._path(getattr(self._jvm, "java.net.URI")(uri))
        )
        return status.getPath().toString(), status.getModificationTime()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def create_temporary_folder(self, path: str) -> None:
        """Create a directory that is deleted when the application exits. The path must not already exist."""
        directory = self._path(path)
        if self._system.exists(directory):
            raise FileExistsError(path)
        self._system.mkdirs(directory)
        self._system.deleteOnExit(directory)

    def remove_folder(self, path: str) -> None:
        self._system.delete(self._path(path), True)

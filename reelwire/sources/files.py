"""Folder operations on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._make_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._make_path(self._root, name)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self._fs.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        ]

    def empty_files(self) -> list[str]:
        """Return the names of the folder's zero-byte files, which Spark's readers skip."""
        empty_entries = [
            entry for entry in self._fs.listStatus(self._root) if not entry.getLen()
        ]
        return [entry.getPath().getName() for entry in empty_entries if entry.isFile()]

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._fs.makeQualified(self._root).depth()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file, failing if the file already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, old_name: str, new_name: str) -> None:
        if not self._fs.rename(self._child(old_name), self._child(new_name)):
            raise OSError(f"could not rename {old_name} to {new_name} in {self.path}")

    def make_temporary(self, name: str) -> None:
        """Create a subfolder that is deleted when the application exits."""
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))

    def remove_own(self, name: str) -> None:
        """Recursively delete a subfolder. The caller must have named and written it in this run."""
        self._fs.delete(self._child(name), True)

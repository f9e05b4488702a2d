"""Access to small control files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """Reads and writes table metadata and load markers. Paths are relative to the folder.

    This class never handles row data or deletes files.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        root = self._new_path(str(location))
        self._system = root.getFileSystem(self._settings)
        self.location: str = self._system.makeQualified(root).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path."""
        return f"{self.location}/{path}"

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        return (
            self.exists(path) and self._system.getFileStatus(self._path(path)).isFile()
        )

    def touched_at(self, path: str) -> int | None:
        """Return a marker file's modification time in milliseconds, or None if it is missing or not empty."""
        status = (
            self._system.getFileStatus(self._path(path)) if self.exists(path) else None
        )
        return status.getModificationTime() if status and not status.getLen() else None

    def subfolders(self) -> list[str]:
        """Return the names of the immediate subdirectories."""
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(""))
            if entry.isDirectory()
        ]

    def file_count(self, path: str) -> int:
        """Count all files under a directory recursively, including hidden files."""
        return self._system.getContentSummary(self._path(path)).getFileCount()

    def first_match(self, pattern: str) -> str | None:
        """Return the first name in sorted order that matches a glob pattern, or None if nothing matches."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[0].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode(errors="replace")
        finally:
            stream.close()

    def touch(self, path: str) -> None:
        """Create an empty file, overwriting any existing one to update its modification time."""
        self._system.create(self._path(path), True).close()

    def write_text(self, path: str, text: str) -> None:
        """Write UTF-8 text to a hidden temporary file and rename it, so the target is never partially written."""
        parent, _, name = path.rpartition("/")
        temp_path = self._path(f"{parent}/.{name}.{uuid.uuid4().hex}")
        target_path = self._path(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, target_path):
            rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
            file_context = self._hadoop.FileContext.getFileContext(
                target_path.toUri(), self._settings
            )
            file_context.rename(temp_path, target_path, rename_options)

    def _path(self, path: str):
        return self._new_path(self.uri(path))

"""File system operations that Spark's readers and writers do not provide."""

import re
import uuid
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file in a directory listing; `root + name` is its full path."""

    root: str
    name: str
    size: int
    modified_at: datetime


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API for any file system the session can access."""

    def __init__(self, spark: SparkSession):
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted names of the directory's entries."""
        fs, hadoop_path = self._locate(directory)
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def walk(self, source: str) -> list[FileEntry]:
        """Recursively list the files at a path or glob; raise `FileNotFoundError` if nothing matches.

        Names are relative to `source` if it is a directory, otherwise to the parent of the file or of
        the first path segment containing a wildcard.
        """
        fs, hadoop_path = self._locate(source)
        matches = (
            [fs.getFileStatus(hadoop_path)]
            if fs.exists(hadoop_path)
            else fs.globStatus(hadoop_path)
        )
        if not matches:
            raise FileNotFoundError(f"No such source: {source}")
        uri = fs.makeQualified(hadoop_path).toString()
        if fs.isDirectory(hadoop_path):
            root = uri.rstrip("/") + "/"
        else:
            root = (
                uri if fs.exists(hadoop_path) else re.split(r"[*?\[{]", uri)[0]
            ).rpartition("/")[0] + "/"
        pending, entries = list(matches), []
        while pending:
            status = pending.pop()
            if status.isDirectory():
                pending += fs.listStatus(status.getPath())
            else:
                modified_at = datetime(1970, 1, 1) + timedelta(
                    milliseconds=status.getModificationTime()
                )
                name = status.getPath().toString().removeprefix(root)
                entries.append(FileEntry(root, name, status.getLen(), modified_at))
        return sorted(entries)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, directory: str) -> None:
        fs, hadoop_path = self._locate(directory)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file; raise `FileExistsError` if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
        fs, hadoop_path = self._locate(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename without overwriting; raise `FileExistsError` if the target already exists."""
        fs, hadoop_path = self._locate(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._path_class(target)):
            error_class = FileExistsError if self.exists(target) else OSError
            raise error_class(f"Cannot move {source} to {target}")

    def remove(self, directory: str) -> None:
        """Recursively delete a directory. Use only on uniquely named directories the caller has just written."""
        fs, hadoop_path = self._locate(directory)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self, directory: str) -> None:
        """Like `remove`, but deferred until the application exits."""
        fs, hadoop_path = self._locate(directory)
        fs.deleteOnExit(hadoop_path)

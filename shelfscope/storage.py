"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on any file system the session is configured for."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def matching_names(self) -> list[str]:
        """Return the sorted names of the files and directories matching this path as a glob."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.globStatus(self._path) or []
        )

    def count_matches(self) -> int:
        return len(self._fs.globStatus(self._path) or [])

    def matching_sizes(self) -> list[int]:
        """Return the sizes in bytes of the files matching this path as a glob."""
        return [status.getLen() for status in self._fs.globStatus(self._path) or []]

    def read_note(self) -> Any:
        """Parse the JSON written by `write_note`. Return None if it is missing or truncated."""
        try:
            return json.loads(self.read_text())
        except json.JSONDecodeError:
            return None

    def write_note(self, content: dict | list) -> None:
        self.write_text(json.dumps(content))

    def read_text(self) -> str:
        """Return the contents of a small file, or '' if it does not exist."""
        if not self.exists():
            return ""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        with closing(self._fs.create(self._path)) as stream:
            stream.write(content)

    def rename(self, target: str) -> None:
        destination = self._new_path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path, destination):
            raise OSError(f"could not rename {self._path} to {target}")

    def delete(self) -> None:
        """Delete the path recursively. Use only for scratch directories created in the same run."""
        self._fs.delete(self._path, True)

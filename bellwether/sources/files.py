"""Small-file and folder access through the session's Hadoop file systems, for metadata only."""

import os
import uuid
from contextlib import suppress

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that Spark can write to. Names are paths relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(hadoop_path)
        self.path = self._root.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _resolve(self, name: str):
        return self._new_path(self / name)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._resolve(pattern)) or []

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(self / "")

    @property
    def uri(self) -> str:
        return self._root.toUri().toASCIIString()

    @property
    def plain_path(self) -> str:
        """The path without scheme and host."""
        return self._root.toUri().getPath()

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def size(self, name: str) -> int:
        """Return the size of a file or folder in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._resolve(name)).getLength()
            if self.exists(name)
            else 0
        )

    def subfolders(self, pattern: str) -> list[str]:
        return [
            self._relative(status)
            for status in self._matches(pattern)
            if status.isDirectory()
        ]

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching the glob pattern, or None."""
        matches = self._matches(pattern)
        return self._relative(matches[len(matches) - 1]) if len(matches) else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a text file. Return False if it already exists."""
        target = self._resolve(name)
        temp_path = self._new_path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        published = self._claim(temp_path, target)
        self._fs.delete(temp_path, False)
        return published

    def _claim(self, temp_path, target) -> bool:
        # An HDFS rename fails if the target exists. A local rename would overwrite it, so use a hard link, which won't.
        if self._fs.getUri().getScheme() == "file":
            with suppress(OSError):
                os.link(temp_path.toUri().getPath(), target.toUri().getPath())
                return True
        return not self._fs.exists(target) and self._fs.rename(temp_path, target)

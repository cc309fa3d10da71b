"""Read and write small files on any file system that Spark is configured to access."""

from __future__ import annotations

import re
from threading import Lock
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# An HDFS rename fails if the destination exists, but a local rename overwrites it, so serialize renames.
_RENAME_LOCK = Lock()


class HadoopFileSystem:
    """A thin wrapper for the Hadoop file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path."""
        fs, hadoop_path = self.locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
        fs, hadoop_path = self.locate(directory)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(status.getPath().getName() for status in statuses)

    def greatest(self, directory: str, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob, or None. Only that name is fetched from the JVM."""
        fs, glob_path = self.locate(
            re.sub(r"([][{}*?\\])", r"\\\1", directory) + f"/{pattern}"
        )
        sorted_statuses = fs.globStatus(glob_path)
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def entries(self, directory: str) -> list[str]:
        """Return the entry paths in a directory, or an empty list if it doesn't exist."""
        return [f"{directory}/{name}" for name in self.names(directory)]

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str, drafts: str) -> None:
        """Create a new file atomically by writing a temporary file in the ``drafts`` directory and renaming it."""
        fs, hadoop_path = self.locate(path)
        temp_path = self._new_path(f"{drafts}/draft-{uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        fs.mkdirs(hadoop_path.getParent())
        with _RENAME_LOCK:
            if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
                raise FileExistsError(
                    f"{path} was written by someone else in the meantime"
                )

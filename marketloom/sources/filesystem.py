"""List and rename paths on any Hadoop-compatible file system through Spark's Hadoop client."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STAGING_PREFIX = "_staging-"


class FileSystem:
    """Client for the file system containing ``root``. Handles metadata only, never file contents."""

    def __init__(self, spark: SparkSession, root: str):
        self._context = spark.sparkContext
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop_class("Path")
        self._client = self._path(root).getFileSystem(self._configuration)

    def _hadoop_class(self, name: str):
        return getattr(self._context._jvm, f"org.apache.hadoop.fs.{name}")

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._client.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._client.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._client.isDirectory(self._path(path))

    def has_entries(self, folder: str) -> bool:
        path = self._path(folder)
        return (
            self._client.exists(path)
            and self._client.listStatusIterator(path).hasNext()
        )

    def names(self, folder: str) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. Empty if the folder is missing."""
        path = self._path(folder)
        if not self._client.exists(path):
            return []
        names = (status.getPath().getName() for status in self._client.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def folders(self, parent: str) -> list[str]:
        """List subfolder paths, including hidden ones. Empty if ``parent`` is missing."""
        path = self._path(parent)
        statuses = self._client.listStatus(path) if self._client.exists(path) else []
        return sorted(
            f"{parent}/{status.getPath().getName()}"
            for status in statuses
            if status.isDirectory()
        )

    def staging_folders(self, parent: str) -> list[str]:
        """List the staging folders in ``parent``, from in-progress writes or crashed applications."""
        return [
            folder
            for folder in self.folders(parent)
            if folder.startswith(f"{parent}/{_STAGING_PREFIX}")
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._client.getContentSummary(self._path(path)).getLength()

    def make_folder(self, folder: str) -> None:
        self._client.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Atomically rename a file or folder. The target must not exist."""
        target_path = self._path(target)
        if self._client.exists(target_path):
            raise FileExistsError(target)
        if not self._client.rename(self._path(source), target_path):
            raise OSError(f"could not rename {source} to {target}")

    def rename_over(self, source: str, target: str) -> None:
        """Atomically rename a file, overwriting the file ``target``."""
        if self.is_folder(target):
            raise IsADirectoryError(target)
        rename_enum = self._hadoop_class("Options$Rename")
        options = self._context._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop_class("FileContext").getFileContext(
            self._client.getUri(), self._configuration
        )
        file_context.rename(self._path(source), self._path(target), options)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden folder path in ``parent``. The folder and its contents are deleted on exit."""
        folder = f"{parent}/{_STAGING_PREFIX}{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            self._client.delete(self._path(folder), True)

    def publish(self, staged_path: str, target: str) -> Callable[[], None]:
        """Rename a folder written by this run, and return a callback for deleting it once it is obsolete."""
        self.rename(staged_path, target)
        return lambda: self._client.delete(self._path(target), True)

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a folder in ``parent`` that is deleted when the application exits."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._client.deleteOnExit(self._path(folder))
        return folder

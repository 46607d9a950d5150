"""A versioned Parquet table whose writes are staged, then published with a single folder rename."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketloom.frames import create_literal_df
from marketloom.sources.filesystem import FileSystem

_VERSION_PATTERN = re.compile(r"v(\d{9})")
_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")

REWRITE = "rewrite"
MAX_RETAINED_VERSIONS = 20


def validate_batch_name(batch: str) -> str:
    """Validate and return a batch name. It becomes a folder name, so Spark must be able to read it as one."""
    if not _BATCH_NAME_PATTERN.fullmatch(batch):
        raise ValueError(
            f"{batch!r} must start with a letter or digit and hold only those and '_.-'"
        )
    return batch


class StoredTable:
    """A Parquet table stored under ``<path>/<version>/<batch>/``; the highest version is current.

    An append moves a completed batch into the current version and a replace publishes the next version,
    so writes are atomic for readers and a job may read the table that it is overwriting. A batch's
    folder also serves as its commit marker, which makes repeated writes idempotent.
    Older versions are retained for active readers. Assumes a single writer at a time.

    ``base`` provides the table's initial rows, which are read in place and never copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        base: DataFrame | None = None,
    ):
        self._spark = spark
        self._files = FileSystem(spark, path)
        self._schema = schema
        self._base = base
        self._own_folders: dict[str, Callable[[], None]] = {}
        self._creating = threading.Lock()
        self.path = path

    def _versions(self) -> list[int]:
        return [
            int(match[1])
            for match in map(_VERSION_PATTERN.fullmatch, self._files.names(self.path))
            if match
        ]

    def _version(self) -> int:
        return max(self._versions(), default=0)

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:09d}"

    def location(self) -> str:
        """Return the current version's folder, creating it if the table is new."""
        folder = self._folder(self._version())
        with self._creating:
            if not self._files.exists(folder):
                self._publish_empty(folder)
        return folder

    def _publish(self, staged_path: str, folder: str) -> None:
        self._own_folders[folder] = self._files.publish(staged_path, folder)

    def _publish_empty(self, folder: str) -> None:
        with self._files.staging_folder(self.path) as staged_path:
            self._files.make_folder(staged_path)
            self._publish(staged_path, folder)

    def superseded_folders(self) -> list[str]:
        """Return the folders of all versions older than the current one."""
        return [self._folder(version) for version in self._versions()[:-1]]

    def batches(self) -> list[str]:
        """Return the sorted batch names in the current version."""
        return self._files.names(self._folder(self._version()))

    def holds(self, batch: str) -> bool:
        return self._files.exists(
            f"{self._folder(self._version())}/{validate_batch_name(batch)}"
        )

    def read(self, without: str | None = None) -> DataFrame:
        """Read a snapshot of the table, excluding the batch ``without``. Later writes are not visible in it."""
        version = self._version()
        folder = self._folder(version)
        if without and self.holds(without):
            folders = [
                f"{folder}/{batch}" for batch in self.batches() if batch != without
            ]
        else:
            folders = [folder] if self._files.has_entries(folder) else []
        if version or self._base is None:
            return self._read_folders(folders)
        return (
            self._base.unionByName(self._read_folders(folders))
            if folders
            else self._base
        )

    def read_batches(self, batches: Sequence[str]) -> DataFrame:
        """Read only the given batches."""
        folder = self._folder(self._version())
        return self._read_folders([f"{folder}/{batch}" for batch in batches])

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self._spark, [], self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def append(self, df: DataFrame, batch: str) -> None:
        """Append ``df`` unless the table already contains a batch with this name."""
        if self.holds(batch):
            return
        with self._files.staging_folder(self.path) as staged_path:
            df.write.parquet(staged_path)
            self.append_staged(staged_path, batch)

    def replace(self, df: DataFrame, batch: str = REWRITE) -> None:
        """Overwrite the table with ``df``."""
        with self._files.staging_folder(self.path) as staged_path:
            df.write.parquet(staged_path)
            self.replace_staged(staged_path, batch)

    def append_staged(self, staged_path: str, batch: str) -> None:
        """Move a folder of fully written Parquet files into the table."""
        self._publish(staged_path, f"{self.location()}/{validate_batch_name(batch)}")

    def replace_staged(self, staged_path: str, batch: str = REWRITE) -> None:
        """Overwrite the table with a folder of fully written Parquet files."""
        with self._files.staging_folder(self.path) as version_path:
            self._files.make_folder(version_path)
            self._files.rename(
                staged_path, f"{version_path}/{validate_batch_name(batch)}"
            )
            self._publish(version_path, self._folder(self._version() + 1))

    def _discard_own(self, folders: Iterable[str]) -> None:
        for folder in folders:
            if delete_folder := self._own_folders.pop(folder, None):
                delete_folder()

    def discard_own_versions(self, keep: int = MAX_RETAINED_VERSIONS) -> None:
        """Delete versions older than the latest ``keep``, but only those published by this instance."""
        self._discard_own(map(self._folder, self._versions()[: -max(keep, 1)]))

    def discard_own_batches(self, batches: Sequence[str]) -> None:
        """Delete the given batches, but only those appended by this instance."""
        folder = self._folder(self._version())
        self._discard_own(f"{folder}/{batch}" for batch in batches)

    def truncate(self) -> None:
        """Publish a new, empty version."""
        self._publish_empty(self._folder(self._version() + 1))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()

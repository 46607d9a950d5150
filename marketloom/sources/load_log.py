"""Track the batches loaded since a warehouse was last truncated, independently of table versions."""

from __future__ import annotations

from collections.abc import Iterable

from marketloom.model import Table
from marketloom.sources.filesystem import FileSystem


class LoadLog:
    """Marker folders ``<epoch>/<table>/<batch>``. An epoch is numbered and named after the load that started it."""

    def __init__(self, fs: FileSystem, folder: str):
        self._files = fs
        self._folder = folder

    def _era(self) -> str:
        return max(self._files.names(self._folder), default=f"{0:09d}")

    def begun_by(self) -> str:
        """Return the id of the load that last truncated the warehouse, or an empty string if there is none."""
        return self._era().partition("-")[2]

    def begin_era(self, load_id: str | None) -> None:
        epoch_no = int(self._era().partition("-")[0]) + 1
        self._files.make_folder(f"{self._folder}/{epoch_no:09d}-{load_id or ''}")

    def record(self, table: Table, batches: Iterable[str]) -> None:
        folder = f"{self._folder}/{self._era()}/{table.name}"
        for batch in batches:
            self._files.make_folder(f"{folder}/{batch}")

    def has(self, table: Table, batch: str) -> bool:
        return self._files.exists(f"{self._folder}/{self._era()}/{table.name}/{batch}")

"""A commit log stored as a directory of numbered JSON entries. The latest entry holds the current state."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from playframe.errors import ConcurrentWriteError
from playframe.sources.files import StoragePath


@dataclass(frozen=True)
class CommitLog:
    """An append-only log. Entries are immutable and written atomically, so adding one is a commit."""

    spark: SparkSession
    path: str

    def latest(self) -> tuple[int, dict]:
        """Return the latest version number and its entry, or ``(0, {})`` if the log is empty."""
        # Versions are contiguous, so exponential search finds the latest with few existence checks.
        version, step = 0, 1
        while step:
            version, step = (
                (version + step, step * 2)
                if self._file(version + step).exists()
                else (version, step // 2)
            )
        return version, json.loads(self._file(version).read_text()) if version else {}

    def add(self, version: int, entry: dict) -> None:
        """Commit ``entry`` as ``version``, which must follow the last version read.

        Raises ``ConcurrentWriteError`` if another job committed that version first.
        """
        try:
            self._file(version).create(json.dumps(entry, indent=1))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} already has an entry {version}"
            ) from error

    def _file(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{version:010d}.json")

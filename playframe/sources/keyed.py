"""A versioned merge-on-read table for small, frequent upserts.

An upsert appends new rows for the affected keys without rewriting existing files. Reads take each key's rows from
the latest write containing that key. A partition is compacted only after it has accumulated many writes.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playframe.operators.columns import named, with_columns
from playframe.operators.joins import semi_join, lookup_join
from playframe.sources.versioned import VersionedTable


@dataclass(frozen=True)
class KeyedTable:
    """A table backed by ``files`` whose upserts replace all rows for a key. ``keys`` must determine the partition."""

    files: VersionedTable
    keys: Sequence[str]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        return self._resolved(partitions).drop("_version")

    def rows_for(self, changes: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``changes``, which must have the table's columns."""
        if self.files.current() is None:
            return changes.limit(0)
        return semi_join(self.read(self.files.parts_of(changes)), changes, self.keys)

    def upsert(self, df: DataFrame, metadata: dict | None = None) -> None:
        """Commit ``df``, replacing all existing rows with matching keys."""
        version = self.files.current()
        versioned_df = with_columns(
            df, _version=f"{version.number + 1 if version else 1}L"
        )
        self.files.append(self._gathered(versioned_df), metadata)

    def compact(self, max_writes: int = 1) -> list[str]:
        """Rewrite partitions with more than ``max_writes`` writes, dropping stale rows. Returns those partitions."""
        version = self.files.written_version()
        partitions = [
            partition
            for partition, writes in version.parts.items()
            if len(writes) > max_writes
        ]
        if partitions:
            self.files.replace(
                self._gathered(self._resolved(partitions)), partitions, version.notes
            )
        return partitions

    def _resolved(self, partitions: Collection[str] | None) -> DataFrame:
        version = self.files.written_version()
        writes = {
            name: ids
            for name, ids in version.parts.items()
            if partitions is None or name in partitions
        }
        deltas = self.files.read_writes(
            version, {name: ids[1:] for name, ids in writes.items()}
        )
        latest_versions = deltas.groupBy(*self.keys).agg(
            *named(_newest="max(_version)")
        )
        df = lookup_join(
            self.files.read_writes(version, writes),
            latest_versions,
            self.keys,
            nulls_match=True,
        )
        return df.filter("_newest IS NULL OR _version = _newest").drop("_newest")

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition so tasks do not each write a file to every partition. Large partitions are split."""
        return (
            with_columns(df, _part=self.files.part_by)
            .hint("rebalance", "_part")
            .drop("_part")
        )

"""Versioned Parquet tables with atomic commits.

Overwriting a folder exposes partial writes to readers and loses the old data if the job fails. Instead, every
write goes to new folders, and a small manifest, written last, lists the folders that make up the table::

    <path>/_versions/0000000002.json
    <path>/parquet/<write id>/part=2023/...

Partitions unaffected by a write are carried over by reference. Files are never modified or deleted.
"""

import math
import uuid
from collections.abc import Collection
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playframe.operators.columns import set_dataset_description, empty_table, named
from playframe.session import run_concurrently
from playframe.sources.files import StoragePath
from playframe.sources.journal import CommitLog

NULL_PARTITION = "none"


def part_name(value: int | None) -> str:
    """Return the partition name for a value of the table's ``part_by`` expression."""
    return NULL_PARTITION if value is None else str(value)


def parse_partition_value(name: str) -> int | None:
    """Parse a partition name into its value. The inverse of ``part_name``."""
    return None if name == NULL_PARTITION else int(name)


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table.

    ``parts`` maps each partition name to the ids of the writes containing its data. ``stamps`` maps it to the id
    of the last write that changed its rows, and is unaffected by compaction.
    """

    number: int
    description: str
    schema: dict
    parts: dict[str, list[str]]
    stamps: dict[str, str]
    notes: dict


_EMPTY_VERSION = TableVersion(0, "", {}, {}, {}, {})


def _generate_write_id(base_version: TableVersion) -> str:
    return f"{base_version.number + 1:010d}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class VersionedTable:
    """A table at ``path``, partitioned by the integer SQL expression ``part_by``.

    Supports one writer at a time and any number of concurrent readers.
    """

    spark: SparkSession
    path: str
    description: str
    part_by: str = "0"

    def current(self) -> TableVersion | None:
        """Return the latest version, or None before the first write."""
        _, manifest = self._manifests.latest()
        return TableVersion(**manifest) if manifest else None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally limited to ``partitions``. Later writes do not affect the result."""
        version = self.written_version()
        selected = {
            part: write_ids
            for part, write_ids in version.parts.items()
            if partitions is None or part in partitions
        }
        return self.read_writes(version, selected)

    def written_version(self) -> TableVersion:
        """Return the latest version, or raise ``FileNotFoundError`` if there is none."""
        if version := self.current():
            return version
        raise FileNotFoundError(f"nothing has been written to {self.path}")

    def read_writes(
        self, version: TableVersion, writes_by_partition: dict[str, list[str]]
    ) -> DataFrame:
        """Read the given writes of each partition using the schema of ``version``."""
        schema = StructType.fromJson(version.schema)
        folders = self._folders(writes_by_partition)
        if not folders:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        return [
            part_name(value)
            for (value,) in df.selectExpr(self.part_by).distinct().collect()
        ]

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        notes: dict | None = None,
        files_by: str | None = None,
    ) -> TableVersion:
        """Atomically overwrite the whole table, or only the given partitions, with ``df``.

        A listed partition with no rows in ``df`` is emptied. ``notes`` is stored as commit metadata. Each value of
        the ``files_by`` expression is written to separate files, so readers that filter on it can skip files.
        """
        base_version = self.current() or _EMPTY_VERSION
        write_id, written = self._write(df, base_version, files_by)
        if partitions is not None and (unexpected := set(written) - set(partitions)):
            raise ValueError(
                f"rows fall into parts that are not being replaced: {sorted(unexpected)}"
            )
        unchanged = {
            part: ids
            for part, ids in base_version.parts.items()
            if partitions is not None and part not in partitions
        }
        all_partitions = unchanged | {part: [write_id] for part in written}
        return self._commit(
            base_version,
            df,
            all_partitions,
            dict.fromkeys(written, write_id),
            notes or {},
        )

    def append(self, df: DataFrame, notes: dict | None = None) -> TableVersion:
        """Atomically append ``df`` to the table."""
        base_version = self.current() or _EMPTY_VERSION
        write_id, written = self._write(df, base_version)
        all_partitions = base_version.parts | {
            part: [*base_version.parts.get(part, []), write_id] for part in written
        }
        return self._commit(
            base_version,
            df,
            all_partitions,
            dict.fromkeys(written, write_id),
            notes or {},
        )

    def compact(self, target_bytes: int) -> list[str]:
        """Compact partitions whose two smallest files total at most ``target_bytes``, and return their names."""
        base_version = self.written_version()
        compacted_dfs = {
            part: self.read([part]).coalesce(
                min(math.ceil(sum(sizes) / target_bytes), len(sizes) - 1)
            )
            for part, sizes in self.file_sizes().items()
            if len(sizes) > 1 and sum(sorted(sizes)[:2]) <= target_bytes
        }
        if compacted_dfs:
            # Write each partition directly to its folder. A partitioned write would make each task sort its rows.
            write_id = _generate_write_id(base_version)
            new_writes = {part: [write_id] for part in compacted_dfs}
            targets = zip(compacted_dfs.values(), self._folders(new_writes))
            run_concurrently(
                *(partial(df.write.parquet, folder) for df, folder in targets)
            )
            self._commit(
                base_version,
                self.read([]),
                base_version.parts | new_writes,
                {},
                base_version.notes,
            )
        return sorted(compacted_dfs)

    def file_sizes(self) -> dict[str, list[int]]:
        """Return the size in bytes of each data file, grouped by partition."""
        return {
            part: [
                size
                for path in self._folders({part: write_ids})
                for size in StoragePath(self.spark, path).data_sizes()
            ]
            for part, write_ids in self.written_version().parts.items()
        }

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the latest version, which a retention policy may delete between runs."""
        root = f"{self.path}/parquet"
        active_folders = set(self._folders((self.current() or _EMPTY_VERSION).parts))
        return [
            folder
            for write_id in StoragePath(self.spark, root).names()
            for part in StoragePath(self.spark, f"{root}/{write_id}").partitions("part")
            if (folder := f"{root}/{write_id}/part={part}") not in active_folders
        ]

    @property
    def _manifests(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_versions")

    def _folders(self, writes: dict[str, list[str]]) -> list[str]:
        return [
            f"{self.path}/parquet/{write_id}/part={part}"
            for part, ids in writes.items()
            for write_id in ids
        ]

    def _write(
        self, df: DataFrame, base_version: TableVersion, files_by: str | None = None
    ) -> tuple[str, list[str]]:
        """Write the next version's data files, and return the write id and the names of the partitions written."""
        write_id = _generate_write_id(base_version)
        partition_exprs = {
            "part": f"coalesce(string({self.part_by}), '{NULL_PARTITION}')"
        } | ({"lot": files_by} if files_by else {})
        output_path = f"{self.path}/parquet/{write_id}"
        output_df = set_dataset_description(df, self.description).select(
            "*", *named(**partition_exprs)
        )
        output_df.write.parquet(output_path, partitionBy=[*partition_exprs])
        return write_id, StoragePath(self.spark, output_path).partitions("part")

    def _commit(
        self,
        base_version: TableVersion,
        df: DataFrame,
        partitions: dict,
        new_stamps: dict,
        notes: dict,
    ) -> TableVersion:
        stamps = {
            part: new_stamps.get(part) or base_version.stamps[part]
            for part in partitions
        }
        schema = set_dataset_description(df, self.description).schema.jsonValue()
        version = TableVersion(
            base_version.number + 1, self.description, schema, partitions, stamps, notes
        )
        self._manifests.add(version.number, asdict(version))
        return version

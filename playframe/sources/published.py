"""Publish outputs to stable paths for consumers that do not use this library.

New files are written to a staging directory next to the target path and then renamed into place, so a failed job
leaves the target unchanged. The previous output is archived under ``_superseded``. The target is briefly missing
between the two renames; on stores that implement rename as a copy, this lasts as long as the copy.
"""

import re
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playframe.operators.columns import set_dataset_description, empty_table, named
from playframe.operators.groups import group_digests
from playframe.session import unsorted_writes
from playframe.sources.csv_files import csv_writer, read_csv
from playframe.sources.files import StoragePath, TemporaryFolder

FORMATS = ("parquet", "csv")

# Readers ignore names that start with an underscore.
_STAMP = "_STAMP"
_SUPERSEDED = "_superseded"


@contextmanager
def replacing(spark: SparkSession, address: str) -> Iterator[str]:
    """Yield a staging path for Spark to write to, which replaces ``address`` if the block succeeds."""
    parent, name = StoragePath(spark, address).parent_and_name()
    with _staging_folder(spark, parent) as staging_dir:
        yield f"{staging_dir}/{name}"
        _swap(spark, f"{staging_dir}/{name}", address, f"{parent}/{_SUPERSEDED}/{name}")


@dataclass(frozen=True)
class PublishedSeasons:
    """A dataset that stores only each season's current rows in ``<path>/<format>/<season>``.

    Each directory has a stamp file with a fingerprint of its contents. The stamp moves with the data files, so a
    job interrupted at any point can determine what remains to be published. Compression settings use Spark's
    codec names and apply only to new files; ``read`` accepts any codec.
    """

    spark: SparkSession
    path: str
    description: str
    schema: StructType
    parquet_compression: str | None = None
    csv_compression: str = "none"

    def address(self, season: int, file_format: str = "parquet") -> str:
        return f"{self.path}/{file_format}/{season}"

    def seasons(self, file_format: str = "parquet") -> list[int]:
        """List the seasons published in the given format."""
        names = StoragePath(self.spark, f"{self.path}/{file_format}").names()
        return sorted(int(name) for name in names if re.fullmatch(r"-?\d+", name))

    def stamps(self) -> dict[int, str | None]:
        """Return each published season's fingerprint, or None for a season whose formats disagree."""
        fingerprints = {}
        for season in {
            season for file_format in FORMATS for season in self.seasons(file_format)
        }:
            files = [
                StoragePath(self.spark, f"{self.address(season, file_format)}/{_STAMP}")
                for file_format in FORMATS
            ]
            distinct_values = {
                file.read_text() if file.exists() else None for file in files
            }
            fingerprints[season] = (
                distinct_values.pop() if len(distinct_values) == 1 else None
            )
        return fingerprints

    def read(
        self, seasons: Collection[int] | None = None, file_format: str = "parquet"
    ) -> DataFrame:
        """Read all or selected published seasons. Consume the result before those seasons are republished."""
        available = [
            season
            for season in self.seasons(file_format)
            if seasons is None or season in seasons
        ]
        paths = [self.address(season, file_format) for season in available]
        if not paths:
            return set_dataset_description(
                empty_table(self.spark, self.schema), self.description
            )
        if file_format == "csv":
            return set_dataset_description(
                read_csv(self.spark, paths, self.schema, line_end="\n"),
                self.description,
            )
        return set_dataset_description(
            self.spark.read.schema(self.schema).parquet(*paths), self.description
        )

    def publish(
        self, rows: DataFrame, fingerprints: Mapping[int, str] | None = None
    ) -> list[int]:
        """Overwrite each season in the ``season`` column of ``rows`` and return the seasons written.

        ``fingerprints`` defaults to a digest of each season's rows. Seasons already published with the same
        fingerprint are skipped, and rows with a null season are never published.
        """
        with _staging_folder(self.spark, self.path) as staging_dir, unsorted_writes(
            self.spark
        ):
            rows = rows.filter("season IS NOT NULL").select(
                *self.schema.names, *named(part="int(season)")
            )
            rows = set_dataset_description(rows, self.description)
            rows.write.parquet(
                f"{staging_dir}/parquet",
                partitionBy="part",
                compression=self.parquet_compression,
            )
            # Read back the staged Parquet files so the plan runs once and both formats get the same rows.
            staged_df = self.spark.read.schema(rows.schema).parquet(
                f"{staging_dir}/parquet"
            )
            new_fingerprints = fingerprints or group_digests(staged_df, "part")
            current_fingerprints = self.stamps()
            seasons = sorted(
                map(
                    int,
                    StoragePath(self.spark, f"{staging_dir}/parquet").partitions(
                        "part"
                    ),
                )
            )
            changed = [
                season
                for season in seasons
                if new_fingerprints[season] != current_fingerprints.get(season)
            ]
            if changed:
                writer = csv_writer(staged_df.filter(staged_df.part.isin(changed)))
                writer.save(
                    f"{staging_dir}/csv",
                    partitionBy="part",
                    compression=self.csv_compression,
                )
            for season in changed:
                for file_format in FORMATS:
                    partition_dir = f"{staging_dir}/{file_format}/part={season}"
                    StoragePath(self.spark, f"{partition_dir}/{_STAMP}").create(
                        new_fingerprints[season]
                    )
                    self._swap(partition_dir, season, file_format)
        return changed

    def withdraw(self, seasons: Collection[int]) -> None:
        """Unpublish the given seasons by archiving their directories."""
        for season in seasons:
            for file_format in FORMATS:
                self._swap(None, season, file_format)

    def superseded_folders(self) -> list[str]:
        """List archived output directories, which a retention policy may delete."""
        archive_dir = f"{self.path}/{_SUPERSEDED}"
        return [
            f"{archive_dir}/{name}"
            for name in StoragePath(self.spark, archive_dir).names()
        ]

    def _swap(self, staged: str | None, season: int, file_format: str) -> None:
        archive_prefix = f"{self.path}/{_SUPERSEDED}/{file_format}-{season}"
        _swap(self.spark, staged, self.address(season, file_format), archive_prefix)


@contextmanager
def _staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    temp_dir = TemporaryFolder(spark, parent, "staging")
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def _swap(spark: SparkSession, staged: str | None, address: str, kept_as: str) -> None:
    """Archive any previous output at ``address``, then move ``staged`` there if given, rolling back on failure.

    Raises ``FileExistsError`` if ``address`` contains something other than a previous output.
    """
    target = StoragePath(spark, address)
    archive_path = f"{kept_as}-{uuid.uuid4().hex[:12]}"
    if (names := target.names()) and {_STAMP, "_SUCCESS"}.isdisjoint(names):
        raise FileExistsError(f"{address} holds something other than an earlier output")
    if target_existed := target.exists():
        target.move_to(archive_path)
    try:
        if staged:
            StoragePath(spark, staged).move_to(address)
    except Exception:
        if target_existed:
            StoragePath(spark, archive_path).move_to(address)
        raise

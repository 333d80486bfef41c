"""Tables maintained by the batch jobs under a single root directory."""

from pyspark.sql import SparkSession

from playframe.schemas import CHARTING, PARTICIPATION
from playframe.sources.journal import CommitLog
from playframe.sources.published import PublishedSeasons
from playframe.sources.versioned import VersionedTable

CHARTING_DESCRIPTION = (
    "Play charting: formations, motion, pressure and ball placement, one row per play"
)
PARTICIPATION_DESCRIPTION = "Participation: the players on the field, one row per play"


class Archive:
    """The internal charting ``snapshot`` and the published ``charting`` and ``participation`` seasons.

    ``link_digests`` records which links were used when each participation season was last built or rejected.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.snapshot = VersionedTable(
            spark, f"{root}/snapshot", CHARTING_DESCRIPTION, "season"
        )
        self.charting = PublishedSeasons(
            spark, f"{root}/charting", CHARTING_DESCRIPTION, CHARTING
        )
        # Every play lists its players in full, so uncompressed output would be ten times as large.
        self.participation = PublishedSeasons(
            spark,
            f"{root}/participation",
            PARTICIPATION_DESCRIPTION,
            PARTICIPATION,
            parquet_compression="zstd",
            csv_compression="gzip",
        )
        self.link_digests = CommitLog(spark, f"{root}/participation/_links")

    def superseded_folders(self) -> list[str]:
        """List directories that no current table references. A retention policy may remove them between runs."""
        tables = self.snapshot, self.charting, self.participation
        return [folder for table in tables for folder in table.superseded_folders()]

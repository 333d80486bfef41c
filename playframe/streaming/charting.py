"""Streaming jobs that load charting responses into play tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from playframe.errors import CheckpointError
from playframe.jobs.archive import CHARTING_DESCRIPTION
from playframe.operators.columns import conform_to_schema, empty_table, with_columns
from playframe.plans.feed import (
    charting_plays,
    decode_charting,
    deduplicate_responses,
    newer_fetches,
    split_plays_and_rejects,
)
from playframe.plans.schedule import GAME_KEYS
from playframe.schemas import CHARTING, FEED_RESPONSES
from playframe.sources.files import StoragePath
from playframe.sources.keyed import KeyedTable
from playframe.streaming.base import StreamJob, game_partition_expr, merge_into


class ChartingIngest(StreamJob):
    """Appends plays from valid responses, partitioned by season, and quarantines invalid responses, exactly once.

    Both outputs are partitions of one file sink, so each body is parsed once and each batch commits atomically.
    """

    inputs = {"feed_responses": FEED_RESPONSES}

    def writer(self, responses_df: DataFrame) -> DataStreamWriter:
        # The sink skips batch ids it has already committed, even if they come from a different checkpoint.
        has_batches = StoragePath(self.spark, f"{self._sink}/_spark_metadata").names()
        if (
            has_batches
            and not StoragePath(self.spark, f"{self.checkpoint}/metadata").exists()
        ):
            raise CheckpointError(self._sink)
        decoded_df = _decode_responses(
            deduplicate_responses(responses_df.filter("endpoint = 'charting'"))
        )
        return (
            decoded_df.writeStream.format("parquet")
            .partitionBy("outcome", "season")
            .option("path", self._sink)
        )

    def result(self) -> DataFrame:
        return split_plays_and_rejects(self._written("loaded"))[0]

    def quarantine(self) -> DataFrame:
        """Return the quarantined responses in full, each with its rejection ``reason``."""
        return split_plays_and_rejects(self._written("quarantined"))[1]

    @property
    def _sink(self) -> str:
        return f"{self.folder}/responses"

    def _written(self, outcome: str) -> DataFrame:
        schema = _decode_responses(empty_table(self.spark, FEED_RESPONSES)).schema
        return (
            self.spark.read.schema(schema)
            .parquet(self._sink)
            .filter(f"outcome = '{outcome}'")
        )


class GameUpsert(StreamJob):
    """Upserts whole games into the charting snapshot. A late-arriving older fetch never overwrites a newer one."""

    inputs = {"feed_responses": FEED_RESPONSES}

    @property
    def table(self) -> KeyedTable:
        """The snapshot table. Rows include ``response_id`` so that later batches can be ranked against them."""
        return self.keyed_table(
            "snapshot",
            CHARTING_DESCRIPTION,
            GAME_KEYS,
            game_partition_expr("source_game_id"),
        )

    def begin_with(self, snapshot_df: DataFrame) -> None:
        """Initialize the table from a stored snapshot, unless it already exists."""
        if self.table.files.current() is None:
            self.table.upsert(
                with_columns(
                    conform_to_schema(snapshot_df, CHARTING), response_id="bigint(NULL)"
                )
            )

    def writer(self, responses_df: DataFrame) -> DataStreamWriter:
        plays_df = charting_plays(
            deduplicate_responses(responses_df.filter("endpoint = 'charting'"))
        )
        plays_df = plays_df.filter("source_game_id IS NOT NULL").select(
            *CHARTING.names, "response_id"
        )
        return merge_into(self.table, plays_df, newer_fetches)

    def result(self) -> DataFrame:
        return self.table.read().drop("response_id")


def _decode_responses(responses_df: DataFrame) -> DataFrame:
    return with_columns(
        decode_charting(responses_df),
        outcome="if(reject IS NULL, 'loaded', 'quarantined')",
    )

"""Shared infrastructure for streaming jobs: a landing-folder source and exactly-once writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from playframe.errors import CheckpointError
from playframe.session import session_settings
from playframe.sources.keyed import KeyedTable
from playframe.sources.scratch import materialized
from playframe.sources.versioned import VersionedTable

# Partition by id range, so a batch of recent games reads only a few partitions of a large table.
MAX_PARTITIONS = 4096
_GAMES_PER_RANGE = 4096
_PLAYS_PER_RANGE = 128 * _GAMES_PER_RANGE

# A partition is compacted after this many batches have written to it.
_WRITES_PER_PARTITION = 32

# The streams never drop late data, so store their unbounded state on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class MicroBatch(NamedTuple):
    """Identifies a micro-batch. The query id is stable for the lifetime of the checkpoint."""

    query_id: str
    batch_id: int


class StreamJob(ABC):
    """Base class for streaming jobs. ``inputs`` maps each input table name to its read schema.

    A job reads Parquet files as they arrive anywhere under ``<landing>/<table name>``, and stores its
    checkpoint and results in ``folder``.
    """

    inputs: Mapping[str, StructType]

    def __init__(self, spark: SparkSession, landing: str, folder: str):
        self.spark = spark
        self.landing = landing
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer from one streaming DataFrame per input."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(
        self,
        interval: str | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``5 minutes``, or process available files and stop.

        ``state_partitions`` defaults to the session's shuffle partition count. The checkpoint fixes this value
        on the first run, so size it for the job's full load.
        """
        streams = []
        for name, schema in self.inputs.items():
            reader = self.spark.readStream.schema(schema).option(
                "recursiveFileLookup", True
            )
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            # Override maxFileAge, which by default skips files more than a week older than the newest one.
            streams.append(
                reader.option("maxFileAge", "36500d").parquet(f"{self.landing}/{name}")
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(*streams).trigger(**trigger)
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        # A query copies the session config at startup, so the overrides are only needed while it starts.
        with _START_LOCK, session_settings(
            self.spark, _STATE_SETTINGS | shuffle_settings
        ):
            return writer.start(checkpointLocation=self.checkpoint)

    def keyed_table(
        self, name: str, description: str, keys: Sequence[str], part_by: str = "0"
    ) -> KeyedTable:
        """Return the keyed table ``name`` in the job's folder."""
        return KeyedTable(
            VersionedTable(self.spark, f"{self.folder}/{name}", description, part_by),
            keys,
        )


def game_partition_expr(game_id_col: str) -> str:
    """Return the ``part_by`` expression for a table updated by game id."""
    return f"pmod({game_id_col} DIV {_GAMES_PER_RANGE}, {MAX_PARTITIONS})"


def play_partition_expr(play_id_col: str) -> str:
    """Return the ``part_by`` expression for a table updated by source play id."""
    return f"pmod({play_id_col} DIV {_PLAYS_PER_RANGE}, {MAX_PARTITIONS})"


def for_each_batch(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame, MicroBatch], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` with each micro-batch's new or updated rows and its identifier."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # Evaluating a batch updates the state store, so consume it fully and exactly once. Read the copy in the
        # job's session, because the streaming session disables AQE, which is needed to split skewed keys.
        with materialized(batch_df, "batch", stream_df.sparkSession) as materialized_df:
            batch_fn(materialized_df, MicroBatch(query_id, batch_id))

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def merge_batch(
    table: KeyedTable,
    updates_df: DataFrame,
    batch: MicroBatch,
    merge_fn: MergeFunction | None = None,
) -> None:
    """Idempotently upsert ``updates_df``, or ``merge_fn(existing rows for its keys, updates_df)`` if provided.

    The batch id is committed with the data, so a batch replayed after a failure is skipped. A new checkpoint
    restarts batch ids at 0, so a batch from a different query raises ``CheckpointError``.
    """
    version = table.files.current()
    if version and version.notes:
        last_batch = MicroBatch(**version.notes)
        if last_batch.query_id != batch.query_id:
            raise CheckpointError(table.files.path)
        if last_batch.batch_id >= batch.batch_id or updates_df.isEmpty():
            return
    table.upsert(
        merge_fn(table.rows_for(updates_df), updates_df) if merge_fn else updates_df,
        batch._asdict(),
    )
    table.compact(_WRITES_PER_PARTITION)


def merge_into(
    table: KeyedTable, stream_df: DataFrame, merge_fn: MergeFunction | None = None
) -> DataStreamWriter:
    """Return a writer that applies ``merge_batch`` to each micro-batch. The stream must have the table's columns."""
    return for_each_batch(
        stream_df, lambda batch_df, batch: merge_batch(table, batch_df, batch, merge_fn)
    )

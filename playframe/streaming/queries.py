"""Queries that replay a data directory's input tables through each streaming job and return the result."""

from pyspark.sql import DataFrame, SparkSession

from playframe.sources.scratch import create_scratch_folder
from playframe.sources.tables import read_table
from playframe.streaming.base import StreamJob
from playframe.streaming.charting import ChartingIngest, GameUpsert
from playframe.streaming.monitors import FeedHealth, RetryBursts, StaleGames
from playframe.streaming.participation import PlayMatch, SnapTotals
from playframe.streaming.replay import replay


def stream_charting_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed plays, appended exactly once as responses arrive."""
    return _run_replay(ChartingIngest(spark, *_folders(spark)), data_dir)


def stream_game_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored snapshot with whole games upserted from their latest response."""
    job = GameUpsert(spark, *_folders(spark))
    job.begin_with(read_table(spark, data_dir, "charting_store"))
    return _run_replay(job, data_dir)


def stream_stale_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag games that need to be pulled again, based on the schedule and charting responses."""
    return _run_replay(StaleGames(spark, *_folders(spark)), data_dir)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of responses, failures, records and late arrivals."""
    return _run_replay(FeedHealth(spark, *_folders(spark)), data_dir)


def stream_retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retry bursts and whether each ended in a successful response."""
    return _run_replay(RetryBursts(spark, *_folders(spark)), data_dir)


def stream_snap_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snap and game counts per player and season."""
    return _run_replay(SnapTotals(spark, *_folders(spark)), data_dir)


def stream_play_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return participation rows left-joined to charting rows, regardless of arrival order."""
    return _run_replay(PlayMatch(spark, *_folders(spark)), data_dir)


def _run_replay(job: StreamJob, data_dir: str) -> DataFrame:
    """Replay the job with one state partition per core, which is enough because the checkpoint is discarded."""
    return replay(
        job, data_dir, state_partitions=job.spark.sparkContext.defaultParallelism
    )


def _folders(spark: SparkSession) -> tuple[str, str]:
    root = create_scratch_folder(spark, "stream")
    return f"{root}/landing", f"{root}/job"

"""Publish crosswalk tables that map between source IDs and official IDs."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.operators.columns import empty_table, named
from playframe.operators.joins import all_not_null
from playframe.operators.ordering import number_rows
from playframe.plans.schedule import game_id_pairs
from playframe.schemas import GAME_IDS
from playframe.sources.csv_files import read_csv, write_ordered_csv
from playframe.sources.files import StoragePath
from playframe.sources.published import replacing

logger = logging.getLogger(__name__)


class CrosswalkReport(NamedTuple):
    """The numbered crosswalk, its validation results and whether it was written."""

    rows: DataFrame
    is_complete: bool
    n_added: int
    n_removed: int
    wrote: bool

    @property
    def outcome(self) -> str:
        return (
            "written"
            if self.wrote
            else "unchanged" if self.is_complete else "incomplete"
        )


def read_game_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read a game crosswalk from CSV with a header, or return an empty DataFrame if none has been published."""
    return (
        read_csv(spark, path, GAME_IDS)
        if StoragePath(spark, path).exists()
        else empty_table(spark, GAME_IDS)
    )


def number_game_ids(id_pairs_df: DataFrame) -> DataFrame:
    """Add ``row_no``, the position of each ID pair in the published crosswalk."""
    return number_rows(
        id_pairs_df, [F.desc_nulls_last("source_game_id"), F.asc_nulls_last("game_key")]
    )


def write_game_ids(
    crosswalk_df: DataFrame, path: str, single_file: bool = False
) -> None:
    """Write a numbered crosswalk to ``path``, overwriting any existing one."""
    with replacing(crosswalk_df.sparkSession, path) as staging_path:
        write_ordered_csv(
            crosswalk_df, staging_path, "row_no", GAME_IDS.names, single_file
        )


def publish_game_ids(
    schedule_df: DataFrame,
    path: str,
    previous_df: DataFrame | None = None,
    only_on_removal: bool = False,
    single_file: bool = False,
) -> CrosswalkReport:
    """Write the game crosswalk to ``path`` as CSV in descending ID order, if it is complete and has changed.

    It is complete when it is non-empty and has no nulls. It has changed when an ID was added or removed relative to
    ``previous_df``, by default the crosswalk at ``path``. With ``only_on_removal``, only removals trigger a write.
    """
    if previous_df is None:
        previous_df = read_game_ids(schedule_df.sparkSession, path)
    crosswalk_df = number_game_ids(game_id_pairs(schedule_df))
    current_ids_df = crosswalk_df.groupBy("source_game_id").agg(
        *named(complete=f"every({all_not_null(GAME_IDS.names)})")
    )
    previous_ids_df = previous_df.selectExpr(
        "source_game_id", "true AS known"
    ).distinct()
    checks = named(
        is_complete="coalesce(every(complete), false)",
        n_added="count(source_game_id) FILTER (WHERE known IS NULL)",
        n_removed="count(source_game_id) FILTER (WHERE complete IS NULL)",
    )
    is_complete, n_added, n_removed = (
        current_ids_df.join(previous_ids_df, "source_game_id", "full")
        .agg(*checks)
        .first()
    )

    should_write = is_complete and (
        n_removed > 0 or (n_added > 0 and not only_on_removal)
    )
    if should_write:
        write_game_ids(crosswalk_df, path, single_file)
    elif not is_complete:
        logger.warning(
            "the game crosswalk is empty or has missing ids or keys, so it is not published"
        )
    return CrosswalkReport(crosswalk_df, is_complete, n_added, n_removed, should_write)


def export_play_ids(
    snapshot_df: DataFrame, path: str, single_file: bool = False
) -> DataFrame:
    """Write all play IDs to ``path`` as CSV in descending game ID order, and return them with row numbers."""
    secondary_sort_cols = ["play_id", "source_play_id", "game_key"]
    sort_order = [
        F.desc_nulls_last("source_game_id"),
        *map(F.asc_nulls_last, secondary_sort_cols),
    ]
    play_ids_df = number_rows(
        snapshot_df.select("source_game_id", *secondary_sort_cols), sort_order
    )
    with replacing(snapshot_df.sparkSession, path) as staging_path:
        write_ordered_csv(play_ids_df, staging_path, "row_no", single_file=single_file)
    return play_ids_df

"""Queries that compute the core tables from the input tables in a data directory."""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from playframe.codes import FIRST_PARTICIPATION_SEASON
from playframe.plans.charting import get_latest_plays, load_charting, normalize_charting
from playframe.plans.linking import link_plays
from playframe.plans.participation import build_participation, clean_plays, decode_plays
from playframe.plans.personnel import summarize_personnel
from playframe.plans.players import player_rows
from playframe.plans.requests import plan_requests
from playframe.plans.schedule import find_stale_games, normalize_schedule
from playframe.sources.scratch import materialize
from playframe.sources.tables import read_table, read_tables

# Queries default to a fixed pull time and season for reproducibility. Jobs take both as arguments.
PULL_TIME = datetime(2026, 3, 1, tzinfo=UTC)
LATEST_SEASON = 2026

LINK_INPUTS = ("participation_raw", "charting_store", "play_by_play")
CHARTED_INPUTS = ("charting_store", "play_by_play")


def schedule_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized schedule, with a game key and a parsed update timestamp."""
    return normalize_schedule(read_table(spark, data_dir, "schedule_raw"))


def charting_normalize(
    spark: SparkSession, data_dir: str, pulled_at: datetime = PULL_TIME
) -> DataFrame:
    """Normalize all raw charting data to the 29-column typed schema."""
    return normalize_charting(read_table(spark, data_dir, "charting_raw"), pulled_at)


def charting_load_by_game(
    spark: SparkSession, data_dir: str, pulled_at: datetime = PULL_TIME
) -> DataFrame:
    """Load normalized charting data for the games in the published crosswalk."""
    raw, games = read_tables(spark, data_dir, "charting_raw", "published_game_ids")
    return load_charting(raw, pulled_at, games=games)


def charting_load_by_week(
    spark: SparkSession,
    data_dir: str,
    seasons: Iterable[int] = (2025, 2023, 2025),
    weeks: Iterable[int] = (13, 1, 7),
    pulled_at: datetime = PULL_TIME,
) -> DataFrame:
    """Load normalized charting data for every combination of the requested seasons and weeks."""
    return load_charting(
        read_table(spark, data_dir, "charting_raw"),
        pulled_at,
        seasons=seasons,
        weeks=weeks,
    )


def charting_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the charting store, keeping the most recently pulled row for each play."""
    return get_latest_plays(read_table(spark, data_dir, "charting_store"))


def stale_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games that were never pulled or have been updated at the source since they were pulled."""
    return find_stale_games(
        schedule_normalize(spark, data_dir),
        read_table(spark, data_dir, "charting_store"),
    )


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season and week requests for the next refresh, with the number of plays each would discard."""
    stale = materialize(stale_games(spark, data_dir), "stale-games")
    return plan_requests(read_table(spark, data_dir, "charting_raw"), stale)


def participation_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the participation text columns with current team codes and normalized whitespace."""
    return clean_plays(read_table(spark, data_dir, "participation_raw"))


def participation_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each play's formation, route and coverage to the published labels."""
    return decode_plays(read_table(spark, data_dir, "participation_raw"))


def player_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide player slots into one cleaned row per player and play."""
    return player_rows(read_table(spark, data_dir, "participation_raw"))


def participation_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participation play's game key and its match status against the play-by-play."""
    return link_plays(*read_tables(spark, data_dir, *LINK_INPUTS))


def play_personnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position groups, player counts and player lists for both sides of every linked play."""
    return summarize_personnel(*read_tables(spark, data_dir, *LINK_INPUTS))


def participation_build(
    spark: SparkSession, data_dir: str, latest_season: int = LATEST_SEASON
) -> DataFrame:
    """Build the 26-column participation table for every supported season that passes validation."""
    seasons = range(FIRST_PARTICIPATION_SEASON, latest_season + 1)
    return build_participation(
        *read_tables(spark, data_dir, *LINK_INPUTS), seasons, latest_season
    ).rows

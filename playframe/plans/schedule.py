"""Normalize the schedule and find the stale games that need to be pulled."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from playframe.codes import CANCELLED_GAMES, FIRST_CHARTING_SEASON
from playframe.functions.football import game_key
from playframe.functions.sql import is_in
from playframe.functions.times import parse_month_first
from playframe.operators.columns import named, require_columns
from playframe.operators.joins import anti_join, lookup_join
from playframe.schemas import GAME_IDS, SCHEDULE_RAW

GAME_KEYS = ["source_game_id"]


def normalize_schedule(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename the raw schedule columns, add a game key and parse ``updated`` as a timestamp. Duplicates are kept."""
    require_columns(raw, SCHEDULE_RAW.names)
    columns = named(
        game_key=game_key("seas", "wk", away="v", home="h"),
        source_game_id="gid",
        season="seas",
        week="wk",
        weekday="day",
        gameday="date",
        stadium="stad",
        surface="surf",
        updated=parse_month_first("updated"),
    )
    return raw.select(*columns, *keep)


def game_id_pairs(schedule: DataFrame) -> DataFrame:
    """Return the game key and source id of every schedule row from the first charting season onward."""
    return schedule.filter(f"season >= {FIRST_CHARTING_SEASON}").select(*GAME_IDS.names)


def is_stale(pulled_at: str, updated_at: str) -> str:
    """Return a SQL predicate that is true if the pull time is null or strictly before the source's update time."""
    return f"({pulled_at} IS NULL OR {pulled_at} < {updated_at})"


def chartable_games(
    schedule: DataFrame, excluded_ids: Collection[int] = CANCELLED_GAMES
) -> DataFrame:
    """Return the schedule rows that can be pulled: non-excluded games with an id and an update timestamp."""
    is_excluded = is_in("source_game_id", excluded_ids)
    return schedule.filter(
        f"source_game_id IS NOT NULL AND NOT {is_excluded} AND updated IS NOT NULL"
    )


def find_stale_games(
    schedule: DataFrame,
    charting: DataFrame,
    excluded_ids: Collection[int] = CANCELLED_GAMES,
) -> DataFrame:
    """Return one row for each stale combination of a game's schedule row and pull time.

    A scheduled game that was never pulled has a null ``date_pulled``. A stored game with no eligible schedule
    row is included only if at least one of its rows has a null pull time.
    """
    games = chartable_games(schedule, excluded_ids).select(
        *GAME_KEYS, "updated", "season", "week"
    )
    pulls = charting.select(*GAME_KEYS, "date_pulled").distinct()
    scheduled = lookup_join(games, pulls, GAME_KEYS).filter(
        is_stale("date_pulled", "updated")
    )
    unscheduled = anti_join(pulls.filter("date_pulled IS NULL"), games, GAME_KEYS)
    return scheduled.unionByName(unscheduled, allowMissingColumns=True)

"""Plan the source requests for a pull.

The source serves charting data by season and week, so a pull requests the cross product of the two and
filters the result to the target games.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from playframe.functions.sql import is_in
from playframe.operators.columns import named
from playframe.operators.joins import semi_join, lookup_join
from playframe.plans.charting import convert_charting, filter_weeks
from playframe.plans.schedule import GAME_KEYS

_REQUEST_KEYS = ["season", "week"]


class RequestGrid(NamedTuple):
    """Sorted distinct seasons and weeks; every combination is one request."""

    seasons: list[int]
    weeks: list[int]

    @classmethod
    def covering(cls, games: DataFrame) -> "RequestGrid":
        """Build a grid from the non-null seasons and weeks in ``games``. Both are low-cardinality and safe to collect."""
        agg_exprs = named(
            seasons="sort_array(collect_set(season))",
            weeks="sort_array(collect_set(week))",
        )
        return cls(*games.agg(*agg_exprs).first())

    def fetch(self, plays: DataFrame) -> DataFrame:
        """Filter normalized plays to the seasons and weeks in this grid."""
        return filter_weeks(plays, self.seasons, self.weeks)

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Return one row per request, numbered from 1 in order of week, then season."""
        seasons, weeks = (
            f"CAST(array({', '.join(map(str, values))}) AS array<int>)"
            for values in self
        )
        return (
            spark.range(1)
            .selectExpr(f"posexplode({weeks}) AS (week_no, week)")
            .selectExpr("*", f"posexplode({seasons}) AS (season_no, season)")
            .selectExpr(
                *_REQUEST_KEYS,
                f"week_no * {len(self.seasons)} + season_no + 1 AS request_no",
            )
        )


def fetch_games(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Filter normalized plays to the request grid for ``games``, then to those games."""
    return semi_join(RequestGrid.covering(games).fetch(plays), games, GAME_KEYS)


def filter_responses_for_games(responses: DataFrame, games: DataFrame) -> DataFrame:
    """Return the charting responses in the request grid for ``games``, matching by game id if season or week is null.

    The season and week conditions are literal filters, which allows partition pruning.
    """
    grid = RequestGrid.covering(games)
    charting = responses.filter("endpoint = 'charting'")
    by_week = charting.filter(
        f"{is_in('req_year', grid.seasons)} AND {is_in('req_week', grid.weeks)}"
    )
    by_game = charting.filter("req_year IS NULL OR req_week IS NULL")
    requested_ids = games.selectExpr("source_game_id AS req_gid")
    return by_week.union(
        semi_join(by_game, requested_ids, ["req_gid"], nulls_match=False)
    )


def plan_requests(raw: DataFrame, stale_games: DataFrame) -> DataFrame:
    """Return the requests needed to refresh ``stale_games``, with counts of the plays each would fetch and discard."""
    grid = RequestGrid.covering(stale_games)
    stale_counts = stale_games.groupBy(*_REQUEST_KEYS).agg(
        *named(n_stale_games="count(DISTINCT source_game_id)")
    )
    per_game = (
        grid.fetch(convert_charting(raw, [*GAME_KEYS, *_REQUEST_KEYS]))
        .groupBy(*_REQUEST_KEYS, *GAME_KEYS)
        .count()
    )
    stale_ids = stale_games.selectExpr(*GAME_KEYS, "true AS kept").distinct()
    play_counts = (
        lookup_join(per_game, stale_ids, GAME_KEYS, nulls_match=True)
        .groupBy(*_REQUEST_KEYS)
        .agg(*named(n_fetched="sum(count)", n_discarded="sum(if(kept, 0, count))"))
    )
    return (
        grid.to_rows(raw.sparkSession)
        .join(stale_counts, _REQUEST_KEYS, "left")
        .join(play_counts, _REQUEST_KEYS, "left")
        .fillna(0)
    )

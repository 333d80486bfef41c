"""Lineup usage reports. Every function takes the output of ``plans.players.team_lineups``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.functions.lists import join_items
from playframe.operators.columns import named, with_columns
from playframe.operators.groups import top_per_group, with_group_aggregates
from playframe.operators.joins import lookup_join
from playframe.operators.windows import BlockWindow, id_block, with_previous_row
from playframe.sources.scratch import materialize

_TEAM_SEASON = ["season", "team"]
_TEAM_GAME = ["season", "gameid", "team"]


def get_top_lineups(lineups: DataFrame, k: int = 5) -> DataFrame:
    """Return each team's ``k`` most used lineups per season, with their share of the team's plays."""
    counts = lineups.groupBy(*_TEAM_SEASON, "player_ids").agg(
        *named(
            lineup=join_items("player_ids"),
            n_players="size(player_ids)",
            n_plays="count(*)",
        )
    )
    counts = with_group_aggregates(counts, _TEAM_SEASON, total="sum(n_plays)")
    return top_per_group(
        counts, _TEAM_SEASON, ["n_plays DESC", "lineup"], k
    ).selectExpr(
        *_TEAM_SEASON,
        "place",
        "lineup",
        "n_players",
        "n_plays",
        "n_plays / total AS play_share",
    )


def find_substitutions(lineups: DataFrame) -> DataFrame:
    """Return the players substituted in and out on each play whose lineup differs from the team's previous one."""
    play_window = BlockWindow(_TEAM_GAME, ["playid"], id_block("playid"))
    lagged = with_previous_row(
        materialize(lineups, "lineups"), play_window, ["playid", "player_ids"], "before"
    )
    changes = with_columns(
        lagged.filter("player_ids <> before.player_ids"),
        came_on="array_except(player_ids, before.player_ids)",
        went_off="array_except(before.player_ids, player_ids)",
    )
    return changes.select(
        *_TEAM_GAME,
        "playid",
        *named(
            previous_playid="before.playid",
            n_in="size(came_on)",
            n_out="size(went_off)",
            players_in=join_items("came_on"),
            players_out=join_items("went_off"),
        ),
    )


def count_shared_snaps(lineups: DataFrame) -> DataFrame:
    """Count shared snaps for each pair of teammates and compute the Jaccard similarity of their plays.

    Pairs are generated within a single lineup (about eleven players), never across the full roster.
    """
    # Pairs repeat within a game, so repartition by game to let map-side aggregation combine most before the shuffle.
    by_game = lineups.repartition(*_TEAM_GAME, F.expr(id_block("playid")))
    # Include self-pairs, which give each player's total snap count.
    pairs = by_game.selectExpr(
        *_TEAM_GAME, "player_ids", "posexplode(player_ids) AS (place, player_b)"
    ).selectExpr(
        *_TEAM_GAME, "explode(slice(player_ids, 1, place + 1)) AS player_a", "player_b"
    )
    counts = pairs.groupBy(*_TEAM_SEASON, "player_a", "player_b").agg(
        *named(n_together="count(*)", n_games="count(DISTINCT gameid)")
    )
    counts = materialize(counts, "pair-counts")

    report = counts.filter("player_a < player_b")
    for id_col in ("player_a", "player_b"):
        totals = counts.filter("player_a = player_b").selectExpr(
            *_TEAM_SEASON, id_col, f"n_together AS n_{id_col}"
        )
        report = lookup_join(report, totals, [*_TEAM_SEASON, id_col])
    return report.selectExpr(
        *counts.columns,
        "n_together / (n_player_a + n_player_b - n_together) AS overlap",
    )

"""Completeness and consistency checks across sources."""

from functools import reduce

from pyspark.sql import DataFrame

from playframe.functions.football import IS_SCRIMMAGE
from playframe.operators.columns import named, with_columns
from playframe.operators.groups import with_group_aggregates
from playframe.operators.joins import lookup_join, force_shuffle_join
from playframe.operators.windows import with_lag_lead, number_runs
from playframe.plans.matched import GAME_ORDER_WINDOW, LOG_PLAY_KEYS
from playframe.sources.scratch import materialize


def schedule_coverage(
    schedule_raw: DataFrame,
    charting_raw: DataFrame,
    charting: DataFrame,
    participation_raw: DataFrame,
) -> DataFrame:
    """Count each week's scheduled games present in raw charting, the charting store, participation and all three."""
    sources = {
        "n_charted": charting_raw.select("gid"),
        "n_stored": charting.selectExpr("source_game_id AS gid"),
        "n_with_players": participation_raw.selectExpr("gameid AS gid"),
    }
    tagged_ids = (
        with_columns(ids, source=str(index))
        for index, ids in enumerate(sources.values())
    )
    presence_exprs = {
        name: f"any(source = {index})" for index, name in enumerate(sources)
    }
    presence = (
        reduce(DataFrame.union, tagged_ids).groupBy("gid").agg(*named(**presence_exprs))
    )

    games = (
        schedule_raw.filter("gid IS NOT NULL")
        .selectExpr("seas AS season", "wk AS week", "gid")
        .distinct()
    )
    counts = {name: f"count_if({name})" for name in sources}
    return (
        lookup_join(games, presence, ["gid"])
        .groupBy("season", "week")
        .agg(
            *named(
                n_games="count(*)",
                **counts,
                n_everywhere=f"count_if({' AND '.join(sources)})",
            )
        )
    )


def find_charting_gaps(pbp: DataFrame, charting: DataFrame) -> DataFrame:
    """Find ranges of consecutive pass and run plays in the play-by-play that are missing from the charting store."""
    official = (
        pbp.filter(IS_SCRIMMAGE)
        .selectExpr("game_id AS game_key", "play_id")
        .dropna()
        .distinct()
    )
    charted = with_columns(charting.select(*LOG_PLAY_KEYS).distinct(), charted="true")
    plays = materialize(
        official.join(force_shuffle_join(charted), LOG_PLAY_KEYS, "left").fillna(False),
        "official-plays",
    )

    runs = (
        number_runs(plays, GAME_ORDER_WINDOW, "charted", "run_no")
        .groupBy("game_key", "run_no", "charted")
        .agg(
            *named(
                first_play_id="min(play_id)",
                last_play_id="max(play_id)",
                n_plays="count(*)",
            )
        )
    )
    gaps = with_lag_lead(runs, ["game_key"], "run_no", next_run=("run_no", 1)).filter(
        "NOT charted"
    )
    whole_game = "run_no = 1 AND next_run IS NULL AS whole_game"
    return gaps.selectExpr(
        "game_key", "first_play_id", "last_play_id", "n_plays", whole_game
    )


def box_count_agreement(raw: DataFrame, charting: DataFrame) -> DataFrame:
    """Cross-tabulate the two feeds' defenders-in-box counts by season, with play shares within each charted count."""
    participation = raw.select("season", "pid", "defenders_in_box").dropna().distinct()
    charted = (
        charting.selectExpr("source_play_id AS pid", "n_defense_box")
        .dropna()
        .distinct()
    )
    counts = (
        lookup_join(participation, charted, ["pid"], "inner")
        .groupBy("season", "defenders_in_box", "n_defense_box")
        .agg(*named(n_plays="count(*)"))
    )
    totals = with_group_aggregates(
        counts, ["season", "n_defense_box"], total="sum(n_plays)"
    )
    return with_columns(totals, play_share="n_plays / total").drop("total")

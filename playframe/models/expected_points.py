"""Expected points (EP) for the offense in each game state, and expected points added (EPA) per play.

A play's state is its down, distance (capped at 11) and ten-yard field zone. It transitions to the state of the
game's next play, unless the team scores or loses possession.
"""

from pyspark.sql import DataFrame

from playframe.functions.football import IS_SCRIMMAGE
from playframe.operators.columns import named, with_columns
from playframe.operators.groups import keep_unique_key_rows
from playframe.operators.joins import lookup_join, force_shuffle_join
from playframe.operators.markov import solve_state_values
from playframe.operators.windows import with_previous_row
from playframe.plans.matched import GAME_ORDER_WINDOW, LOG_PLAY_KEYS, possession_plays
from playframe.schemas import FLAGS
from playframe.sources.scratch import materialize

_STATE = "struct(down, least(ydstogo, 11) AS distance, int(ceil(yardline_100 / 10)) AS field_zone) AS state"


def expected_points(play_log: DataFrame) -> DataFrame:
    """Compute the expected points over the rest of the drive for each state."""
    return solve_state_values(_drive_transitions(play_log)).selectExpr(
        "state.*", "n_steps AS n_plays", "value AS expected_points"
    )


def points_added_by_flag(play_log: DataFrame, charting: DataFrame) -> DataFrame:
    """Compute the mean EPA of passes and runs with and without each charted flag."""
    transitions = materialize(_drive_transitions(play_log), "drive-steps")
    state_values = solve_state_values(transitions)
    flags = force_shuffle_join(
        keep_unique_key_rows(charting.select(*LOG_PLAY_KEYS, *FLAGS), LOG_PLAY_KEYS)
    )
    charted = transitions.filter(IS_SCRIMMAGE).join(flags, LOG_PLAY_KEYS)
    charted = lookup_join(
        charted, state_values.selectExpr("state", "value AS before"), ["state"]
    )
    charted = lookup_join(
        charted,
        state_values.selectExpr("state AS next_state", "value AS after"),
        ["next_state"],
    )

    totals_by_flags = charted.groupBy("play_type", *FLAGS).agg(
        *named(n_plays="count(*)", added="sum(reward + coalesce(after, 0) - before)")
    )
    return (
        totals_by_flags.unpivot(
            ["play_type", "n_plays", "added"], list(FLAGS), "flag", "flag_value"
        )
        .filter("flag_value IS NOT NULL")
        .groupBy("flag", "flag_value", "play_type")
        .agg(
            *named(
                n_plays="sum(n_plays)", mean_points_added="sum(added) / sum(n_plays)"
            )
        )
    )


def _drive_transitions(play_log: DataFrame) -> DataFrame:
    plays = possession_plays(play_log).filter(
        "down > 0 AND ydstogo > 0 AND yardline_100 > 0"
    )
    plays = plays.selectExpr(
        *LOG_PLAY_KEYS, "posteam", "play_type", _STATE, "coalesce(points, 0) AS reward"
    )
    with_next = with_previous_row(
        materialize(plays, "downs"),
        GAME_ORDER_WINDOW.reversed(),
        ["posteam", "state"],
        "next",
    )
    return with_columns(
        with_next,
        next_state="if(next.posteam = posteam AND reward = 0, next.state, NULL)",
    ).drop("next")

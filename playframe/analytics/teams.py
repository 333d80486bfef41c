"""Team-level reports on offensive and defensive tendencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.codes import COVERAGES
from playframe.functions.football import IS_SCRIMMAGE
from playframe.functions.sql import literal
from playframe.functions.stats import true_rate
from playframe.operators.columns import named, with_columns
from playframe.operators.groups import with_group_aggregates
from playframe.operators.ordering import number_rows
from playframe.operators.windows import with_moving_averages
from playframe.plans.linking import linked_plays, with_raw_columns
from playframe.plans.matched import LOG_PLAY_KEYS, charted_plays
from playframe.plans.participation import with_labels
from playframe.plans.personnel import fielded_plays, with_position_groups
from playframe.sources.scratch import materialize

# Maps each offensive style rate to the SQL predicate that it measures.
STYLE_RATES = {
    "shotgun_rate": "qb_location = 'S'",
    "motion_rate": "is_motion",
    "play_action_rate": "is_play_action",
    "no_huddle_rate": "is_no_huddle",
    "rpo_rate": "is_rpo",
    "screen_rate": "is_screen_pass",
}

_NUMBERED_COVERAGES = {
    label.lower(): label for label in COVERAGES.values() if label.startswith("COVER_")
}
_COVERAGE_COLUMNS = _NUMBERED_COVERAGES | {
    "two_man": "2_MAN",
    "combo": "COMBO",
    "blown": "BLOWN",
}


def compute_offense_tendencies(
    charting: DataFrame, play_by_play: DataFrame
) -> DataFrame:
    """Compute each offense's pass rate, style rates and mean yards per season."""
    rate_exprs = {name: true_rate(condition) for name, condition in STYLE_RATES.items()}
    agg_exprs = named(
        n_plays="count(*)",
        pass_rate=true_rate("play_type = 'pass'"),
        **rate_exprs,
        mean_yards="avg(yards_gained)",
    )
    return (
        _get_offense_plays(charting, play_by_play)
        .groupBy("season", "team")
        .agg(*agg_exprs)
    )


def compute_rolling_form(
    charting: DataFrame, play_by_play: DataFrame, window_size: int = 200
) -> DataFrame:
    """Compute each offense's rolling motion rate and mean yards over its last ``window_size`` plays, across seasons."""
    plays = _get_offense_plays(charting, play_by_play).select(
        *LOG_PLAY_KEYS, "team", "is_motion", "yards_gained"
    )
    ordered = number_rows(plays, [F.col(name) for name in ("team", *LOG_PLAY_KEYS)])
    numbered = with_columns(
        with_group_aggregates(ordered, ["team"], first="min(row_no)"),
        play_no="row_no - first + 1",
    )
    rolling = with_moving_averages(
        numbered,
        ["team"],
        "play_no",
        window_size,
        motion_rate="int(is_motion)",
        mean_yards="yards_gained",
    )
    return rolling.select(
        *LOG_PLAY_KEYS, "team", "play_no", "motion_rate", "mean_yards"
    )


def blitz_outcomes(charting: DataFrame, play_by_play: DataFrame) -> DataFrame:
    """Aggregate pass outcomes by season, defense and number of blitzers (0, 1 or 2+)."""
    passes = charted_plays(charting, play_by_play).filter(
        "play_type = 'pass' AND n_blitzers >= 0 AND defteam <> ''"
    )
    outcome_exprs = {
        "mean_yards": "avg(yards_gained)",
        "interception_worthy_rate": true_rate("is_interception_worthy"),
        "throw_away_rate": true_rate("is_throw_away"),
        "out_of_pocket_rate": true_rate("is_qb_out_of_pocket"),
    }
    blitz_stats = passes.groupBy(
        "season", *named(team="defteam", blitzers="least(n_blitzers, 2)")
    ).agg(*named(n_plays="count(*)", **outcome_exprs))
    # Each (season, team) partition has at most three rows after aggregation, so a regular window is safe.
    share_expr = "n_plays / sum(n_plays) OVER (PARTITION BY season, team) AS play_share"
    return blitz_stats.selectExpr(
        "season", "team", "blitzers", "n_plays", share_expr, *outcome_exprs
    )


def coverage_mix(
    participation: DataFrame, charting: DataFrame, play_by_play: DataFrame
) -> DataFrame:
    """Count pass plays by season and defense, pivoted to one column per coverage type."""
    passes = linked_plays(
        participation, charting, play_by_play, ["play_type", "defteam AS team"]
    )
    plays = with_raw_columns(
        passes.filter("play_type = 'pass' AND team <> ''"), participation
    )
    coverages = with_labels(
        plays.groupBy("season", "team", "defense_coverage_type").count()
    )
    labels = {name: literal(label) for name, label in _COVERAGE_COLUMNS.items()} | {
        "no_label": "NULL"
    }
    count_exprs = {
        name: f"sum(if(defense_coverage_type <=> {label}, count, 0))"
        for name, label in labels.items()
    }
    return coverages.groupBy("season", "team").agg(
        *named(n_plays="sum(count)", **count_exprs)
    )


def personnel_matchups(
    participation: DataFrame, charting: DataFrame, play_by_play: DataFrame
) -> DataFrame:
    """Compute defensive personnel usage and outcomes against each offensive personnel group, per season."""
    plays = fielded_plays(
        participation, charting, play_by_play, ["player_position", "team"]
    ).filter(IS_SCRIMMAGE)
    matchup_keys = ["season", "offense_personnel", "defense_personnel"]
    matchups = (
        with_position_groups(plays)
        .groupBy(*matchup_keys)
        .agg(
            *named(
                n_plays="count(*)",
                pass_rate=true_rate("play_type = 'pass'"),
                mean_yards="avg(yards_gained)",
            )
        )
    )
    totals = with_group_aggregates(
        materialize(matchups, "matchups"), matchup_keys[:2], total="sum(n_plays)"
    )
    return totals.selectExpr(
        *matchup_keys,
        "n_plays",
        "n_plays / total AS answer_share",
        "pass_rate",
        "mean_yards",
    )


def _get_offense_plays(charting: DataFrame, play_by_play: DataFrame) -> DataFrame:
    plays = charted_plays(charting, play_by_play).withColumnRenamed("posteam", "team")
    return plays.filter(f"{IS_SCRIMMAGE} AND team <> ''")

"""Team and player ratings, adjusted for teammates and opponents.

Both are ridge regressions in which each term identifies a team or player on one side of the ball.
"""

from pyspark.sql import DataFrame

from playframe.analytics.players import get_plays_with_yardage
from playframe.functions.sql import literal
from playframe.operators.columns import named, with_columns
from playframe.operators.joins import lookup_join
from playframe.operators.ridge import fit_effects
from playframe.plans.linking import linked_plays, with_raw_columns
from playframe.plans.personnel import IS_ON_SIDE
from playframe.plans.players import distinct_ids
from playframe.sources.scratch import materialize


def pressure_ratings(
    raw_df: DataFrame, charting_df: DataFrame, pbp_df: DataFrame, penalty: float = 50.0
) -> DataFrame:
    """Estimate each team's pressure rate allowed and generated against an average opponent, per season."""
    links = linked_plays(raw_df, charting_df, pbp_df, ["posteam", "defteam"]).filter(
        "posteam <> '' AND defteam <> ''"
    )
    plays = with_raw_columns(links, raw_df.filter("was_pressure IS NOT NULL"))
    matchups = plays.groupBy("season", "posteam", "defteam").agg(
        *named(weight="count(*)", n_pressured="count_if(was_pressure)")
    )
    matchups = materialize(matchups, "meetings")
    season_means = matchups.groupBy("season").agg(
        *named(mean="sum(n_pressured) / sum(weight)")
    )
    observations = with_columns(
        lookup_join(matchups, season_means, ["season"]),
        terms="array(concat(season, ':offense:', posteam), concat(season, ':defense:', defteam))",
        target="n_pressured / weight - mean",
    )

    effects = with_columns(
        fit_effects(observations, penalty), term="split(term, ':', 3)"
    )
    effects = with_columns(
        effects, season="int(term[0])", on_offense="term[1] = 'offense'", team="term[2]"
    )
    return (
        lookup_join(effects, season_means, ["season"])
        .groupBy("season", "team")
        .agg(
            *named(
                n_offense_plays="sum(if(on_offense, weight, 0))",
                n_defense_plays="sum(if(on_offense, 0, weight))",
                pressure_allowed="max(mean) + sum(if(on_offense, effect, 0))",
                pressure_made="max(mean) + sum(if(on_offense, 0, effect))",
            )
        )
    )


def adjusted_plus_minus(
    raw_df: DataFrame,
    charting_df: DataFrame,
    pbp_df: DataFrame,
    penalty: float = 1000.0,
) -> DataFrame:
    """Estimate yards per play for each player, assuming all others are average. Lower is better on defense."""
    plays = get_plays_with_yardage(raw_df, charting_df, pbp_df)
    ids_by_side = {
        side: distinct_ids(f"{is_on_side} AND teams[slot] <> ''")
        for side, is_on_side in IS_ON_SIDE.items()
    }
    side_terms = (
        f"transform({player_ids}, id -> concat('{side}:', id))"
        for side, player_ids in ids_by_side.items()
    )
    terms = f"concat({', '.join(side_terms)}) AS terms"
    plays = materialize(plays.selectExpr(terms, "yards_gained"), "participants")

    mean_yards = literal(plays.selectExpr("coalesce(avg(yards_gained), 0)").first()[0])
    effects = fit_effects(
        with_columns(plays, weight="1L", target=f"yards_gained - {mean_yards}"), penalty
    )
    return with_columns(effects, term="split(term, ':', 2)").select(
        *named(
            player_id="term[1]",
            side="term[0]",
            n_plays="weight",
            adjusted_yards=f"{mean_yards} + effect",
        )
    )

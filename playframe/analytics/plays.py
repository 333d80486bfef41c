"""League-wide reports on flags, routes, throws and drives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playframe.functions.numbers import finite_or_null
from playframe.functions.stats import true_rate
from playframe.operators.columns import named, with_columns
from playframe.operators.flags import count_flags
from playframe.operators.joins import lookup_join, force_shuffle_join
from playframe.operators.windows import BlockWindow, exact_median, number_runs
from playframe.plans.charting import convert_charting
from playframe.plans.matched import GAME_ORDER_WINDOW, LOG_PLAY_KEYS, possession_plays
from playframe.plans.participation import with_labels
from playframe.schemas import FLAGS
from playframe.sources.scratch import materialize

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def weekly_play_action(raw_charting: DataFrame) -> DataFrame:
    """Compute play-action rates for all plays and for dropbacks by season and week. Unparseable flags become null."""
    plays = convert_charting(
        raw_charting, ["season", "week", "is_play_action", "n_pass_rushers"]
    )
    return plays.groupBy("season", "week").agg(
        *named(
            n_plays="count(*)",
            n_dropbacks="count_if(n_pass_rushers > 0)",
            play_action_rate=true_rate("is_play_action"),
            dropback_play_action_rate=true_rate(
                "if(n_pass_rushers > 0, is_play_action, NULL)"
            ),
        )
    )


def compute_flag_rates(charting: DataFrame) -> DataFrame:
    """Compute each flag's rate by week, by season and overall; ``grain`` distinguishes rollup rows from null keys."""
    weekly_counts = count_flags(charting, ["season", "week"], FLAGS)
    grouping_sets = [["flag", "season", "week"], ["flag", "season"], ["flag"]]
    grain_expr = "CASE WHEN grouping(season) = 1 THEN 'all' WHEN grouping(week) = 1 THEN 'season' ELSE 'week' END"
    totals = weekly_counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *named(grain=grain_expr, n_known="sum(n_known)", n_true="sum(n_true)")
    )
    rate_expr = "try_divide(n_true, n_known) AS true_rate"
    return totals.selectExpr(
        "flag", "grain", "season", "week", "n_known", "n_true", rate_expr
    )


def route_coverage_outcomes(participation: DataFrame) -> DataFrame:
    """Compute pressure rate and exact median time to throw by route and coverage. Subtotal rows have null keys."""
    sum_exprs = {name: f"sum({name})" for name in ("n_plays", "n_known", "n_pressured")}
    counts = participation.groupBy(
        "route", "defense_coverage_type", *named(time=finite_or_null("time_to_throw"))
    ).agg(
        *named(
            n_plays="count(*)",
            n_known="count(was_pressure)",
            n_pressured="count_if(was_pressure)",
        )
    )
    labelled = with_labels(materialize(counts, "coded-throws")).withColumnRenamed(
        "defense_coverage_type", "coverage"
    )
    grouping_sets = [
        ["time", "route", "coverage"],
        ["time", "route"],
        ["time", "coverage"],
        ["time"],
    ]
    times = labelled.filter("route <> '' AND coverage IS NOT NULL").groupingSets(
        grouping_sets, *grouping_sets[0]
    )
    times = materialize(
        with_columns(times.agg(*named(**sum_exprs)), cell="struct(route, coverage)"),
        "throw-times",
    )

    cell_totals = times.groupBy("cell").agg(
        *named(**sum_exprs, n_timed="sum(if(time IS NULL, 0, n_plays))")
    )
    valid_times = lookup_join(
        times.filter("time IS NOT NULL"),
        cell_totals.select("cell", "n_timed"),
        ["cell"],
    )
    medians = exact_median(
        valid_times,
        BlockWindow(["cell"], ["time"], "rint(time * 100)"),
        "n_plays",
        "n_timed",
    )
    return cell_totals.join(medians, "cell", "left").selectExpr(
        "cell.*",
        "n_plays",
        "try_divide(n_pressured, n_known) AS pressure_rate",
        "median AS median_time",
    )


def estimate_throw_time_quantiles(
    participation: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate time-to-throw percentiles by season and pressure status (true, false or null)."""
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    probs_expr = (
        f"array({', '.join(str(percentile / 100) for percentile in percentiles)})"
    )
    groups = (
        participation.filter(f"{finite_or_null('time_to_throw')} IS NOT NULL")
        .groupBy("season", "was_pressure")
        .agg(
            *named(
                n_plays="count(*)",
                times=f"percentile_approx(time_to_throw, {probs_expr}, {_QUANTILE_ACCURACY})",
            )
        )
    )
    quantiles = groups.selectExpr(
        "*", f"inline(arrays_zip({percentiles_expr}, times)) AS (pct, approx_time)"
    )
    return quantiles.select("season", "was_pressure", "pct", "n_plays", "approx_time")


def aggregate_drives(play_by_play: DataFrame, charting: DataFrame) -> DataFrame:
    """Aggregate play count, yards, points and no-huddle count per drive (a team's consecutive plays in a game)."""
    no_huddle_plays = (
        charting.filter("is_no_huddle")
        .select(*LOG_PLAY_KEYS, "is_no_huddle")
        .distinct()
    )
    plays = possession_plays(play_by_play).select(
        *LOG_PLAY_KEYS, "posteam", "yards_gained", "points"
    )
    plays = materialize(
        plays.join(force_shuffle_join(no_huddle_plays), LOG_PLAY_KEYS, "left"),
        "drive-plays",
    )
    return (
        number_runs(plays, GAME_ORDER_WINDOW, "posteam", "drive_no")
        .groupBy("game_key", "drive_no", *named(team="posteam"))
        .agg(
            *named(
                first_play_id="min(play_id)",
                last_play_id="max(play_id)",
                n_plays="count(*)",
                yards="sum(coalesce(yards_gained, 0))",
                points="sum(coalesce(points, 0))",
                n_no_huddle="count(is_no_huddle)",
            )
        )
    )

"""Football analytics queries over the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from playframe.analytics import lineups, players, plays, sketches, teams
from playframe.operators.flags import find_frequent_itemsets
from playframe.plans.players import team_lineups
from playframe.plans.queries import CHARTED_INPUTS, LINK_INPUTS
from playframe.schemas import FLAGS
from playframe.sources.scratch import create_scratch_folder
from playframe.sources.tables import read_table, read_tables


def weekly_play_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute play-action rates by season and week from the raw charting feed."""
    return plays.weekly_play_action(read_table(spark, data_dir, "charting_raw"))


def flag_rates_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of each charting flag by week, by season and overall."""
    return plays.compute_flag_rates(read_table(spark, data_dir, "charting_store"))


def frequent_flag_sets(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find frequent itemsets of flags that co-occur on a play, with their lift."""
    itemsets = find_frequent_itemsets(
        read_table(spark, data_dir, "charting_store"), FLAGS, one_in
    )
    return itemsets.withColumnRenamed("n_rows", "n_plays")


def route_coverage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pressure rate and median time to throw by route and coverage, with all subtotals."""
    return plays.route_coverage_outcomes(
        read_table(spark, data_dir, "participation_raw")
    )


def approx_throw_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time-to-throw quantiles by season and pressure status."""
    return plays.estimate_throw_time_quantiles(
        read_table(spark, data_dir, "participation_raw")
    )


def possession_drives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate play count, yards, points and no-huddle count per drive."""
    return plays.aggregate_drives(
        *read_tables(spark, data_dir, "play_by_play", "charting_store")
    )


def team_tendencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's pass, shotgun, motion, play-action, no-huddle, RPO and screen rates per season."""
    return teams.compute_offense_tendencies(
        *read_tables(spark, data_dir, *CHARTED_INPUTS)
    )


def team_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's motion rate and mean yards over a rolling 200-play window."""
    return teams.compute_rolling_form(*read_tables(spark, data_dir, *CHARTED_INPUTS))


def blitz_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each defense's blitz rates and the resulting pass outcomes."""
    return teams.blitz_outcomes(*read_tables(spark, data_dir, *CHARTED_INPUTS))


def coverage_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pass plays by season, defense and coverage type."""
    return teams.coverage_mix(*read_tables(spark, data_dir, *LINK_INPUTS))


def personnel_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute defensive personnel usage and outcomes against each offensive personnel group."""
    return teams.personnel_matchups(*read_tables(spark, data_dir, *LINK_INPUTS))


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per player, resolving conflicts to the most frequent value."""
    return players.build_player_directory(
        read_table(spark, data_dir, "participation_raw")
    )


def depth_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most used players per season, team and position."""
    return players.depth_charts(read_table(spark, data_dir, "participation_raw"))


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's team stints."""
    return players.compute_team_stints(read_table(spark, data_dir, "participation_raw"))


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of players linked by shared teams and transfers."""
    return players.find_teammate_components(
        read_table(spark, data_dir, "participation_raw")
    )


def player_snap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's snaps per season and team."""
    return players.compute_snap_counts(*read_tables(spark, data_dir, *LINK_INPUTS))


def player_on_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offensive yards per play with each player on and off the field."""
    return players.compute_on_off_splits(*read_tables(spark, data_dir, *LINK_INPUTS))


def quarterback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pressure, time to throw, accuracy and interception-worthy throws by season and quarterback."""
    return players.quarterback_report(
        *read_tables(spark, data_dir, "participation_raw", "charting_store")
    )


def top_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's five most used lineups per season."""
    return lineups.get_top_lineups(_load_lineups(spark, data_dir))


def substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players substituted in and out between a team's consecutive plays."""
    return lineups.find_substitutions(_load_lineups(spark, data_dir))


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared snaps for each pair of teammates."""
    return lineups.count_shared_snaps(_load_lineups(spark, data_dir))


def approx_distinct_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct lineups per season and team."""
    return sketches.estimate_distinct_lineups(_load_lineups(spark, data_dir))


def approx_frequent_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent lineups across all teams and seasons, with bounded count error."""
    return sketches.estimate_frequent_lineups(_load_lineups(spark, data_dir))


def approx_players_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players by position, per season and overall, from persisted HLL sketches."""
    sketch_table = sketches.player_summaries(
        spark, create_scratch_folder(spark, "player-summaries")
    )
    sketches.upsert_player_sketches(
        sketch_table, read_table(spark, data_dir, "participation_raw")
    )
    return sketches.estimate_distinct_players(sketch_table.read())


def _load_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_lineups(read_table(spark, data_dir, "participation_raw"))

"""Queries that fit the models to the input tables in a data directory. Models are saved to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from playframe.analytics.queries import team_tendencies
from playframe.models import expected_points, predictions, ratings, styles
from playframe.plans.queries import CHARTED_INPUTS, LINK_INPUTS
from playframe.sources.scratch import create_scratch_folder
from playframe.sources.tables import read_table, read_tables


def team_pressure_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted pass protection and pass rush ratings for each team."""
    return ratings.pressure_ratings(*read_tables(spark, data_dir, *LINK_INPUTS))


def adjusted_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's effect on yards per play, adjusted for the other players on the field."""
    return ratings.adjusted_plus_minus(*read_tables(spark, data_dir, *LINK_INPUTS))


def expected_drive_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected drive points by down, distance and field zone."""
    return expected_points.expected_points(read_table(spark, data_dir, "play_by_play"))


def flag_points_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected points added per play for each charted flag."""
    return expected_points.points_added_by_flag(
        *read_tables(spark, data_dir, "play_by_play", "charting_store")
    )


def pressure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of pressure for each dropback in the latest season."""
    inputs = read_tables(spark, data_dir, "participation_raw", "charting_store")
    return predictions.predict_pressure(*inputs, create_scratch_folder(spark, "model"))


def pass_expectation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a pass for each play in the latest season."""
    inputs = read_tables(spark, data_dir, *CHARTED_INPUTS)
    return predictions.predict_passes(*inputs, create_scratch_folder(spark, "model"))


def coverage_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the coverage for each dropback in the latest season."""
    inputs = read_tables(spark, data_dir, "participation_raw", "charting_store")
    return predictions.suggest_coverages(*inputs, create_scratch_folder(spark, "model"))


def similar_offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each team season, find the three most similar seasons of other teams."""
    return styles.similar_offenses(team_tendencies(spark, data_dir))


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster team seasons into four offensive styles."""
    return styles.cluster_styles(
        team_tendencies(spark, data_dir),
        f"{create_scratch_folder(spark, 'model')}/centres",
    )

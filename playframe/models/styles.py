"""Offense similarity and clustering. Both take the output of ``analytics.teams.compute_offense_tendencies``."""

from pyspark.sql import DataFrame

from playframe.analytics.teams import STYLE_RATES
from playframe.functions.sql import literal
from playframe.operators.columns import named, with_columns
from playframe.operators.kmeans import fit_kmeans
from playframe.operators.neighbours import nearest_neighbours
from playframe.sources.scratch import materialize

_TEAM_SEASON = ["season", "team"]
_RATES = list(STYLE_RATES)
N_STYLES = 4


def similar_offenses(tendencies: DataFrame, k: int = 3) -> DataFrame:
    """For each team season, find the ``k`` nearest seasons of other teams by style rates."""
    neighbours = nearest_neighbours(
        _select_style_features(tendencies), _TEAM_SEASON, "team", _RATES, k
    )
    return neighbours.selectExpr(
        "point.season",
        "point.team",
        "place",
        "other.season AS other_season",
        "other.team AS other_team",
        "distance",
    )


def cluster_styles(tendencies: DataFrame, centroids_path: str) -> DataFrame:
    """Cluster team seasons into four styles and write the centroids to a new Parquet directory.

    K-means is initialised with the four combinations of high or low motion rate and high or low shotgun rate.
    Clusters are numbered in order of their smallest (season, team) key.
    """
    points = materialize(_select_style_features(tendencies), "style-points")
    avg_motion, avg_shotgun = points.selectExpr(
        "coalesce(avg(motion_rate), 0)", "coalesce(avg(shotgun_rate), 0)"
    ).first()
    quadrant = f"2 * int(motion_rate > {literal(avg_motion)}) + int(shotgun_rate > {literal(avg_shotgun)})"
    clustered = fit_kmeans(points, _RATES, quadrant, N_STYLES)

    first_members = (
        clustered.groupBy("group")
        .agg(*named(member="min(struct(season, team))"))
        .collect()
    )
    order = ", ".join(
        str(row.group) for row in sorted(first_members, key=lambda row: row.member)
    )
    labelled = with_columns(
        clustered,
        style_no=f"int(array_position(CAST(array({order}) AS array<int>), group))",
    )
    means = {name: f"avg({name})" for name in _RATES}
    labelled.groupBy("style_no").agg(
        *named(n_team_seasons="count(*)", **means)
    ).write.parquet(centroids_path)
    return labelled.select(*_TEAM_SEASON, "style_no", "distance")


def _select_style_features(tendencies: DataFrame) -> DataFrame:
    return tendencies.select(*_TEAM_SEASON, *_RATES).dropna(subset=_RATES)

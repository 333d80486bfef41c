"""K-means clustering from a given initial assignment.

MLlib's KMeans uses random initialisation. A meaningful initial assignment makes the result reproducible and
never worse than that assignment, because no iteration increases the sum of squared distances.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playframe.functions.sql import literal
from playframe.operators.columns import named, with_columns

# Stop when an iteration reassigns no more than this fraction of the points.
_CONVERGENCE_TOLERANCE = 0.001


def fit_kmeans(
    points: DataFrame, coordinates: Sequence[str], first_group: str, k: int
) -> DataFrame:
    """Add each point's cluster ID (``group``), centroid (``centre``) and ``distance`` to that centroid.

    ``first_group`` is the initial assignment: an integer SQL expression over the coordinates with at most ``k``
    values. The result has ``k`` clusters, or one per distinct point if there are fewer. ``points`` is read once
    per iteration, and only per-cluster summaries are collected to the driver.
    """
    points = with_columns(points, point=f"array({', '.join(coordinates)})")
    centroid_expr = f"array({', '.join(f'avg({name})' for name in coordinates)})"
    assignment = first_group
    prev_assignment = None
    centroids = {}
    while True:
        aggregates = named(
            centre=centroid_expr,
            n_points="count(*)",
            n_moved=(
                f"count_if(group <> {prev_assignment})"
                if prev_assignment
                else "count(*)"
            ),
            outermost="if(min(point) < max(point), max(point), NULL)",
        )
        clusters = sorted(
            with_columns(points, group=assignment)
            .groupBy("group")
            .agg(*aggregates)
            .collect()
        )
        splittable = [cluster for cluster in clusters if cluster.outermost]
        needs_split = len(clusters) < k and splittable
        has_converged = (
            sum(
                cluster.n_moved - _CONVERGENCE_TOLERANCE * cluster.n_points
                for cluster in clusters
            )
            <= 0
        )
        centroids = {cluster.group: cluster.centre for cluster in clusters}
        if has_converged and not needs_split:
            break
        if needs_split:
            centroids[max(centroids) + 1] = max(
                splittable, key=lambda cluster: cluster.n_points
            ).outermost
        assignment, prev_assignment = _nearest_centroid(centroids), assignment

    clustered = with_columns(
        with_columns(points, group=assignment),
        centre=f"{_centroid_map_literal(centroids)}[group]",
    )
    return with_columns(
        clustered, distance=f"sqrt({_squared_distance('centre')})"
    ).drop("point")


def _nearest_centroid(centroids: dict[int, list[float]]) -> str:
    cost_lambda = f"entry -> struct({_squared_distance('entry.value')} AS cost, entry.key AS group)"
    return f"array_min(transform(map_entries({_centroid_map_literal(centroids)}), {cost_lambda})).group"


def _centroid_map_literal(centroids: dict[int, list[float]]) -> str:
    entries = ", ".join(
        f"{label}, array({', '.join(map(literal, centroid))})"
        for label, centroid in centroids.items()
    )
    return f"CAST(map({entries}) AS map<int, array<double>>)"


def _squared_distance(centroid: str) -> str:
    return f"aggregate(zip_with(point, {centroid}, (a, b) -> (a - b) * (a - b)), 0D, (sum, square) -> sum + square)"

"""Exact k-nearest-neighbour search in the unit cube, without comparing all pairs.

Points are indexed in grids of increasing resolution. A few samples per cell give each query point an upper
bound on the distance to its k-th neighbour. The query then probes the cells within that bound, using the grid
whose cell width roughly matches the bound, so dense regions are searched with small cells.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playframe.functions.stats import euclidean_distance
from playframe.operators.columns import named, with_columns
from playframe.operators.groups import top_per_group
from playframe.operators.joins import lookup_join
from playframe.sources.scratch import materialize

# Grid level 0 is a single cell covering the whole cube. The cell width halves every two levels.
_FINEST_GRID = 24
_CELL_WIDTH = "pow(2, 1 - grid / 2)"

# Pad the search radius so that floating-point error cannot exclude a neighbour exactly on the boundary.
_EPSILON = 1e-9


def nearest_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    owner: str,
    coordinates: Sequence[str],
    k: int,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours with a different ``owner`` value, or all if there are fewer.

    ``keys`` uniquely identify a point and must include ``owner``. The result has the structs ``point`` and
    ``other``, their Euclidean ``distance`` and the neighbour's 1-based rank in ``place``.
    """
    points = materialize(points.select(*keys, *coordinates), "points")
    point_struct = f"struct({', '.join(points.columns)})"
    queries = points.selectExpr(f"{point_struct} AS point")
    candidates = _prune_candidates(
        points.selectExpr("*", f"{point_struct} AS other"), coordinates, owner, k
    )
    candidates = materialize(
        _assign_grid_cells(candidates, "other", coordinates), "cells"
    )

    def compute_distances(probes: DataFrame, targets: DataFrame) -> DataFrame:
        pairs = lookup_join(probes, targets, ["grid", "cell"], "inner").filter(
            f"point.{owner} <> other.{owner}"
        )
        vectors = (
            [f"{side}.{name}" for name in coordinates] for side in ("point", "other")
        )
        return with_columns(pairs, distance=euclidean_distance(*vectors)).drop(
            "grid", "cell"
        )

    # The level 0 samples guarantee every point k candidates, or all eligible ones if there are fewer.
    samples = _prune_candidates(candidates, ["grid", "cell"], owner, k)
    sample_knn = _top_k_by_distance(
        compute_distances(
            _assign_grid_cells(queries, "point", coordinates), samples
        ).distinct(),
        k,
    )
    bounds = sample_knn.groupBy("point").agg(
        *named(bound=f"max(distance) + {_EPSILON}")
    )

    within_bound = compute_distances(
        _cells_within_bound(bounds, coordinates), candidates
    ).filter("distance <= bound")
    return _top_k_by_distance(within_bound.drop("bound"), k)


def _top_k_by_distance(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(pairs, ["point"], ["distance", "other"], k)


def _prune_candidates(
    candidates: DataFrame, keys: Sequence[str], owner: str, k: int
) -> DataFrame:
    """Keep at most 2k candidates per group and k per owner, so excluding any one owner leaves k if available."""
    per_owner = top_per_group(candidates, [*keys, f"other.{owner}"], ["other"], k)
    return top_per_group(per_owner, keys, ["other"], 2 * k).drop("place")


def _assign_grid_cells(
    df: DataFrame, point_column: str, coordinates: Sequence[str]
) -> DataFrame:
    cell_indices = ", ".join(
        f"int(floor({point_column}.{name} / {_CELL_WIDTH}))" for name in coordinates
    )
    exploded = df.selectExpr(
        point_column, f"explode(sequence(0, {_FINEST_GRID})) AS grid"
    )
    return with_columns(exploded, cell=f"array({cell_indices})")


def _cells_within_bound(bounds: DataFrame, coordinates: Sequence[str]) -> DataFrame:
    """Enumerate the cells within each point's search radius, axis by axis to skip out-of-range corners."""
    grid_level = f"int(least(greatest(floor(2 - 2 * log2(bound)), 0), {_FINEST_GRID}))"
    probes = with_columns(
        bounds,
        grid=grid_level,
        cell="CAST(array() AS array<int>)",
        room="bound * bound",
    )
    for name in coordinates:
        min_cell, max_cell = (
            f"int(floor((point.{name} {sign} sqrt(room)) / {_CELL_WIDTH}))"
            for sign in "-+"
        )
        gap = f"greatest(0, step * {_CELL_WIDTH} - point.{name}, point.{name} - (step + 1) * {_CELL_WIDTH})"
        probes = with_columns(
            probes, step=f"explode(sequence(greatest({min_cell}, 0), {max_cell}))"
        )
        probes = with_columns(
            probes,
            cell="array_append(cell, step)",
            room=f"greatest(room - pow({gap}, 2), 0)",
        )
    return probes.select("point", "bound", "grid", "cell")

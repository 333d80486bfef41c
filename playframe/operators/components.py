"""Connected components by randomised contraction.

Each iteration relabels every node with the lowest-ranked node in its neighbourhood and updates the edges to
match. A new random ranking shrinks any graph, including long chains, by a constant fraction, so the number of
iterations is logarithmic. See Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). High-degree nodes are skew-safe because they only go through aggregations and lookup joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playframe.operators.columns import named, with_columns
from playframe.operators.groups import with_group_aggregates
from playframe.operators.joins import lookup_join
from playframe.sources.scratch import materialize


def with_connected_components(
    df: DataFrame, member: str, links: Sequence[str]
) -> DataFrame:
    """Add a component ID, ``group``, for members connected directly or transitively by equal ``links`` values.

    The ID is one of the component's ``member`` values, which must not be null. ``df`` is read several times.
    """
    hubs = with_group_aggregates(
        df.select(member, *links), links, _hub=f"min({member})"
    )
    labels = find_connected_components(hubs.selectExpr(f"{member} AS a", "_hub AS b"))
    return _relabel_nodes(with_columns(df, group=member), "group", labels)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the component label (``name``) of each ``node`` connected to another by an edge (``a``, ``b``)."""
    labels = edges.selectExpr("a AS node", "a AS name").limit(0)
    mappings = []
    while not (edges := _normalize_edges(edges)).isEmpty():
        mappings.append(_min_neighbours(edges, step=len(mappings)))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        )
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "name", labels)
    return materialize(labels, "components")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(undirected.distinct(), "edges")


def _min_neighbours(edges: DataFrame, step: int) -> DataFrame:
    # The initial edges point to low IDs, so rank by ID first. Each ranking is used for two iterations,
    # the number needed to contract a star graph.
    seed = step // 2
    a, b = (
        f"struct({f'xxhash64({seed}, {node})' if seed else 0} AS rank, {node} AS node)"
        for node in ("a", "b")
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({a}, {b}) AS offer"
    )
    return candidates.groupBy("node").agg(*named(name="min(offer).node"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, labels.toDF(column, "_new_name"), [column])
    return with_columns(joined, **{column: f"coalesce(_new_name, {column})"}).drop(
        "_new_name"
    )

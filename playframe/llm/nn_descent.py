"""Approximate nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, WWW 2011).

Each node has a bounded neighbour list. Every pass runs a local join over each node's forward and reverse neighbours
and keeps the top candidates per list. Leaves of random projection trees initialise the lists and add new candidates
on every pass, because in high dimensions an isolated pair has no common neighbours. A link is a pair at or above
the similarity threshold, and a list that contains only links may grow to hold more.

Iteration stops when enough trees have been built to find isolated pairs, the link count has converged and a
brute-force audit confirms the recall. Full and non-full lists are evaluated separately, because a large cluster of
near-duplicates fills its lists immediately and would dominate the metrics.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.errors import DataQualityError
from playframe.functions.sql import literal
from playframe.llm.vectors import count_exact_neighbours, hyperplane_codes, local_joins
from playframe.operators.columns import named, with_columns
from playframe.operators.groups import top_per_group
from playframe.operators.joins import lookup_join
from playframe.sources.scratch import ScratchTables

_GROUP_BATCH_SIZE = 256
_AUDIT_SLICE_BATCH_SIZE = 8
_QUERY_BATCH_SIZE = 2048


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for the NN-descent search.

    A neighbour list holds ``neighbours`` entries, or up to ``max_neighbours`` links. Each pass adds ``trees`` trees
    with about ``leaf_size`` nodes per leaf.

    The recall audit compares a hash-based sample against all nodes. The sample starts at about ``audit_size`` nodes
    and grows until ``audit_linked`` of them have links but too few to fill a list, or all nodes are sampled.

    The search stops once the probability that every tree separates a pair at the threshold is at most ``max_miss``
    and, for both full and non-full lists, link growth is at most ``tolerance`` and recall reaches ``min_recall``.
    It raises an error if the miss probability and recall targets are not met within ``max_passes``.
    """

    neighbours: int = 6
    max_neighbours: int = 24
    trees: int = 6
    leaf_size: int = 128
    audit_size: int = 2048
    min_recall: float = 0.95
    tolerance: float = 0.02
    max_passes: int = 40
    audit_linked: int = 200
    max_miss: float = 0.001


@dataclass(frozen=True)
class NeighbourGraph:
    """Result of an NN-descent search.

    ``links`` (``node``, ``neighbour``, ``cosine``) contains the neighbour list entries at or above the threshold.
    ``bridges`` (``node``, ``neighbour``) preserves connectivity for every link found, including those that did not
    fit in a list. ``recall`` is the audited fraction of expected links found, with expected counts capped at list
    capacity. It is the lower of the values for full and non-full lists, or None if there are no links.
    """

    links: DataFrame
    bridges: DataFrame
    recall: float | None


def build_neighbour_graph(
    nodes: DataFrame, threshold: float, config: NNDescentConfig, scratch: ScratchTables
) -> NeighbourGraph:
    """Build an approximate nearest-neighbour graph over ``nodes``.

    Each row needs a unique ``node``, a ``label`` and a finite, non-zero ``embedding``. Only vectors with the same
    label and dimension are compared. ``nodes`` is read on every pass, and the result is stored in ``scratch``.
    """
    is_link = f"cosine >= {literal(float(threshold))}"
    expected_counts = _compute_audit_counts(nodes, threshold, config)
    nodes_with_depth = scratch.keep(_with_tree_depth(nodes, config.leaf_size))
    neighbour_lists = scratch.keep(
        nodes.selectExpr(
            "node", "node AS neighbour", "0D AS cosine", "true AS fresh"
        ).limit(0)
    )
    bridges = scratch.keep(neighbour_lists.select("node", "neighbour"))
    min_passes = _estimate_min_passes(
        nodes_with_depth.agg(F.max("depth")).first()[0] or 0, threshold, config
    )
    n_full, recall = 0, 0.0
    for pass_index in range(config.max_passes):
        leaves = scratch.keep(_assign_leaves(nodes_with_depth, config, pass_index))
        groups = _split_large_leaves(leaves, config.leaf_size).unionByName(
            _build_neighbourhoods(neighbour_lists, config)
        )
        candidates = scratch.keep(
            _generate_candidates(
                groups,
                _with_similarity_floors(nodes, neighbour_lists, threshold, config),
                threshold,
                config,
            )
        )
        stale_tables = leaves, candidates, neighbour_lists, bridges
        neighbour_lists = scratch.keep(
            _update_neighbour_lists(
                neighbour_lists, candidates.filter("NOT isnan(cosine)"), is_link, config
            )
        )
        bridges = scratch.keep(
            bridges.union(candidates.filter("isnan(cosine)").drop("cosine")).distinct()
        )
        scratch.release(*stale_tables)

        prev_n_full = n_full
        n_full, n_old, n_fresh, recall = _measure_progress(
            neighbour_lists.filter(is_link), expected_counts, config.max_neighbours
        )
        converged = (
            n_full <= prev_n_full * (1 + config.tolerance)
            and n_fresh <= n_old * config.tolerance
        )
        if (
            pass_index
            and pass_index + 1 >= min_passes
            and converged
            and (recall is None or recall >= config.min_recall)
        ):
            break
    if recall is not None and recall < config.min_recall:
        raise DataQualityError(
            f"the audited recall is {recall:.3f} after {config.max_passes} passes"
        )
    if min_passes > config.max_passes:
        raise DataQualityError(
            f"lone pairs need {min_passes} passes, but max_passes is {config.max_passes}"
        )
    return NeighbourGraph(
        neighbour_lists.filter(is_link).drop("fresh"), bridges, recall
    )


def _estimate_min_passes(depth: int, threshold: float, config: NNDescentConfig) -> int:
    """Estimate the passes needed to find a pair at the threshold.

    A random hyperplane separates a pair with probability angle / pi.
    """
    collision_prob = (1 - math.acos(np.clip(threshold, -1, 1)) / math.pi) ** depth
    if not 0 < collision_prob < 1:
        return 1
    return math.ceil(
        math.log(config.max_miss) / math.log1p(-collision_prob) / config.trees
    )


def _with_tree_depth(nodes: DataFrame, leaf_size: int) -> DataFrame:
    depths = nodes.groupBy("label").agg(
        *named(depth=f"CAST(greatest(ceil(log2(count(*) / {leaf_size})), 1) AS int)")
    )
    return lookup_join(nodes.select("node", "label", "embedding"), depths, ["label"])


def _assign_leaves(
    nodes_with_depth: DataFrame, config: NNDescentConfig, seed: int
) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def compute_codes(embeddings: pa.Array) -> pa.Array:
        return hyperplane_codes(embeddings, config.trees, seed)

    tree_codes = nodes_with_depth.select(
        "node",
        "label",
        "depth",
        F.posexplode_outer(compute_codes("embedding")).alias("tree", "code"),
    )
    return tree_codes.selectExpr(
        f"xxhash64({seed}, label, tree, code % shiftleft(1L, depth)) AS group", "node"
    )


def _split_large_leaves(leaves: DataFrame, leaf_size: int) -> DataFrame:
    """Salt leaves larger than twice ``leaf_size``, since hyperplanes cannot split a cluster of near-duplicates."""
    salt_counts = (
        leaves.groupBy("group")
        .agg(*named(shares=f"ceil(count(*) / {2 * leaf_size})"))
        .filter("shares > 1")
    )
    return lookup_join(leaves, salt_counts, ["group"]).selectExpr(
        "xxhash64(group, pmod(xxhash64(group, node), shares)) AS group",
        "node",
        "true AS fresh",
    )


def _build_neighbourhoods(
    neighbour_lists: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Group each node's forward neighbours with its nearest reverse neighbours."""
    reverse = top_per_group(
        neighbour_lists, ["neighbour"], ["cosine DESC", "node"], config.neighbours
    )
    forward = neighbour_lists.selectExpr("node AS group", "neighbour AS node", "fresh")
    return forward.union(reverse.select("neighbour", "node", "fresh"))


def _with_similarity_floors(
    nodes: DataFrame,
    neighbour_lists: DataFrame,
    threshold: float,
    config: NNDescentConfig,
) -> DataFrame:
    """Add ``floor``, the cosine similarity a candidate must exceed to enter a node's neighbour list."""
    below_threshold = literal(float(np.nextafter(threshold, -np.inf)))
    floor_expr = f"""CASE WHEN count(*) >= {config.max_neighbours} THEN min(cosine)
                     WHEN count(*) >= {config.neighbours} THEN least(min(cosine), {below_threshold}) END"""
    floors = neighbour_lists.groupBy("node").agg(*named(floor=floor_expr))
    return lookup_join(nodes, floors, ["node"]).selectExpr(
        "node", "label", "embedding", "coalesce(floor, -2D) AS floor"
    )


def _generate_candidates(
    groups: DataFrame, nodes: DataFrame, threshold: float, config: NNDescentConfig
) -> DataFrame:
    def run_local_joins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _GROUP_BATCH_SIZE):
                group_batch = batch["members"][start : start + _GROUP_BATCH_SIZE]
                yield local_joins(
                    group_batch, threshold, config.neighbours, config.max_neighbours
                )

    members = lookup_join(groups, nodes, ["node"], "inner").repartition("group")
    grouped = members.groupBy("group", "label", F.size("embedding")).agg(
        *named(
            members="sort_array(collect_list(struct(node, fresh, floor, embedding)))"
        )
    )
    # A node can be both a forward and a reverse neighbour. Keep its last entry, since fresh entries sort last.
    dedup_expr = "filter(members, (member, n) -> NOT member.node <=> get(members, n + 1).node) AS members"
    active_groups = grouped.filter(
        "size(members) > 1 AND array_contains(members.fresh, true)"
    ).selectExpr(dedup_expr)
    return active_groups.mapInArrow(
        run_local_joins, "node bigint, neighbour bigint, cosine double"
    )


def _update_neighbour_lists(
    neighbour_lists: DataFrame,
    candidates: DataFrame,
    is_link: str,
    config: NNDescentConfig,
) -> DataFrame:
    """Merge in the candidates and keep the top entries per node. Only links are kept beyond rank ``neighbours``."""
    entries = with_columns(neighbour_lists, fresh="false").unionByName(
        with_columns(candidates, fresh="true")
    )
    merged = entries.groupBy("node", "neighbour").agg(
        *named(cosine="max(cosine)", fresh="min(fresh)")
    )
    ranked = top_per_group(
        merged, ["node"], ["cosine DESC", "neighbour"], config.max_neighbours
    )
    return ranked.filter(f"place <= {config.neighbours} OR {is_link}").drop("place")


def _compute_audit_counts(
    nodes: DataFrame, threshold: float, config: NNDescentConfig
) -> dict[int, int]:
    """Return the expected link count, capped at ``max_neighbours``, for each audited node that has links."""
    vectors = nodes.select("node", "label", "embedding")
    n_slices = math.ceil(vectors.count() / config.audit_size)
    non_full_counts, full_counts, start = {}, {}, 0
    while start < n_slices and (
        not start or len(non_full_counts) < config.audit_linked
    ):
        end = start + min(start + 1, _AUDIT_SLICE_BATCH_SIZE)
        sample = vectors.filter(
            f"pmod(xxhash64(node), {n_slices}) BETWEEN {start} AND {end - 1}"
        )
        for node, n_links in _count_exact_links(vectors, sample.toArrow(), threshold):
            if n_links < config.max_neighbours:
                non_full_counts[node] = n_links
            elif len(full_counts) < config.audit_size:
                full_counts[node] = config.max_neighbours
        start = end
    return non_full_counts | full_counts


def _count_exact_links(
    vectors: DataFrame, sample: pa.Table, threshold: float
) -> list[tuple[int, int]]:
    """Return (node, exact link count) for each node in ``sample`` that has links, ordered by node hash."""
    queries = vectors.sparkSession.sparkContext.broadcast(sample.combine_chunks())

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(queries.value), np.int64)
        for batch in batches:
            for start in range(0, len(counts), _QUERY_BATCH_SIZE):
                query_slice = slice(start, start + _QUERY_BATCH_SIZE)
                counts[query_slice] += count_exact_neighbours(
                    batch, queries.value[query_slice], threshold
                )
        yield pa.record_batch(
            {"node": queries.value["node"].to_numpy(), "n": counts}
        ).filter(counts > 0)

    link_counts = (
        vectors.mapInArrow(count_partition_links, "node bigint, n bigint")
        .groupBy("node")
        .sum("n")
    )
    hashed_rows = link_counts.select(F.xxhash64("node"), "*").collect()
    queries.destroy()
    return [(node, n_links) for _, node, n_links in sorted(hashed_rows)]


def _measure_progress(
    links: DataFrame, expected_counts: dict[int, int], capacity: int
) -> tuple[int, int, int, float | None]:
    """Return the number of full lists, the old and fresh link counts in non-full lists, and the recall.

    Recall is computed separately for full and non-full lists, and the lower value is returned.
    """
    link_counts = links.groupBy("node").agg(
        *named(n="count(*)", n_fresh="count_if(fresh)")
    )
    audit_entry = F.when(
        F.col("node").isin(list(expected_counts)), F.struct("node", "n")
    )
    n_full, n_old, n_fresh, audit_rows = link_counts.agg(
        F.expr(f"count_if(n >= {capacity})"),
        F.expr(f"coalesce(sum(n - n_fresh) FILTER (WHERE n < {capacity}), 0)"),
        F.expr(f"coalesce(sum(n_fresh) FILTER (WHERE n < {capacity}), 0)"),
        F.collect_list(audit_entry),
    ).first()
    actual_counts = dict(audit_rows)
    recalls_by_group = defaultdict(list)
    for node, n_expected in expected_counts.items():
        recalls_by_group[n_expected < capacity].append(
            min(actual_counts.get(node, 0) / n_expected, 1)
        )
    return (
        n_full,
        n_old,
        n_fresh,
        min(
            (float(np.mean(recalls)) for recalls in recalls_by_group.values()),
            default=None,
        ),
    )

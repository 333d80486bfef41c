"""Executor-side vector operations for nearest-neighbour search. Cosine similarities use double precision."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playframe.llm.arrays import (
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    normalize_rows,
)

# Bits per hyperplane code: enough to partition 10^14 vectors with the same label into leaves.
CODE_BITS = 40

_AUDIT_BLOCK_ROWS = 1024


def directions(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first scaling by its largest absolute component to avoid overflow when squaring."""
    matrix = matrix.astype(np.float64)
    return normalize_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def group_by_dimension(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct embedding dimension."""
    values, lengths = flatten_lists(embeddings)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, directions(
            values[
                concat_ranges(lengths_to_offsets(lengths)[rows], lengths[rows])
            ].reshape(-1, length)
        )


def hyperplane_codes(embeddings: pa.Array, n_trees: int, seed: int) -> pa.Array:
    """Compute a random-hyperplane LSH code for each vector and tree, with one sign bit per hyperplane."""
    codes = np.zeros((len(embeddings), n_trees), np.int64)
    for rows, vectors in group_by_dimension(embeddings):
        for tree in range(n_trees):
            planes = np.random.default_rng([seed, tree]).standard_normal(
                (vectors.shape[1], CODE_BITS)
            )
            codes[rows, tree] = (vectors @ planes > 0) @ (1 << np.arange(CODE_BITS))
    return pa.ListArray.from_arrays(np.arange(len(codes) + 1) * n_trees, codes.ravel())


def local_joins(
    groups: pa.Array, threshold: float, neighbours: int, max_neighbours: int
) -> pa.RecordBatch:
    """Compare all pairs of members (``node``, ``embedding``, ``floor``, ``fresh``) within each small group.

    Emits each member's nearest candidates above its ``floor``. Pairs where neither member is fresh were already
    compared and are skipped. Rows with a NaN ``cosine`` record connectivity, even if the neighbour lists are full.
    """
    members = groups.flatten()
    nodes, floors, fresh = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "floor", "fresh")
    )
    values, lengths = flatten_lists(members.field("embedding"))
    offsets, edges = lengths_to_offsets(lengths), []
    for start, end in pairwise(
        lengths_to_offsets(pc.list_value_length(groups).to_numpy())
    ):
        ids = nodes[start:end]
        vectors = directions(
            values[offsets[start] : offsets[end]].reshape(len(ids), -1)
        )
        similarities = vectors @ vectors.T
        np.fill_diagonal(similarities, -np.inf)
        adjacency = similarities >= threshold

        top_indices = np.argsort(-similarities, axis=1, kind="stable")[
            :, :max_neighbours
        ]
        top_similarities = np.take_along_axis(similarities, top_indices, axis=1)
        is_eligible = (np.arange(top_indices.shape[1]) < neighbours) | (
            top_similarities >= threshold
        )
        is_new_pair = fresh[start:end, None] | fresh[start:end][top_indices]
        rows, ranks = np.nonzero(
            is_eligible & is_new_pair & (top_similarities > floors[start:end, None])
        )
        edges.append(
            (ids[rows], ids[top_indices[rows, ranks]], top_similarities[rows, ranks])
        )
        if adjacency.any():
            roots = _component_roots(adjacency)
            rows = np.flatnonzero(roots != np.arange(len(ids)))
            edges.append((ids[rows], ids[roots[rows]], np.full(len(rows), np.nan)))
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*edges)],
        ["node", "neighbour", "cosine"],
    )


def count_exact_neighbours(
    batch: pa.RecordBatch, queries: pa.Table, threshold: float
) -> np.ndarray:
    """Count by brute force each query's same-label neighbours in ``batch`` that meet ``threshold``, excluding itself."""
    counts = np.zeros(len(queries), np.int64)
    labels = queries["label"].unique()
    query_labels = pc.index_in(queries["label"], labels).to_numpy()
    for start in range(0, len(batch), _AUDIT_BLOCK_ROWS):
        block = batch[start : start + _AUDIT_BLOCK_ROWS]
        comparable = (
            query_labels[:, None]
            == pc.index_in(block["label"], labels).fill_null(-1).to_numpy()
        )
        comparable &= queries["node"].to_numpy()[:, None] != block["node"].to_numpy()
        block_by_dim = {
            vectors.shape[1]: (rows, vectors)
            for rows, vectors in group_by_dimension(block["embedding"])
        }
        for query_rows, vectors in group_by_dimension(queries["embedding"]):
            if vectors.shape[1] in block_by_dim:
                rows, candidates = block_by_dim[vectors.shape[1]]
                counts[query_rows] += (
                    (vectors @ candidates.T >= threshold)
                    & comparable[np.ix_(query_rows, rows)]
                ).sum(axis=1)
    return counts


def count_block_links(
    threshold: float, hosts: pa.Table, visitors: pa.Table
) -> pa.Table:
    """Count each node's links to the other table, weighted by ``copies``. ``crowded`` hosts get no count of their own."""
    ((_, host_vectors),), ((_, visitor_vectors),) = group_by_dimension(
        hosts["embedding"]
    ), group_by_dimension(visitors["embedding"])
    host_ids = hosts["node"].to_numpy()
    visitor_ids = visitors["node"].to_numpy()
    adjacency = (visitor_vectors @ host_vectors.T >= threshold) & (
        visitor_ids[:, None] != host_ids
    )
    host_links = np.where(
        hosts["crowded"].to_numpy(), 0, visitors["copies"].to_numpy() @ adjacency
    )
    links = np.concatenate([adjacency @ hosts["copies"].to_numpy(), host_links])
    return pa.table(
        {"node": np.concatenate([visitor_ids, host_ids]), "n_links": links}
    ).filter(links > 0)


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while not np.array_equal(
        parents := np.minimum(
            roots, np.where(adjacency, roots, len(roots)).min(axis=1)
        ),
        roots,
    ):
        roots = parents[parents]
    return roots

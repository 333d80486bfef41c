"""Ridge regression on indicator features, solved with the preconditioned conjugate gradient method.

Each iteration multiplies the normal matrix by a vector. The product is computed directly from the observations, so
the matrix, which would hold every co-occurring pair of terms, is never materialized. Observations that share terms
are packed into blocks, and the vectors are partitioned into slices. The slice entries that each block needs are
precomputed, so an iteration shuffles only numeric arrays between slices and blocks. Only a few sums are collected
to the driver.

The preconditioner is diagonal (Jacobi), except for the highest-weight ("heavy") terms. Terms that almost always
co-occur would need more iterations as their observation count grows, so the heavy terms share one slice whose
submatrix is inverted in full.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation

from playframe.functions.sql import literal
from playframe.operators.columns import named, with_columns
from playframe.operators.joins import force_shuffle_join
from playframe.session import session_settings
from playframe.sources.scratch import ScratchTables, materialize

_TOLERANCE = 1e-9
_MAX_STEPS = 10_000

# A cell is an (observation, term) pair, and a use is a (block, term) pair.
_CELLS_PER_BLOCK = 1 << 20
_USES_PER_SLICE = 1 << 18

_N_HEAVY = 512
_HEAVY_SLICE = -1
_DENSE_ROWS = 4096

# Each block or slice is a multi-megabyte row, so the default reader batch of 4,096 rows is too large.
_LARGE_ROW_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "8"}

_BLOCK_SCHEMA = (
    "block bigint, terms array<string>, starts binary, cells binary, weights binary"
)
_STATE_VECTORS = ["diagonal", "effect", "residual", "direction"]
_DERIVED_VECTORS = ["product", "scaled_residual", "scaled_product"]

# These determine the step size and next search direction. They are observed while the matrix product is written.
_INNER_PRODUCTS = ["error", "curvature", "overlap", "growth"]


class _BlockMatrix(NamedTuple):
    """Packed observations partitioned by block and their routing table by slice, each in ``n_tasks`` partitions.

    A slice's ``routes`` list the ``positions`` that each block needs. A block's ``places`` map the received entries,
    in slice order, to its local term indices. The heavy slice also stores the ``inverse`` of its submatrix.
    """

    blocks: DataFrame
    slices: DataFrame
    n_tasks: int


def fit_effects(observations: DataFrame, penalty: float) -> DataFrame:
    """Fit one ``effect`` per ``term`` and return it with the total ``weight`` of the term's observations.

    ``observations`` has the columns ``terms`` (an array of distinct strings), ``weight`` and ``target``, and is
    scanned three times. The effects minimise the weighted sum of (target - the sum of its terms' effects) squared,
    plus ``penalty`` times the sum of squared effects.
    """
    with_sort_keys = observations.filter("size(terms) > 0").select(
        "terms",
        *named(
            weight="double(weight)",
            highest="array_max(terms)",
            lowest="array_min(terms)",
        ),
    )
    with ScratchTables("ridge") as scratch, session_settings(
        observations.sparkSession, _LARGE_ROW_CONF
    ):
        packed = scratch.keep(
            with_sort_keys.orderBy("highest", "lowest")
            .select("terms", "weight")
            .mapInArrow(_pack_blocks, _BLOCK_SCHEMA)
        )
        n_blocks, n_block_terms = packed.selectExpr(
            "count(*)", "coalesce(sum(size(terms)), 0)"
        ).first()
        n_slices = n_block_terms // _USES_PER_SLICE + 1
        n_partitions = max(
            2,
            n_slices,
            min(n_blocks, packed.sparkSession.sparkContext.defaultParallelism),
        )
        terms = _index_terms(observations, n_slices, scratch)
        matrix = _build_block_matrix(packed, terms, penalty, n_partitions, scratch)
        try:
            solution = _descend(
                scratch.keep(_initial_state(terms, penalty)), matrix, penalty, scratch
            )
            effects = force_shuffle_join(
                solution.selectExpr("slice", "posexplode(effect) AS (position, effect)")
            )
            return materialize(
                terms.join(effects, ["slice", "position"]).select(
                    "term", "weight", "effect"
                ),
                "effects",
            )
        finally:
            matrix.blocks.unpersist()
            matrix.slices.unpersist()


def _index_terms(
    observations: DataFrame, n_slices: int, scratch: ScratchTables
) -> DataFrame:
    terms = with_columns(observations, term="explode(terms)").groupBy("term")
    totals = scratch.keep(
        terms.agg(*named(weight="sum(weight)", residual="sum(double(weight) * target)"))
    )
    heavy_terms = (
        totals.orderBy("weight", "term", ascending=False)
        .limit(_N_HEAVY)
        .selectExpr("term", "true AS is_heavy")
    )
    sliced_terms = with_columns(
        totals.join(heavy_terms, "term", "left"),
        slice=f"if(is_heavy, {_HEAVY_SLICE}, pmod(xxhash64(term), {n_slices}))",
    )
    return scratch.keep(
        with_columns(
            sliced_terms,
            position="row_number() OVER (PARTITION BY slice ORDER BY term) - 1",
        )
    )


def _initial_state(terms: DataFrame, penalty: float) -> DataFrame:
    """Build the initial solver state. The search direction starts at zero, so the first iteration only computes it."""
    zeros = "array_repeat(0D, int(count(*)))"
    diagonal = _collect_ordered(f"double(weight + {literal(penalty)})", "position")
    residual = _collect_ordered("coalesce(residual, 0D)", "position")
    return terms.groupBy("slice").agg(
        *named(diagonal=diagonal, effect=zeros, residual=residual, direction=zeros)
    )


def _build_block_matrix(
    packed: DataFrame,
    terms: DataFrame,
    penalty: float,
    n_partitions: int,
    scratch: ScratchTables,
) -> _BlockMatrix:
    """Build the block and slice tables, materialized before caching so that iterations do not carry their lineage."""
    block_terms = packed.selectExpr("block", "posexplode(terms) AS (place, term)").join(
        force_shuffle_join(terms), "term"
    )
    routes = block_terms.groupBy("block", "slice").agg(
        *named(uses="sort_array(collect_list(struct(position, place)))")
    )
    routes = scratch.keep(
        routes.selectExpr(
            "block", "slice", "uses.position AS positions", "uses.place AS places"
        )
    )
    local_indices = routes.groupBy("block").agg(
        *named(places=f"flatten({_collect_ordered('places', 'slice')})")
    )
    slices = routes.groupBy("slice").agg(
        *named(routes="sort_array(collect_list(struct(block, positions)))")
    )
    blocks = (
        packed.drop("terms")
        .repartition(n_partitions, "block")
        .join(local_indices.hint("shuffle_hash"), "block")
    )
    blocks = scratch.keep(blocks).repartition(n_partitions, "block")
    inverse = _invert_heavy_slice(
        blocks.drop("places"), routes.filter(f"slice = {_HEAVY_SLICE}"), penalty
    )
    slices = scratch.keep(
        slices.join(force_shuffle_join(inverse), "slice", "left")
    ).repartition(n_partitions, "slice")
    return _BlockMatrix(blocks.persist(), slices.persist(), n_partitions)


def _invert_heavy_slice(
    blocks: DataFrame, routes: DataFrame, penalty: float
) -> DataFrame:
    def invert(pairs: pa.Table) -> pa.Table:
        first, second, weight = (
            pairs[name].to_numpy() for name in ("first", "second", "weight")
        )
        matrix = penalty * np.eye(first.max() + 1)
        matrix[first, second] += weight
        return pa.table(
            {
                "slice": [_HEAVY_SLICE],
                "inverse": [np.linalg.pinv(matrix, hermitian=True).tobytes()],
            }
        )

    pairs = blocks.join(routes.hint("shuffle_hash"), "block").mapInArrow(
        _compute_cooccurrence_weights,
        "slice bigint, first int, second int, weight double",
    )
    totals = pairs.groupBy("slice", "first", "second").agg(*named(weight="sum(weight)"))
    return totals.groupBy("slice").applyInArrow(invert, "slice bigint, inverse binary")


def _descend(
    saved: DataFrame, matrix: _BlockMatrix, penalty: float, scratch: ScratchTables
) -> DataFrame:
    state, initial_error = saved, None
    metric_exprs = named(**{name: f"sum({name})" for name in _INNER_PRODUCTS})
    for _ in range(_MAX_STEPS):
        metrics, previous_saved = Observation(), saved
        saved = scratch.keep(
            _with_matrix_product(state, matrix, penalty).observe(metrics, *metric_exprs)
        )
        scratch.release(previous_saved)
        error, curvature, cross_term, quadratic_term = map(
            metrics.get.get, _INNER_PRODUCTS
        )
        if not error:
            return saved

        step_size = error / curvature if curvature else 0.0
        initial_error = initial_error or error
        next_error = error - 2 * step_size * cross_term + step_size**2 * quadratic_term
        state = with_columns(
            saved,
            effect=_add_scaled_vector("effect", step_size, "direction"),
            residual=_add_scaled_vector("residual", -step_size, "product"),
        )
        if next_error <= _TOLERANCE**2 * initial_error:
            return state
        preconditioned_residual = _add_scaled_vector(
            "scaled_residual", -step_size, "scaled_product"
        )
        state = with_columns(
            state,
            direction=_add_scaled_vector(
                preconditioned_residual, next_error / error, "direction"
            ),
        )
    raise ArithmeticError(f"the regression did not converge in {_MAX_STEPS} steps")


def _with_matrix_product(
    state: DataFrame, matrix: _BlockMatrix, penalty: float
) -> DataFrame:
    """Add the ``product`` of the penalised normal matrix with ``direction``, and each slice's partial inner products."""
    blocks, slices, n_partitions = matrix
    routed_state = slices.join(
        state.select("slice", *_STATE_VECTORS)
        .repartition(n_partitions, "slice")
        .hint("shuffle_hash"),
        "slice",
    )
    message_expr = (
        "struct(route.block, transform(route.positions, i -> direction[i]) AS entries)"
    )
    messages = routed_state.selectExpr(
        "slice", f"inline(transform(routes, route -> {message_expr}))"
    ).repartition(n_partitions, "block")
    block_inputs = messages.groupBy("block").agg(
        *named(parcels="sort_array(collect_list(struct(slice, entries)))")
    )
    block_products = blocks.join(block_inputs.hint("shuffle_hash"), "block").mapInArrow(
        _multiply_blocks, "slice bigint, block bigint, entries array<double>"
    )
    partial_products = (
        block_products.repartition(n_partitions, "slice")
        .groupBy("slice")
        .agg(*named(shares=f"flatten({_collect_ordered('entries', 'block')})"))
    )
    columns = [
        f"{name} array<double>" for name in [*_STATE_VECTORS, *_DERIVED_VECTORS]
    ] + [f"{name} double" for name in _INNER_PRODUCTS]
    return routed_state.join(partial_products.hint("shuffle_hash"), "slice").mapInArrow(
        lambda batches: _sum_partial_products(batches, penalty),
        ", ".join(["slice bigint", *columns]),
    )


def _collect_ordered(value: str, order_by: str) -> str:
    return f"sort_array(collect_list(struct({order_by}, {value} AS value))).value"


def _add_scaled_vector(vector: str, factor: float, other: str) -> str:
    return f"zip_with({vector}, {other}, (x, y) -> x + {literal(factor)} * y)"


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive batches into blocks, each holding its distinct terms and its rows as a sparse matrix."""
    for block_index, batch in enumerate(_coalesce_batches(batches)):
        offsets = batch["terms"].offsets.to_numpy()
        cells = batch["terms"].flatten().dictionary_encode()
        arrays = {
            "starts": offsets[:-1] - offsets[0],
            "cells": cells.indices,
            "weights": batch["weight"],
        }
        block = {
            "block": [(TaskContext.get().partitionId() << 32) + block_index],
            "terms": _to_single_list_array(cells.dictionary),
        }
        yield pa.record_batch(
            block
            | {name: [np.asarray(array).tobytes()] for name, array in arrays.items()}
        )


def _unpack_block(block: pa.StructScalar) -> list[np.ndarray]:
    dtypes = {"starts": np.int32, "cells": np.int32, "weights": np.float64}
    return [
        np.frombuffer(block[name].as_buffer(), dtype) for name, dtype in dtypes.items()
    ]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_cells = [], 0
    for batch in batches:
        buffer.append(batch)
        n_cells += len(batch["terms"].flatten())
        if n_cells >= _CELLS_PER_BLOCK:
            yield pa.concat_batches(buffer)
            buffer, n_cells = [], 0
    if n_cells:
        yield pa.concat_batches(buffer)


def _compute_cooccurrence_weights(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each block's observation weights for every co-occurring pair of the terms indexed by ``places``."""
    for batch in batches:
        for block in batch.to_struct_array():
            row_offsets, cells, weights = _unpack_block(block)
            local_indices, positions = (
                block[name].values.to_numpy() for name in ("places", "positions")
            )
            term_to_column = np.full(cells.max() + 1, -1)
            matrix = np.zeros((len(local_indices), len(local_indices)))
            term_to_column[local_indices] = np.arange(len(local_indices))
            selected = np.flatnonzero(term_to_column[cells] >= 0)
            rows = np.searchsorted(row_offsets, selected, "right") - 1
            columns = term_to_column[cells[selected]]
            split_points = np.searchsorted(
                rows, np.arange(_DENSE_ROWS, len(row_offsets), _DENSE_ROWS)
            )
            for chunk_rows, chunk_columns in zip(
                np.split(rows, split_points), np.split(columns, split_points)
            ):
                unique_rows, row_indices = np.unique(chunk_rows, return_inverse=True)
                unique_columns, column_indices = np.unique(
                    chunk_columns, return_inverse=True
                )
                dense = np.zeros((len(unique_rows), len(unique_columns)))
                dense[row_indices, column_indices] = 1
                matrix[np.ix_(unique_columns, unique_columns)] += (
                    dense.T * weights[unique_rows]
                ) @ dense
            first, second = np.nonzero(matrix)
            pairs = {
                "first": positions[first],
                "second": positions[second],
                "weight": matrix[first, second],
            }
            yield pa.record_batch(
                {"slice": np.full(len(first), block["slice"].as_py()), **pairs}
            )


def _multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            row_offsets, cells, weights = _unpack_block(block)
            local_indices = block["places"].values.to_numpy()
            messages = block["parcels"].values
            vector = np.empty(len(local_indices))
            entry_offsets = messages.field("entries").offsets.to_numpy()
            vector[local_indices] = messages.field("entries").flatten().to_numpy()
            weighted_sums = weights * np.add.reduceat(vector.take(cells), row_offsets)
            product = np.bincount(
                cells, np.repeat(weighted_sums, np.diff(row_offsets, append=len(cells)))
            )
            block_ids = np.full(len(messages), block["block"].as_py())
            entries = pa.ListArray.from_arrays(
                entry_offsets - entry_offsets[0], product[local_indices]
            )
            yield pa.record_batch(
                {
                    "slice": messages.field("slice"),
                    "block": block_ids,
                    "entries": entries,
                }
            )


def _sum_partial_products(
    batches: Iterator[pa.RecordBatch], penalty: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            diagonal, effect, residual, direction = (
                row[name].values.to_numpy() for name in _STATE_VECTORS
            )
            positions = row["routes"].values.field("positions").flatten().to_numpy()
            product = penalty * direction + np.bincount(
                positions, row["shares"].values.to_numpy(), len(direction)
            )
            stacked = np.stack([residual, product])
            inverse = row["inverse"].as_py()
            scaled = (
                stacked @ np.frombuffer(inverse).reshape(len(diagonal), -1)
                if inverse
                else stacked / diagonal
            )
            vectors = map(
                _to_single_list_array,
                [diagonal, effect, residual, direction, product, *scaled],
            )
            elementwise_products = (
                residual * scaled[0],
                direction * product,
                product * scaled[0],
                product * scaled[1],
            )
            columns = [
                [row["slice"].as_py()],
                *vectors,
                *([values.sum()] for values in elementwise_products),
            ]
            yield pa.record_batch(
                dict(
                    zip(
                        ["slice", *_STATE_VECTORS, *_DERIVED_VECTORS, *_INNER_PRODUCTS],
                        columns,
                    )
                )
            )


def _to_single_list_array(items: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(items)], items)

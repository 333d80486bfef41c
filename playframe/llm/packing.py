"""Sequence packing for training data, using first-fit decreasing bin packing of document chunks."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.functions.sql import quoted
from playframe.operators.columns import named


class BinTree:
    """A tournament tree over the remaining capacity of each bin. Internal nodes hold the maximum of their children."""

    def __init__(self, n_bins: int, capacity: int):
        self._capacity = capacity
        self._first_leaf = 1 << (n_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it, in O(log n) time, and return the bin index and offset."""
        remaining, node = self._room, 1
        if not 0 <= length <= remaining[node]:
            raise ValueError(f"no bin has room for a length of {length}")
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items longest first and return their bin indices and offsets. Ties keep their input order."""
    tree = BinTree(len(lengths), capacity)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    for index in np.argsort(-lengths, kind="stable"):
        bins[index], offsets[index] = tree.place(int(lengths[index]))
    return bins, offsets


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    n_documents: int,
    group_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``doc_id``, ``start``, ``length``), e.g. from ``tokenize_documents``.

    Pieces are repartitioned round-robin, shuffled using ``seed`` and packed in independent groups of ``group_size``,
    which bounds memory per task. ``n_documents`` can be an estimate: it caps the partition count so that small
    inputs do not produce undersized groups. Sequence ids are unique but not consecutive.

    Ties in length follow the shuffled order. Every row is packed, including duplicates and null ids, and a null
    length counts as zero. Existing ``sequence_id`` and ``offset`` columns are replaced; all others are preserved.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 36
        for group in _rebatch(batches, group_size):
            bins, offsets = first_fit_decreasing(
                group["length"].fill_null(0).to_numpy(), capacity
            )
            packed = group.append_column("sequence_id", [next_id + bins]).append_column(
                "offset", [offsets]
            )
            yield from packed.to_batches()
            next_id += int(bins.max()) + 1

    max_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(max_partitions, math.ceil((n_documents + 1) / group_size))
    sort_key = F.expr(
        f"xxhash64({seed}, CAST(struct({', '.join(map(quoted, pieces.columns))}) AS string))"
    )
    shuffled = pieces.repartition(n_partitions).sortWithinPartitions(sort_key)
    return shuffled.mapInArrow(
        pack_partition,
        pieces.selectExpr("*", "0L AS sequence_id", "0L AS `offset`").schema,
    )


def build_training_sequences(
    packed: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per ``sequence_id``.

    ``n_tokens`` is the unpadded token count, and ``pieces`` records document boundaries for attention masks. ``ids``
    is padded to ``capacity`` unless ``n_tokens`` is a power of two, as those sequences form their own length buckets.
    """
    pad_bytes = pad_id.to_bytes(4, "little")
    sequences = packed.groupBy("sequence_id").agg(
        *named(
            n_tokens="sum(length)",
            parts="sort_array(collect_list(struct(`offset`, doc_id, start, length, ids)))",
        )
    )
    padded_length = f"CAST({len(pad_bytes)} * if(bit_count(n_tokens) = 1, n_tokens, {capacity}) AS int)"
    return sequences.select(
        "sequence_id",
        "n_tokens",
        *named(
            pieces="transform(parts, part -> struct(part.offset, part.doc_id, part.start, part.length))",
            ids=f"rpad(aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)), {padded_length}, X'{pad_bytes.hex()}')",
        ),
    )


def _rebatch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield tables of ``size`` rows. The last also includes the remainder, since small groups pack poorly."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while len(table) >= 2 * size:
            yield table[:size]
            table = table[size:]
        pending = table.to_batches()
    if pending:
        yield pa.Table.from_batches(pending)

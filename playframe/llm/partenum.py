"""PartEnum signatures: sets with Jaccard similarity at or above a threshold are guaranteed to share signatures.

See Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins" (VLDB 2006). Similar sets have similar
sizes and a small Hamming distance. Within a size band, the domain is hashed into partitions of three cells each.
Each pair of cells in a partition produces a signature, the hash of the set's elements in those cells, so it takes
two differing elements to invalidate all signatures of a partition.

All sets in a band rank signatures by the same rule. Each emits a prefix long enough that more than ``spare``
signatures remain valid against any similar set. The first ``spare + 1`` signatures that two similar sets share are
therefore emitted by both.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from playframe.llm.arrays import splitmix64

_CELLS = 3
_SUBSETS = np.array(list(combinations(range(_CELLS), _CELLS - 1)))

# Additional differing elements needed to invalidate the first, second and third signature of a partition.
_INVALIDATION_COST = np.array([1, 0, 1])

# Signatures with fewer elements than this often collide between unrelated sets, so they rank last.
_MIN_SELECTIVE_ELEMENTS = 3


@dataclass(frozen=True)
class SizeBand:
    """Signature parameters for pairs whose larger set has ``smallest`` to ``largest`` elements."""

    smallest: int
    largest: int
    parts: int
    spare: int


class PartEnum:
    """The PartEnum signature scheme for a Jaccard threshold in (0, 1].

    ``spare_ratio`` is the number of spare signatures per allowed difference. It does not affect results: higher
    values produce more rows but allow more boilerplate to be ignored.
    """

    def __init__(self, threshold: float, spare_ratio: float = 0.15):
        if not 0 < threshold <= 1:
            raise ValueError(f"the threshold must lie in (0, 1], not {threshold}")
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._common = ratio.numerator
        self._all = ratio.denominator
        # With this growth factor, about a third of the sets can also match sets in the next band.
        growth_factor = min(max(ratio**-3, 1.5), 2)
        self._bands = []
        min_size = 1
        while min_size < 1 << 40:
            max_size = math.floor(min_size * growth_factor)
            max_distance = math.floor(max_size * 2 * (1 - ratio) / (1 + ratio))
            n_spare = math.ceil(spare_ratio * self._most_differences(min_size))
            self._bands.append(
                SizeBand(min_size, max_size, (max_distance + n_spare) // 2 + 1, n_spare)
            )
            min_size = max_size + 1

    def similar(self, intersection_size, union_size):
        """Check the Jaccard threshold using exact integer arithmetic. Accepts scalars, arrays or Spark columns."""
        return intersection_size * self._all >= union_size * self._common

    def bands(self, size: int) -> list[SizeBand]:
        """Return the bands covering ``size`` and the sizes of larger similar sets. The empty set has no bands."""
        max_match_size = size * self._all // self._common
        return [
            band
            for band in self._bands
            if band.smallest <= max_match_size and size <= band.largest
        ]

    def signatures(self, elements: np.ndarray, band: SizeBand) -> np.ndarray:
        """Compute the signatures in ``band`` for a set of distinct, uniformly distributed uint64 values."""
        n_cells = band.parts * _CELLS
        cell_indices = (elements % np.uint64(n_cells)).astype(np.intp)
        cell_sums = np.zeros(n_cells, np.uint64)
        np.add.at(cell_sums, cell_indices, elements)
        subset_sums = _sum_per_subset(cell_sums).ravel()
        size_penalty = np.maximum(
            _MIN_SELECTIVE_ELEMENTS
            - _sum_per_subset(np.bincount(cell_indices, minlength=n_cells)),
            0,
        )

        rank_in_partition = size_penalty.argsort(axis=1, kind="stable").argsort(
            axis=1, kind="stable"
        )
        order = size_penalty.ravel().astype(np.int8).argsort(kind="stable")
        cumulative_cost = _INVALIDATION_COST[rank_in_partition.ravel()[order]].cumsum()
        prefix = order[
            : cumulative_cost.searchsorted(
                self._most_differences(len(elements)) + band.spare + 1
            )
            + 1
        ]
        return splitmix64(subset_sums[prefix], prefix + (band.smallest << 24)).view(
            np.int64
        )

    def _most_differences(self, size: int) -> int:
        return size * (self._all - self._common) // self._common


def _sum_per_subset(cell_values: np.ndarray) -> np.ndarray:
    """Sum cell values into a matrix with one row per partition and one column per subset."""
    partitions = cell_values.reshape(-1, _CELLS)
    return sum(partitions[:, cell_indices] for cell_indices in _SUBSETS.T)

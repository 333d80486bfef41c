"""Hashed word shingle sets and an index for exact one-to-many set overlap."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playframe.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from playframe.llm.words import split_words, hash_words


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``shingle_size`` words.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size`` words yields
    a single shingle of all its words; a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero padding separates consecutive texts and completes the shingle of a short text.
    starts = lengths_to_offsets(words.counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = hash_words(words.vocabulary)[
        words.codes
    ]
    shingles = 0
    for offset in range(shingle_size):
        shingles = splitmix64(padded[offset : starts[-1] + offset], shingles)
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return [
        _dedupe_sorted(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]


def _dedupe_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


class OverlapIndex:
    """An inverted index optimised for highly similar sets.

    Each set is stored as a delta: its symmetric difference from the core, the elements present in most sets. This
    preserves pairwise differences, and near-duplicates need only a few index entries each.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        elements, frequencies = np.unique(np.concatenate(sets), return_counts=True)
        self._core = elements[2 * frequencies > len(sets)]
        deltas = [self._departure(members) for members in sets]
        self._sizes = np.array([len(members) for members in sets])
        self._departure_sizes = np.array([len(delta) for delta in deltas])
        entries = np.concatenate(deltas)
        order = entries.argsort()
        self._entries, self._owners = (
            entries[order],
            lengths_to_segment_ids(self._departure_sizes)[order],
        )

    def overlaps(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of ``members`` with every indexed set."""
        delta = self._departure(members)
        starts = self._entries.searchsorted(delta)
        match_indices = concat_ranges(
            starts, self._entries.searchsorted(delta, "right") - starts
        )
        shared_counts = np.bincount(
            self._owners[match_indices], minlength=len(self._sizes)
        )
        difference_sizes = len(delta) + self._departure_sizes - 2 * shared_counts
        intersection = (len(members) + self._sizes - difference_sizes) // 2
        return intersection, intersection + difference_sizes

    def _departure(self, members: np.ndarray) -> np.ndarray:
        return np.setxor1d(members, self._core, assume_unique=True)

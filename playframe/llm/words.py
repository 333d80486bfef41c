"""Vectorised word splitting, word hashing and word-shape hashing for batches of texts."""

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from playframe.llm.arrays import splitmix64, lengths_to_offsets, concat_ranges

# Approximate batch size. Limits memory use, since intermediate arrays are many times larger than the input text.
BATCH_BYTES = 1 << 20
_BYTES_PER_ROW = 1 << 10

_SHAPE_OF_CATEGORY = {
    "Lu": "X",
    "Lt": "X",
    "Ll": "x",
    "Lm": "x",
    "Lo": "x",
    "Mn": "x",
    "Mc": "x",
    "Nd": "d",
}
_SHAPE_OF_CHARACTER = np.array(
    [
        ord(_SHAPE_OF_CATEGORY.get(unicodedata.category(chr(code)), chr(code)))
        for code in range(1 << 16)
    ],
    np.uint16,
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, and ``counts`` holds each text's word count."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so per-word operations can run once per distinct word."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(non_empty).dictionary_encode()
    counts = np.bincount(
        pc.list_parent_indices(tokens).filter(non_empty).to_numpy(),
        minlength=len(texts),
    )
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), counts)


def iter_batches(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive batches of whole texts, each exceeding ``batch_bytes`` by at most one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW)[
        :-1
    ]
    for start, end in pairwise(
        np.flatnonzero(np.diff(starts // batch_bytes, prepend=-1, append=-1))
    ):
        yield texts[start:end]


def map_batches(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to each batch and concatenate the results. It must return one value per text."""
    return pa.concat_arrays([func(batch) for batch in iter_batches(texts)])


def concat_texts(texts: pa.Array) -> str:
    """Concatenate all texts into one string with no separator."""
    text_list = pa.ListArray.from_arrays([0, len(texts)], texts)
    return pc.binary_join(text_list, pa.scalar("", texts.type))[0].as_py()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    return pd.util.hash_array(
        words.cast(pa.large_binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def hash_word_shapes(words: pa.Array, count_digits: bool = False) -> np.ndarray:
    """Return a 64-bit hash of each word's shape, e.g. ``XxXx,`` for ``McCoy,`` and ``d-d`` for ``555-0100``.

    With ``count_digits``, the length of each run of digits is part of the shape.
    """
    lengths = pc.utf8_length(words).to_numpy()
    offsets = lengths_to_offsets(lengths)
    symbols = _SHAPE_OF_CHARACTER.take(
        code_points(concat_texts(words)), mode="clip"
    ).astype(np.int32)
    is_run_start = np.diff(symbols, prepend=-1) != 0
    is_run_start[offsets[:-1][lengths > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    runs = symbols[run_starts].astype(np.int64)
    if count_digits:
        runs += (runs == ord("d")) * np.diff(run_starts, append=len(symbols)) << 16
    run_offsets = np.searchsorted(run_starts, offsets)
    prefix_sums = np.cumulative_sum(
        splitmix64(runs, concat_ranges(0, np.diff(run_offsets))), include_initial=True
    )
    return np.diff(prefix_sums[run_offsets])

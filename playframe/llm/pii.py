"""PII detection and redaction using a conditional random field (CRF) over word shapes.

Each line is tagged as a sequence of words. A word's features are its shape, its shape with digit counts, whether it
has leading or trailing punctuation and, if frequent in the training data, its lowercase form. The context window is
two words on each side. The model is trained on a small labelled dataset and broadcast, so tagging needs no shuffle.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from playframe.llm import crf
from playframe.llm.arrays import splitmix64, lengths_to_offsets, concat_ranges
from playframe.llm.corpus import limit_arrow_batches, unique_column_name, sanitize_text
from playframe.llm.pii_patterns import BASE_KINDS, find_base_spans
from playframe.llm.pii_values import OPENING_PUNCTUATION, find_valid_spans
from playframe.llm.spans import redact_spans
from playframe.llm.words import (
    TokenizedTexts,
    map_batches,
    hash_word_shapes,
    split_words,
    hash_words,
)

_CONTEXT_RADIUS = 2
_CONTEXT_WINDOW_SIZE = 2 * _CONTEXT_RADIUS + 1
_MIN_OCCURRENCES = 3

# Attribute id layout: the line boundary, one unknown id per attribute type, then the known attributes.
_LINE_BOUNDARY_ID = 0
_UNKNOWN_IDS = np.arange(1, 5)[:, None]
_FIRST_KNOWN_ID = 1 + len(_UNKNOWN_IDS)

_WORD = re.compile(r"\S+", re.ASCII)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "base": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF for tagging PII.

    Label 0 is non-PII and label n is ``kinds[n - 1]``. ``weights`` is indexed by window position, attribute and label.
    """

    kinds: list[str]
    attributes: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: pa.Array) -> dict[int, list[tuple[int, int, str]]]:
        """Return the predicted (start, end, kind) spans, keyed by text index."""
        words, word_offsets = _tokenize_lines(texts)
        attribute_ids = _encode_attributes(
            _hash_attributes(words.vocabulary), self.attributes
        )
        emissions = np.zeros((len(words.codes), len(self.transitions)), np.float32)
        for weights, context_codes in zip(self.weights, _iter_context_codes(words)):
            emissions += sum(weights.take(ids, axis=0) for ids in attribute_ids).take(
                context_codes, axis=0
            )
        labels = crf.viterbi(emissions, self.transitions, words.counts)
        tagged_indices = np.unique(
            word_offsets.searchsorted(np.flatnonzero(labels), "right") - 1
        ).tolist()
        return {
            i: list(
                self._spans(
                    texts[i].as_py(), labels[word_offsets[i] : word_offsets[i + 1]]
                )
            )
            for i in tagged_indices
        }

    def _spans(self, text: str, labels: np.ndarray) -> Iterator[tuple[int, int, str]]:
        for label, run in groupby(
            zip(labels.tolist(), _WORD.finditer(text)), key=lambda pair: pair[0]
        ):
            if label:
                words = [word for _, word in run]
                kind = self.kinds[label - 1]
                for start, end in find_valid_spans(
                    kind, text, words[0].start(), words[-1].end()
                ):
                    yield start, end, kind


def fit_pii_tagger(
    examples: DataFrame, max_examples: int = 5000, max_length: int = 1000
) -> PiiTagger:
    """Train a tagger on sentences with ``text`` and labelled PII ``spans`` (``start``, ``end``, ``kind``).

    Training uses a hash-based sample of up to ``max_examples`` distinct rows of at most ``max_length`` characters.
    Null texts and spans with a null field are ignored. With no examples, the tagger predicts no spans.
    """
    valid_spans_expr = (
        "filter(spans, span -> span.start < span.end AND span.kind IS NOT NULL)"
    )
    cleaned = examples.select(
        sanitize_text().alias("text"),
        F.expr(f"coalesce({valid_spans_expr}, array())").alias("spans"),
    )
    eligible = cleaned.where(F.length("text") <= max_length).distinct()
    sample = eligible.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()

    kinds = sorted({span.kind for row in sample for span in row.spans})
    labels = [
        _label(word, row.spans, kinds)
        for row in sample
        for word in _WORD.finditer(row.text)
    ]
    words, _ = _tokenize_lines(pa.array([row.text for row in sample], pa.string()))
    hashes = _hash_attributes(words.vocabulary)
    unique_hashes, counts = np.unique(hashes[:, words.codes], return_counts=True)
    known_hashes = unique_hashes[counts >= _MIN_OCCURRENCES]
    attribute_ids = _encode_attributes(hashes, known_hashes)
    n_attributes = _FIRST_KNOWN_ID + len(known_hashes)
    features = np.vstack(
        [
            attribute_ids[:, codes] + position * n_attributes
            for position, codes in enumerate(_iter_context_codes(words))
        ]
    ).T
    weights, transitions = crf.fit(
        features,
        np.array(labels, int),
        words.counts,
        (_CONTEXT_WINDOW_SIZE * n_attributes, len(kinds) + 1),
    )
    # Scores relative to the non-PII label stay small when summed over a line, so float32 is sufficient.
    weights = (weights - weights[:, :1]).reshape(_CONTEXT_WINDOW_SIZE, n_attributes, -1)
    return PiiTagger(
        kinds,
        known_hashes,
        weights.astype(np.float32),
        (transitions - transitions[0, 0]).astype(np.float32),
    )


def find_pii(docs: DataFrame, tagger: PiiTagger, output_col: str = "pii") -> DataFrame:
    """Add a column of PII spans (``start``, ``end``, ``kind``, ``base``) found in each document's full ``text``.

    Validated regex matches for ``BASE_KINDS`` are always included and flagged as ``base``. Tagger spans are added
    unless those matches fully cover them. Spans are sorted by start, then in ``BASE_KINDS`` order, other kinds last.

    Null or empty texts have no spans. All rows, including duplicates, and all other columns are preserved. An
    existing ``output_col`` column is replaced.
    """
    limit_arrow_batches(docs.sparkSession)
    tagger_broadcast = docs.sparkSession.sparkContext.broadcast(vars(tagger))

    def find_in_batch(texts: pa.Array) -> pa.Array:
        base_spans = defaultdict(list)
        for i in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            base_spans[i] = find_base_spans(texts[i].as_py())
        tagged_spans = PiiTagger(**tagger_broadcast.value).tag(texts)
        return pa.array(
            [
                _merge_spans(base_spans[i], tagged_spans.get(i, []))
                for i in range(len(texts))
            ],
            _SPANS_TYPE,
        )

    @F.arrow_udf("array<struct<start: int, end: int, kind: string, base: boolean>>")
    def find_spans(texts: pa.Array) -> pa.Array:
        return map_batches(find_in_batch, texts)

    return docs.withColumn(output_col, find_spans(sanitize_text()))


def redact_pii(docs: DataFrame, tagger: PiiTagger, marker: str = "<PII>") -> DataFrame:
    """Replace the spans detected by ``find_pii`` with ``marker``, preserving all rows, other columns and null texts."""
    spans_col = unique_column_name(docs, "_pii")
    return (
        find_pii(docs, tagger, spans_col)
        .withColumn("text", F.expr(redact_spans("text", spans_col, marker)))
        .drop(spans_col)
    )


def _label(word: re.Match, spans: list[Row], kinds: list[str]) -> int:
    overlapping = (
        span for span in spans if span.start < word.end() and word.start() < span.end
    )
    return next((kinds.index(span.kind) + 1 for span in overlapping), 0)


def _merge_spans(base_spans: list[tuple], tagged_spans: list[tuple]) -> list[tuple]:
    covered = bytearray(
        max((end for _, end, _ in base_spans + tagged_spans), default=0)
    )
    for start, end, _ in base_spans:
        covered[start:end] = b"\1" * (end - start)
    extra_spans = [
        (start, end, kind, False)
        for start, end, kind in tagged_spans
        if not all(covered[start:end])
    ]
    spans = [(*span, True) for span in base_spans] + extra_spans
    return sorted(
        spans, key=lambda span: (span[0], (*BASE_KINDS, span[2]).index(span[2]))
    )


def _tokenize_lines(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Tokenize each line and return the words along with each text's starting word offset."""
    lines = pc.split_pattern(texts, "\n")
    words = split_words(lines.flatten())
    return (
        words,
        lengths_to_offsets(words.counts)[
            lengths_to_offsets(pc.list_value_length(lines).to_numpy())
        ],
    )


def _hash_attributes(vocabulary: pa.Array) -> np.ndarray:
    """Return a matrix of hashes with one row per attribute type and one column per word."""
    stripped = pc.ascii_rtrim(
        pc.ascii_ltrim(vocabulary, OPENING_PUNCTUATION), string.punctuation
    )
    lengths = pc.utf8_length(stripped).to_numpy()
    has_punctuation = lengths < pc.utf8_length(vocabulary).to_numpy()
    attributes = (
        hash_word_shapes(stripped),
        hash_word_shapes(stripped, count_digits=True),
        hash_words(pc.utf8_lower(stripped)),
        has_punctuation,
    )
    return np.array(
        [splitmix64(values, type_index) for type_index, values in enumerate(attributes)]
    )


def _encode_attributes(hashes: np.ndarray, known_hashes: np.ndarray) -> np.ndarray:
    """Map hashes to attribute ids and append a column for the line boundary."""
    indices = pd.Index(known_hashes).get_indexer(hashes.ravel()).reshape(hashes.shape)
    return np.pad(
        np.where(indices < 0, _UNKNOWN_IDS, indices + _FIRST_KNOWN_ID),
        [(0, 0), (0, 1)],
        constant_values=_LINE_BOUNDARY_ID,
    )


def _iter_context_codes(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield the word codes shifted by each offset in the context window, with -1 for positions outside the line."""
    starts = lengths_to_offsets(words.counts + _CONTEXT_RADIUS) + _CONTEXT_RADIUS
    positions = concat_ranges(starts[:-1], words.counts)
    padded = np.full(starts[-1], -1)
    padded[positions] = words.codes
    for offset in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1):
        yield padded[positions + offset]

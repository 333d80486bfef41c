"""Document quality classifier using k-nearest neighbours in a latent semantic analysis (LSA) space.

Each text is represented as a bag of hashed terms: words, plus structural features (word shapes, lengths and
repetition) that generalise across languages. The latent space is a truncated SVD of the labelled sample's TF-IDF
matrix. The sample vectors are broadcast and compared with every document, so scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    normalize_rows,
)
from playframe.llm.corpus import limit_arrow_batches, unique_column_name, sanitize_text
from playframe.llm.words import map_batches, hash_word_shapes, split_words, hash_words
from playframe.operators.columns import named

# Number of hash buckets for each feature group (words and structural features).
_BUCKETS = 1024
_NUM_FEATURES = 2 * _BUCKETS

# Number of documents per block when computing cosine similarities.
_BLOCK_ROWS = 256

# Fallback score when the model has no labels to compute a prior from.
_NEUTRAL_SCORE = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Fitted k-NN model. ``projection`` maps term weights to the latent space; ``examples`` are unit vectors in it."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> pa.Array:
        if not len(self.labels):
            return pa.array(np.full(len(texts), _NEUTRAL_SCORE))
        vectors = normalize_rows(compute_term_weights(texts) @ self.projection)
        blocks = (
            vectors[start : start + _BLOCK_ROWS]
            for start in range(0, len(vectors), _BLOCK_ROWS)
        )
        return pa.array(
            np.concatenate([self._vote(block @ self.examples.T) for block in blocks])
        )

    def _vote(self, similarities: np.ndarray) -> np.ndarray:
        kth = max(len(self.labels) - self.neighbours, 0)
        # The tolerance stops floating-point error from breaking ties between equally similar examples.
        cutoff = np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-12
        rows, neighbour_indices = np.nonzero(similarities > np.maximum(cutoff, 0))
        weights = similarities[rows, neighbour_indices]
        votes = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(similarities)
        )
        totals = np.bincount(rows, weights, len(similarities))
        return np.divide(
            votes,
            totals,
            out=np.full(len(similarities), self.labels.mean()),
            where=totals > 0,
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 15,
) -> QualityModel:
    """Fit a quality model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_examples`` labelled documents are sampled by id hash, which bounds the data collected and
    broadcast. Null ids, null labels and labels with no matching document are ignored. Duplicate ids are merged
    into one example with the mean label and the maximum text. ``neighbours`` is capped at a quarter of the square
    root of the sample size, so that rare text types in a small sample are not outvoted.
    """

    @F.arrow_udf("terms array<smallint>, weights array<float>")
    def extract_sparse_terms(texts: pa.Array) -> pa.Array:
        return map_batches(
            lambda batch: _to_sparse_rows(compute_term_weights(batch)), texts
        )

    limit_arrow_batches(docs.sparkSession)
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named(label="avg(quality)"))
    )
    matched_labels = mean_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = texts.groupBy("doc_id", "label").agg(
        F.max(sanitize_text()).alias("text")
    )
    sample = examples.select(
        "doc_id", "label", extract_sparse_terms("text").alias("row")
    ).toArrow()

    matrix = np.zeros((len(sample), _NUM_FEATURES), np.float32)
    doc_freq = np.zeros(_NUM_FEATURES)
    order = np.argsort(sample["doc_id"].to_numpy())
    for weights, row_index in zip(matrix, order):
        terms, values = (
            sample["row"][row_index][field].values.to_numpy()
            for field in ("terms", "weights")
        )
        weights[terms] = values
        doc_freq[terms] += 1
    idf = 1 + np.log((1 + len(sample)) / (1 + doc_freq))
    matrix *= idf.astype(np.float32)
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    components = _top_singular_vectors(matrix, dimensions)
    return QualityModel(
        projection=idf[:, None] * components,
        examples=normalize_rows((matrix @ components).astype(np.float64)),
        labels=sample["label"].to_numpy()[order],
        neighbours=min(neighbours, int(np.ceil(np.sqrt(len(sample)) / 4))),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, output: str = "score"
) -> DataFrame:
    """Add a score from 0 to 1: the mean label of the nearest examples, weighted by cosine similarity to ``text``.

    All examples tied with the k-th neighbour are included. Null text is scored as empty, and long text is not
    truncated. Text with no similar example gets the mean training label, and an empty model returns 0.5.
    All rows (including duplicates) and columns are preserved; an existing ``output`` column is overwritten.
    """
    limit_arrow_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_batches(QualityModel(**broadcast_model.value).scores, texts)

    return docs.withColumn(output, score(sanitize_text()))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``min_score``, unchanged."""
    score_col = unique_column_name(docs, "_score")
    return (
        score_quality(docs, model, score_col)
        .filter(F.col(score_col) >= min_score)
        .drop(score_col)
    )


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return the square roots of term counts, one row per text. Text length is a term, so no row is all zeros."""
    words = split_words(texts)
    text_indices = lengths_to_segment_ids(words.counts)
    text_starts = lengths_to_offsets(words.counts)[:-1][words.counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 0
        return shifted

    def count_terms(hashes: np.ndarray) -> np.ndarray:
        flat_indices = text_indices * _BUCKETS + (
            hashes & np.uint64(_BUCKETS - 1)
        ).view(np.int64)
        return np.bincount(flat_indices, minlength=len(texts) * _BUCKETS).reshape(
            -1, _BUCKETS
        )

    unigrams = hash_words(pc.utf8_lower(words.vocabulary))[words.codes]
    shapes = hash_word_shapes(words.vocabulary)[words.codes]
    lengths = splitmix64(
        np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), 30) // 3, 1
    )[words.codes]
    trigrams = splitmix64(unigrams, lag(splitmix64(unigrams, lag(unigrams))))
    _, trigram_ids, counts = np.unique(
        splitmix64(trigrams, text_indices), return_inverse=True, return_counts=True
    )
    repetition = splitmix64(
        2 * np.minimum(counts[trigram_ids], 3) + (unigrams == lag(unigrams)), 2
    )

    structural_counts = (
        count_terms(shapes)
        + count_terms(splitmix64(shapes, lag(shapes)))
        + count_terms(lengths)
        + count_terms(repetition)
    )
    size_terms = splitmix64(np.ceil(np.log2(words.counts + 1) / 2), 3) % np.uint64(
        _BUCKETS
    )
    structural_counts[np.arange(len(texts)), size_terms] += 4
    return np.sqrt(np.hstack([structural_counts, count_terms(unigrams)]))


def _to_sparse_rows(matrix: np.ndarray) -> pa.Array:
    rows, terms = np.nonzero(matrix)
    offsets = lengths_to_offsets(np.count_nonzero(matrix, axis=1))
    fields = terms.astype(np.int16), matrix[rows, terms].astype(np.float32)
    lists = [pa.ListArray.from_arrays(offsets, field) for field in fields]
    return pa.StructArray.from_arrays(lists, ["terms", "weights"])


def _top_singular_vectors(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the top right singular vectors as columns, by subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], 2 * dimensions), np.float32
    )
    for _ in range(3):
        basis = np.linalg.qr(matrix.T @ np.linalg.qr(matrix @ basis).Q).Q
    return basis @ np.linalg.svd(matrix @ basis, full_matrices=False).Vh[:dimensions].T

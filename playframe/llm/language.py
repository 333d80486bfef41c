"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of the labelled texts per partition, then sums the partial counts. The log probability
matrix is broadcast, so prediction needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playframe.errors import DataQualityError
from playframe.llm.arrays import lengths_to_offsets
from playframe.llm.corpus import limit_arrow_batches, sanitize_text, with_struct_fields
from playframe.llm.words import code_points, iter_batches, concat_texts, map_batches

UNDETERMINED = "und"

# Chunk size in characters. Bounds the number of n-grams in memory regardless of text length.
_STRETCH = 1 << 16


@dataclass(frozen=True)
class SparseNgrams:
    """A chunk of a sparse text-by-bucket count matrix. The ``buckets`` of row ``rows[i]`` begin at ``starts[i]``."""

    rows: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model. ``log_likelihood`` has one row per language (sorted) and one column per hash bucket."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray
    longest_gram: int
    hash_bits: int

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            log_joint = self._log_joint(texts.filter(has_letters))
            labels[has_letters] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def _log_joint(self, texts: pa.Array) -> np.ndarray:
        log_joint = np.tile(self.log_prior, (len(texts), 1))
        for ngrams in hash_ngrams(texts, self.longest_gram, self.hash_bits):
            for lang_index, weights in enumerate(self.log_likelihood):
                log_joint[ngrams.rows, lang_index] += np.add.reduceat(
                    weights.take(ngrams.buckets), ngrams.starts
                )
        return log_joint


def fit_language_model(
    docs: DataFrame,
    longest_gram: int = 4,
    hash_bits: int = 16,
    smoothing: float = 0.01,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on all rows with a non-null ``lang`` and at least one letter in ``text``, including duplicates.

    The model has at most ``max_languages * 2 ** hash_bits`` weights; more languages raise ``DataQualityError``.
    ``smoothing`` is the fraction of each language's probability mass spread uniformly over all buckets. This makes
    an unseen n-gram equally likely in all languages, so it does not favour those with little training data.
    """
    limit_arrow_batches(docs.sparkSession)
    labelled = docs.select(F.col("lang").cast("string"), sanitize_text().alias("text"))
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise DataQualityError(f"there are more than {max_languages} languages")
    n_buckets = 1 << hash_bits
    languages = list(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        for batch in batches:
            for lang in batch["lang"].unique():
                for texts in iter_batches(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    for ngrams in hash_ngrams(texts, longest_gram, hash_bits):
                        np.add.at(totals[lang.as_py()], ngrams.buckets, 1)
        for lang, total in totals.items():
            buckets = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "row": np.full(len(buckets), languages.index(lang)),
                    "bucket": buckets,
                    "n": total[buckets],
                }
            )

    partial_counts = labelled.mapInArrow(
        count_ngrams, "row bigint, bucket bigint, n bigint"
    )
    sparse_counts = (
        partial_counts.groupBy("row", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(languages), n_buckets))
    counts[sparse_counts["row"].to_numpy(), sparse_counts["bucket"].to_numpy()] = (
        sparse_counts["n"].to_numpy()
    )
    log_likelihood = np.log(
        (1 - smoothing) * counts / counts.sum(axis=1, keepdims=True)
        + smoothing / n_buckets
    )
    for padding in hash_ngrams(pa.array([""]), longest_gram, hash_bits):
        log_likelihood[:, padding.buckets] = 0
    n_docs = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        languages,
        np.log(n_docs / n_docs.sum()),
        log_likelihood,
        longest_gram,
        hash_bits,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its posterior probability ``score``.

    Ties resolve to the language that sorts first. Null texts and texts without letters get ``und`` with score 0, as
    do all texts if the model is empty. All rows, including duplicates, and all input columns are preserved, except
    that existing columns with the output names are overwritten.
    """
    limit_arrow_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return map_batches(LanguageModel(**broadcast_model.value).predict, texts)

    return with_struct_fields(docs, predict_udf(sanitize_text()))


def hash_ngrams(texts: pa.Array, max_n: int, hash_bits: int) -> Iterator[SparseNgrams]:
    """Yield hashed character n-grams of length 1 to ``max_n`` from the lowercased, space-padded texts."""
    padding = pa.scalar(" " * max_n, texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(
        padding, pc.utf8_lower(texts), padding, separator
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    concatenated = concat_texts(padded) + padding.as_py()
    for start in range(0, offsets[-1], _STRETCH):
        size = min(_STRETCH, offsets[-1] - start)
        characters = code_points(concatenated[start : start + size + max_n])
        rows = np.arange(
            offsets.searchsorted(start, "right") - 1, offsets.searchsorted(start + size)
        )
        hashes = np.ones(size, np.uint32)
        for i in range(max_n):
            hashes = (hashes ^ (hashes >> 15) ^ characters[i : i + size]) * np.uint32(
                0x9E3779B1
            )
            yield SparseNgrams(
                rows,
                np.maximum(offsets[rows] - start, 0),
                (hashes >> 32 - hash_bits).astype(np.intp),
            )

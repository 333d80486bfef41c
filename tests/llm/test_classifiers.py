"""Tests for the quality classifier and language identification."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playframe.errors import DataQualityError
from playframe.llm import language, queries
from playframe.llm.corpus import read_corpus_table
from playframe.llm.language import fit_language_model, hash_ngrams, identify_languages
from playframe.llm.quality import (
    drop_low_quality,
    fit_quality,
    score_quality,
    compute_term_weights,
)
from playframe.llm.words import iter_batches, hash_word_shapes, split_words
from tests.llm.samples import (
    documents,
    preserves_other_columns,
    make_edge_case_documents,
    random_text,
)
from tests.support import data_dir, create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def make_spam_text(seed):
    return " ".join(f"{word.upper()}!!" for word in random_text(seed, 60).split())


@pytest.fixture(scope="module")
def quality_model(spark):
    texts = [
        (n, random_text(n, 60) if n % 3 else make_spam_text(n)) for n in range(150)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    return fit_quality(
        documents(spark, [*texts, texts[0], (None, "x")]),
        create_df(spark, LABELS_SCHEMA, labels),
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (random_text(n, 40, letters), lang)
        for n in range(10)
        for lang, letters in [("a", "abcde"), ("b", "vwxyzé")]
    ]
    return fit_language_model(
        create_df(
            spark,
            "text string, lang string",
            [*rows, (None, "c"), ("123", "d"), ("abc", None)],
        )
    )


def test_word_splitting_shape_hashing_and_batching():
    words = split_words(pa.array([" a\tb\x0b\x0ca\r\n", "", " "]))
    assert (words.vocabulary.take(words.codes).to_pylist(), words.counts.tolist()) == (
        [*"aba "],
        [3, 0, 1],
    )
    shapes = hash_word_shapes(pa.array(["Éa,", "Word,", "word,", "", "1-22", "333-4"]))
    assert shapes[0] == shapes[1] != shapes[2] and shapes[4] == shapes[5]
    assert (
        len(
            set(
                hash_word_shapes(pa.array(["1-22", "333-4", "9-99"]), count_digits=True)
            )
        )
        == 2
    )
    assert [
        len(batch) for batch in iter_batches(pa.array(["x" * 9000, "", "", "y"]), 4096)
    ] == [1, 3]


def test_quality_accuracy_on_held_out_documents(spark):
    input_dir = data_dir("sf0.01")
    scores_df = queries.quality_scores(spark, input_dir).join(
        read_corpus_table(spark, input_dir, "labels"), "doc_id"
    )
    confusion = Counter(
        collect_sorted_rows(scores_df.filter("held_out"), "quality", "predicted")
    )
    assert (
        confusion[1, 0] == 0
        and confusion[0, 0] >= 4 * confusion[0, 1]
        and confusion[0, 0] > 5
    )


def test_quality_score_is_cosine_weighted_knn_vote(quality_model):
    texts = pa.array(
        [
            f"{random_text(n, n % 60 + 1)} {make_spam_text(n)[: 4 * n]}"
            for n in range(300)
        ]
    )
    expected = []
    for vector in compute_term_weights(texts) @ quality_model.projection:
        similarities = quality_model.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-similarities)[: quality_model.neighbours]
        expected.append(
            np.average(quality_model.labels[nearest], weights=similarities[nearest])
        )
    assert len(quality_model.labels) == 150
    assert quality_model.scores(texts).to_pylist() == pytest.approx(expected)


def test_quality_model_includes_tied_neighbours_and_respects_max_examples(spark):
    docs_df = documents(spark, dict.fromkeys(range(4), "the same text"))
    labels_df = create_df(spark, LABELS_SCHEMA, [(0, 1), (1, 1), (2, 1), (3, 0)])
    assert fit_quality(docs_df, labels_df).scores(
        pa.array(["the same text"])
    ).to_pylist() == pytest.approx([0.75])
    assert len(fit_quality(docs_df, labels_df, max_examples=2).labels) == 2


def test_quality_scoring_and_filtering_handle_edge_cases(spark, quality_model):
    docs_df = make_edge_case_documents(spark, make_spam_text(1000))
    scored_df = score_quality(docs_df, quality_model)
    ids, scores = zip(*collect_sorted_rows(scored_df, "doc_id", "score"))
    assert (
        ids == (None, 1, 1, 2, 3, 4)
        and scores[:3] == (0, 0, 0)
        and 0 <= scores[3] == scores[4] <= 1 == scores[5]
    )
    assert preserves_other_columns(docs_df, scored_df, "score")
    filtered_df = drop_low_quality(
        docs_df.filter("length(text) > 0"), quality_model, 0.3
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (4,)
    ] and preserves_other_columns(docs_df, filtered_df)


def test_quality_scoring_without_labels_or_documents(spark):
    model = fit_quality(documents(spark, {}), create_df(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(
        score_quality(documents(spark, {1: "text"}), model), "score"
    ) == [(0.5,)]
    assert collect_sorted_rows(score_quality(documents(spark, {}), model)) == []


def test_language_accuracy_on_held_out_documents(spark):
    input_dir = data_dir("sf0.01")
    predictions_df = queries.document_languages(spark, input_dir).join(
        read_corpus_table(spark, input_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred AND score BETWEEN 0 AND 1))")
        .first()[0]
        > 0.98
    )


def test_ngram_hashes_are_independent_of_adjacent_rows_and_chunk_size(monkeypatch):
    def count_ngram_buckets(texts, row_index):
        counts = Counter()
        for ngrams in hash_ngrams(pa.array(texts), 4, 16):
            counts.update(
                dict(zip(ngrams.rows, np.split(ngrams.buckets, ngrams.starts[1:]))).get(
                    row_index, []
                )
            )
        return counts

    expected = count_ngram_buckets(["Héllo wörld 😀"], 0)
    monkeypatch.setattr(language, "_STRETCH", 7)
    assert count_ngram_buckets(["before", "héllo WÖRLD 😀", "", "after"], 1) == expected


def test_language_score_is_posterior_probability(language_model):
    buckets = np.concatenate(
        [ngrams.buckets for ngrams in hash_ngrams(pa.array(["az"]), 4, 16)]
    )
    joint_probs = [
        math.exp(sum(weights[buckets])) / 2 for weights in language_model.log_likelihood
    ]
    expected = {
        "lang_pred": "ab"[np.argmax(joint_probs)],
        "score": pytest.approx(max(joint_probs) / sum(joint_probs)),
    }
    assert language_model.predict(pa.array(["az"])).to_pylist() == [expected]


def test_language_identification_handles_edge_cases(spark, language_model):
    assert language_model.languages == ["a", "b"]
    docs_df = make_edge_case_documents(spark, "xyz wvé")
    predictions_df = identify_languages(docs_df, language_model)
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred")[:5] == [
        (None, "b"),
        (1, "b"),
        (1, "b"),
        (2, "und"),
        (3, "und"),
    ]
    assert preserves_other_columns(docs_df, predictions_df, "lang_pred", "score")
    # The second value is invalid UTF-8.
    no_letters_df = spark.sql(
        "SELECT explode(array('12 + 3 = ?', CAST(X'FFFE' AS string))) AS text"
    )
    assert (
        collect_sorted_rows(
            identify_languages(no_letters_df, language_model), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )


def test_language_model_handles_ties_max_languages_and_empty_input(spark):
    tied_df = create_df(
        spark, "text string, lang string", [("same", "z"), ("same", "y")]
    )
    assert fit_language_model(tied_df).predict(pa.array(["same"])).to_pylist() == [
        {"lang_pred": "y", "score": 0.5}
    ]
    with pytest.raises(DataQualityError):
        fit_language_model(tied_df, max_languages=1)
    untrained_model = fit_language_model(tied_df.limit(0))
    assert (
        collect_sorted_rows(identify_languages(tied_df, untrained_model), "lang_pred")
        == [("und",)] * 2
    )
    assert (
        collect_sorted_rows(identify_languages(tied_df.limit(0), untrained_model)) == []
    )

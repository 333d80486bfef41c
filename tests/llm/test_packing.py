"""Tests for tokenization, chunking and sequence packing."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playframe.llm import queries, tokens
from playframe.llm.corpus import read_corpus_table
from playframe.llm.packing import (
    first_fit_decreasing,
    pack_pieces,
    build_training_sequences,
)
from playframe.llm.tokens import (
    TOKEN_ID,
    Encoder,
    tokenize_documents,
    resolve_tokenizer_path,
)
from tests.llm import brute_force
from tests.llm.samples import documents, make_edge_case_documents
from tests.support import data_dir, collect_sorted_rows


def encode_without_special_tokens(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path(queries.TOKENIZER)))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 16), max_size=40))
def test_first_fit_decreasing_matches_brute_force(lengths):
    assert list(
        zip(*first_fit_decreasing(np.array(lengths, int), 16))
    ) == brute_force.first_fit(lengths, 16)


def test_rejects_piece_exceeding_sequence_length():
    with pytest.raises(ValueError, match="17"):
        first_fit_decreasing(np.array([17]), 16)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    tokenizer_json = resolve_tokenizer_path(name).read_text("utf-8")
    encoder = Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    fragments = st.sampled_from(
        [*" \t\n\x0b\x1c ́'sΣİe1.😀", "<|endoftext|>"]
    ) | st.text(max_size=3)

    @settings(max_examples=200, deadline=None, database=None)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1, max_size=4))
    def assert_matches_reference(texts):
        actual = [
            np.frombuffer(ids, TOKEN_ID).tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert actual == [
            encode_without_special_tokens(reference_tokenizer, text) for text in texts
        ]

    assert_matches_reference()


def test_packs_sample_corpus_losslessly_with_high_fill_rate(spark, tokenizer):
    pieces_pdf = queries.packed_documents(spark, data_dir("sf0.001")).toPandas()
    texts = dict(
        collect_sorted_rows(
            read_corpus_table(spark, data_dir("sf0.001"), "documents"), "doc_id", "text"
        )
    )
    tokens_by_doc = {
        doc_id: np.array([*encode_without_special_tokens(tokenizer, text), 1], TOKEN_ID)
        for doc_id, text in texts.items()
    }
    for piece in pieces_pdf.itertuples():
        ids = tokens_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(ids[piece.start :][: piece.length]),
            len(ids),
        )
    for group_col, offset_col in [("doc_id", "start"), ("sequence_id", "offset")]:
        sorted_pdf = pieces_pdf.sort_values(offset_col)
        assert (
            sorted_pdf.groupby(group_col)["length"].cumsum() - sorted_pdf["length"]
            == sorted_pdf[offset_col]
        ).all()
    assert pieces_pdf.groupby("doc_id")["length"].sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()
    }
    sequence_lengths = pieces_pdf.groupby("sequence_id")["length"].sum()
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 0.98 * 2048


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    docs_df = make_edge_case_documents(spark, "some words " * 30)
    pieces_df = tokenize_documents(
        docs_df, resolve_tokenizer_path(queries.TOKENIZER), 1, 48
    ).selectExpr("*", "'theirs' AS sequence_id")
    packed_df = pack_pieces(pieces_df, 48, n_documents=1000, group_size=300)
    actual = []
    for sequence in build_training_sequences(packed_df, 48, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID).tolist()
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 48 - sequence.n_tokens
        assert ids[sequence.n_tokens :] == [7] * padding
        actual += [
            (piece.doc_id or 0, piece.start, ids[piece.offset :][: piece.length])
            for piece in sequence.pieces
        ]
    tokenized_docs = [
        (doc_id or 0, [*encode_without_special_tokens(tokenizer, text), 1])
        for doc_id, text in collect_sorted_rows(docs_df, "doc_id", "text")
    ]
    expected = [
        (doc_id, start, ids[start : start + 48])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 48)
    ]
    assert sorted(actual) == sorted(expected)
    assert collect_sorted_rows(queries.build_packing_plan(documents(spark, {}))) == []


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    pieces_df = spark.range(4000).selectExpr(
        "1L AS doc_id", "0L AS start", "nullif(5L, id) AS length"
    )
    partition_ids_df = pack_pieces(
        pieces_df, 10, n_documents=4000, group_size=100
    ).selectExpr("spark_partition_id() AS task")
    assert (
        max(
            size
            for _, size in collect_sorted_rows(partition_ids_df.groupBy("task").count())
        )
        < 600
    )

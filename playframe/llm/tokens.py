"""Tokenize documents and split the token ids into chunks that fit in a sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playframe.llm.arrays import lengths_to_offsets
from playframe.llm.corpus import limit_arrow_batches, sanitize_text
from playframe.llm.words import iter_batches, split_words

# Storage dtype of token ids in binary columns.
TOKEN_ID = np.dtype("<u4")

_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
    }
)
_BATCH_BYTES = 8 << 20
_REMEMBERED_WORDS = 1_250_000
_WORDS_PER_CALL = 2048
_SPACING_PROBE = " One  word,\tand\r\nthe next: it's 12 34 \n"


class Encoder:
    """A ``tokenizers`` wrapper that caches token ids per word if the model discards whitespace between words."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_ids = self._encode_words(pa.array(_SPACING_PROBE.split()))
        self._by_word = self._encode_text(_SPACING_PROBE) == b"".join(
            probe_ids.to_pylist()
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, without adding special tokens."""
        if not self._by_word:
            return [self._encode_text(text) for text in texts.to_pylist()]
        words = split_words(texts)
        word_ids = self._ids_of(words.vocabulary.cast(pa.string())).take(words.codes)
        return pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(words.counts), word_ids), b""
        ).to_pylist()

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_hits = vocab_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(vocabulary)), cache_hits)
        new_words = vocabulary.take(cache_misses)
        batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = [
            self._encode_words(new_words[start : start + _WORDS_PER_CALL])
            for start in batch_starts
        ]
        ids = pa.concat_arrays([self._ids.filter(vocab_indices.is_valid()), *new_ids])
        # Frequent words tend to appear early, so keep the oldest entries when the cache is full.
        self._words = pa.concat_arrays([self._words, new_words])[:_REMEMBERED_WORDS]
        self._ids = pa.concat_arrays([self._ids, *new_ids])[:_REMEMBERED_WORDS]
        return ids.take(np.concatenate([cache_hits, cache_misses]).argsort())

    def _encode_text(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID
        ).tobytes()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_numpy(zero_copy_only=False).tolist(),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * TOKEN_ID.itemsize
        )
        buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
            np.array(encoding.ids, TOKEN_ID)
        )
        return pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: Path | str, eod_token_id: int, chunk_size: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eod_token_id`` and split into chunks of up to ``chunk_size`` tokens.

    Returns one row per chunk with ``doc_id``, ``start`` (offset in the document), ``length``, ``ids`` (``TOKEN_ID``
    bytes) and ``doc_tokens``. Null or empty text yields only ``eod_token_id``. Every row is treated as a document,
    including duplicates and null ids. Other columns are ignored. The tokenizer file is read on the driver.
    """
    limit_arrow_batches(docs.sparkSession)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    eod_bytes = np.array(eod_token_id, TOKEN_ID).tobytes()
    itemsize = TOKEN_ID.itemsize

    def iter_chunks(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        n_tokens = len(ids) // itemsize
        for start in range(0, n_tokens, chunk_size):
            length = min(chunk_size, n_tokens - start)
            yield doc_id, start, length, ids[
                start * itemsize : (start + length) * itemsize
            ], n_tokens

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse a broadcast value across tasks, so storing the encoder in it preserves the word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in iter_batches(batch["text"], _BATCH_BYTES):
                chunks = [
                    chunk
                    for ids in encoder.encode(texts)
                    for chunk in iter_chunks(next(doc_ids), ids + eod_bytes)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(chunks, _PIECE_TYPE))

    return docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).mapInArrow(
        tokenize,
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint",
    )

"""Tokenize documents and split long ones into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from landfall.llm.arrays import (
    EncodedWords,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    slice_batches,
)

# A full cache uses about 250 MB per Python worker.
CACHED_WORDS = 1_500_000

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLICE_BYTES = 4 << 20
_WORDS_PER_CALL = 512
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into pieces of at most `max_length` tokens.

    Returns `doc_id`, the zero-based `piece` index, its `start` token offset, its `length`, and its
    `ids` as little-endian 32-bit integers. Null or empty text yields one piece with only `end_id`.
    Rows are encoded independently, even if their ids are null or duplicated. Other columns are
    dropped.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            # Each worker keeps its copy of a broadcast value, so the cache is reused across tasks.
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = _CachingEncoder(
                    broadcast_state.value["definition"]
                )
            token_ids, token_counts = broadcast_state.value["encoder"].encode(
                batch["text"]
            )
            ids_with_eos = np.insert(
                token_ids, counts_to_offsets(token_counts)[1:], end_id
            )
            yield _split_into_pieces(
                batch["doc_id"], ids_with_eos, token_counts + 1, max_length
            )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word if whitespace acts only as a delimiter."""

    def __init__(self, definition: str) -> None:
        # Each task has one core, so tokenizer parallelism would only cause thread contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache: dict[str, bytes] = {}
        probe = " One,  two\n\nthree\tand\r\v\f4 "
        self._by_word = self._encode_text(probe) == b"".join(
            self._encode_words(probe.split())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._by_word:
            words = EncodedWords.of(texts)
            distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
            ids_by_word = self._cached(distinct_words).take(words.codes)
            ids_by_text = pa.ListArray.from_arrays(
                counts_to_offsets(words.counts), ids_by_word
            )
            encoded = pc.binary_join(ids_by_text, b"").to_pylist()
        else:
            encoded = [self._encode_text(text or "") for text in texts.to_pylist()]
        token_counts = np.array(
            [len(id_bytes) // _TOKEN_ID_DTYPE.itemsize for id_bytes in encoded]
        )
        return np.frombuffer(b"".join(encoded), _TOKEN_ID_DTYPE), token_counts

    def _cached(self, words: np.ndarray) -> pa.Array:
        encoded = np.fromiter(map(self._cache.get, words), object, len(words))
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + _WORDS_PER_CALL]
            encoded[batch_indices] = np.fromiter(
                self._encode_words(list(words[batch_indices])), object
            )
        # Frequent words are seen early, so a full cache needs no eviction.
        if len(self._cache) < CACHED_WORDS:
            self._cache.update(zip(words[cache_misses], encoded[cache_misses]))
        return pa.array(encoded, pa.binary())

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        id_bytes = np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * _TOKEN_ID_DTYPE.itemsize
        )
        return [id_bytes[start:end] for start, end in pairwise(offsets.tolist())]

    def _encode_text(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, _TOKEN_ID_DTYPE
        ).tobytes()


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    pieces_per_doc = -(-token_counts // max_length)
    doc_indices = parent_indices(pieces_per_doc)
    piece_indices = concat_ranges(0, pieces_per_doc)
    lengths = np.minimum(
        token_counts[doc_indices] - piece_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": [
                token_ids[start:end].tobytes()
                for start, end in pairwise(counts_to_offsets(lengths))
            ],
        }
    )

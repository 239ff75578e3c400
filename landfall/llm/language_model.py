"""Score documents by their marginal probability over all subword segmentations.

A text is modeled as independent pieces followed by an end-of-sequence (EOS) token. No piece spans
two words, so the lattice of a text is the concatenation of its word lattices. Each distinct word in
the corpus is therefore evaluated once, and a document's score is a sum over its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from sentencepiece import SentencePieceProcessor

from landfall.llm.arrays import EncodedWords, hash_strings, slice_batches
from landfall.llm.blocks import (
    DocumentBlocks,
    answer,
    align_responses,
    message_schema,
    build_bucket_messages,
)
from landfall.llm.frames import unwrap_columns
from landfall.llm.lattice import Lattices, PieceTrie, add_byte_fallback
from landfall.schemas import DOUBLE, LONG, TEXT, columns, select_fields
from landfall.session import materialize_to_files

# The prior assumes one EOS token per this many pieces.
PRIOR_TEXT_PIECES = 1000

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_LATTICE_BYTES = 1 << 17
_MODEL_BLOCK = -1
_WORD_REQUEST_SCHEMA = message_schema(word=TEXT, count=LONG)
_WORD_STATS_SCHEMA = message_schema(count=LONG, log_likelihood=DOUBLE)


@dataclass(frozen=True)
class LanguageModel:
    """Natural-log `scores` for the pieces followed by EOS, and the counts they were fitted on."""

    pieces: PieceTrie
    scores: np.ndarray
    word_counts: DataFrame
    texts: int


def read_vocabulary(path: str) -> dict[bytes, float]:
    """Load a SentencePiece model's pieces and probabilities. A space marks the start of a word.

    Unigram model scores are log probabilities. BPE model scores are integers that only rank the
    pieces by frequency, so they are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    weights = 1 / ranks if np.array_equal(scores, scores.round()) else np.exp(scores)
    piece_bytes = (
        piece.replace(_WORD_START, " ").encode() for piece in model.id_to_piece(ids)
    )
    return dict(zip(piece_bytes, weights / weights.sum()))


def fit_language_model(
    docs: DataFrame,
    vocabulary: Mapping[bytes, float],
    prior_weight: float = 10_000,
    tolerance: float = 0.01,
) -> LanguageModel:
    """Fit a vocabulary's probabilities to the `text` of `docs`, keeping its pieces fixed.

    Expectation maximization starts from the given probabilities, which also act as a prior worth
    `prior_weight` pseudo-counts. It stops when the relative gain in log likelihood is within
    `tolerance`. With no documents, the model equals the prior.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word string, count bigint"
    )
    counts = materialize_to_files(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_docs = docs.count()

    vocabulary = add_byte_fallback(vocabulary)
    pieces = PieceTrie(list(vocabulary))
    probs = np.array(list(vocabulary.values()))
    prior = (
        np.append(probs / probs.sum() * (PRIOR_TEXT_PIECES - 1), 1) / PRIOR_TEXT_PIECES
    )
    scores = np.log(prior)
    prev_log_likelihood = -math.inf
    while True:
        expected_counts, log_likelihood = _expectation_step(counts, pieces, scores)
        smoothed_counts = np.append(expected_counts, num_docs) + prior_weight * prior
        scores = np.log(smoothed_counts / smoothed_counts.sum())
        if log_likelihood - prev_log_likelihood <= tolerance * abs(log_likelihood):
            return LanguageModel(pieces, scores, counts, num_docs)
        prev_log_likelihood = log_likelihood


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `score`, the log10 probability of each full `text` after ASCII lowercasing.

    A text's tokens are its words plus EOS. `n_tokens` counts them, `n_known` counts those seen in
    training, and `train_tokens` is the total training token count. `base_score` is a baseline: the
    log10 probability under token counts with add-0.5 smoothing, including for the unknown token.

    Null text is treated as empty, so it contains only EOS. Rows are scored independently regardless
    of `doc_id`. Other columns are preserved unless they share a name with an output column.
    """
    blocks = DocumentBlocks.of(docs)
    requests = blocks.apply(
        partial(_emit_word_requests, blocks.buckets), _WORD_REQUEST_SCHEMA
    )
    train_counts = model.word_counts.mapInArrow(
        partial(_emit_word_counts, blocks.buckets), _WORD_REQUEST_SCHEMA
    )
    word_stats = answer(
        requests.union(train_counts),
        partial(_lookup_word_stats, model.pieces, model.scores),
        _WORD_STATS_SCHEMA,
    )

    num_words, num_distinct = model.word_counts.agg(
        zeroifnull(F.sum("count")), F.count("*")
    ).first()
    train_tokens = num_words + model.texts
    vocab_size = num_distinct + (model.texts > 0)
    score_block = partial(
        _aggregate_document_scores,
        model.scores[-1],
        model.texts,
        train_tokens + 0.5 * (vocab_size + 1),
    )
    output_fields = {
        "n_tokens": LONG,
        "n_known": LONG,
        "base_score": DOUBLE,
        "score": DOUBLE,
    }
    schema = columns(select_fields(blocks.rows.schema, "row"), **output_fields)
    scored = blocks.apply(
        score_block, schema, word_stats.filter(col("block") != _MODEL_BLOCK)
    )
    scored = scored.withColumn("train_tokens", lit(train_tokens).cast("bigint"))
    return unwrap_columns(
        scored, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = EncodedWords.of(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(
            {"word": words.vocabulary, "count": np.bincount(words.codes)}
        )


def _expectation_step(
    counts_df: DataFrame, pieces: PieceTrie, scores: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the expected count of each piece and the total log likelihood of the words."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Words never contain EOS, so its slot is reused for the log likelihood.
        totals = np.zeros(len(scores))
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            lattices = Lattices(batch["word"], pieces, scores)
            counts = batch["count"].to_numpy()
            totals += lattices.expected_counts(counts)
            totals[-1] += lattices.log_likelihoods @ counts
        slots = np.flatnonzero(totals)
        yield pa.record_batch({"slot": slots, "total": totals[slots]})

    totals = np.zeros(len(scores))
    by_slot = (
        counts_df.mapInArrow(sum_partition, "slot bigint, total double")
        .groupBy("slot")
        .sum("total")
    )
    for slot, total in by_slot.collect():
        totals[slot] = total
    return totals[:-1], totals[-1]


def _build_word_messages(
    block: int, words: pa.Array, counts: np.ndarray, buckets: int
) -> pa.Table:
    hashes = hash_strings(words)
    order = np.argsort(hashes)
    return build_bucket_messages(
        block, hashes[order], buckets, word=words.take(order), count=counts[order]
    )


def _emit_word_requests(buckets: int, block: int, rows: pa.StructArray) -> pa.Table:
    words = EncodedWords.of(pc.ascii_lower(rows.field("text"))).vocabulary
    return _build_word_messages(block, words, np.zeros(len(words), np.int64), buckets)


def _emit_word_counts(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        messages = _build_word_messages(
            _MODEL_BLOCK, batch["word"], batch["count"].to_numpy(), buckets
        )
        yield from messages.to_batches()


def _lookup_word_stats(
    pieces: PieceTrie, scores: np.ndarray, word: pa.Array, count: pa.Array
) -> dict:
    encoded = word.dictionary_encode()
    codes = encoded.indices.to_numpy()
    batches = slice_batches(
        [pa.record_batch({"word": encoded.dictionary})], "word", _LATTICE_BYTES
    )
    log_likelihoods = [
        Lattices(batch["word"], pieces, scores).log_likelihoods for batch in batches
    ]
    return {
        "count": np.bincount(codes, count.to_numpy()).astype(np.int64)[codes],
        "log_likelihood": np.concatenate(log_likelihoods)[codes],
    }


def _aggregate_document_scores(
    end_score: float,
    ends: int,
    mass: float,
    block: int,
    rows: pa.StructArray,
    facts: pa.Table,
) -> pa.Table:
    words = EncodedWords.of(pc.ascii_lower(rows.field("text")))
    request_indices = np.argsort(np.argsort(hash_strings(words.vocabulary)))
    counts = align_responses(facts, "count")[request_indices]
    log_likelihoods = align_responses(facts, "log_likelihood")[request_indices]
    baseline = words.totals(np.log10((counts + 0.5) / mass)) + math.log10(
        (ends + 0.5) / mass
    )
    return pa.table(
        {
            "row": rows,
            "n_tokens": words.counts + 1,
            "n_known": words.totals(counts > 0) + (ends > 0),
            "base_score": baseline,
            "score": (words.totals(log_likelihoods) + end_score) / math.log(10),
        }
    )

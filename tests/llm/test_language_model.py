import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import queries
from landfall.llm.language_model import (
    fit_language_model,
    read_vocabulary,
    score_documents,
)
from landfall.llm.lattice import Lattices, PieceTrie, add_byte_fallback
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lower,
    read_rows,
    split,
    table,
    get_tokenizer_path,
    add_conflicting_columns,
)

VOCABULARY = {
    b" a": 0.3,
    b"ab": 0.2,
    b" ab": 0.1,
    b"bab": 0.1,
    b"a": 0.1,
    "é".encode(): 0.001,
}


def enumerate_segmentations(word_bytes: bytes, pieces: list[bytes]):
    if not word_bytes:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word_bytes.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word_bytes[len(piece) :], pieces)
            )


def score_segmentations(word: str, trie: PieceTrie, log_probs: np.ndarray):
    segmentations = list(enumerate_segmentations(f" {word}".encode(), trie.spellings))
    return segmentations, np.array(
        [math.exp(log_probs[path].sum()) for path in segmentations]
    )


def test_forward_backward_sums_over_all_segmentations():
    vocabulary = add_byte_fallback(VOCABULARY)
    trie = PieceTrie(list(vocabulary))
    log_probs = np.log(list(vocabulary.values()))
    words = ["a", "abababab", "béb", "zab"]
    counts = np.array([1, 2, 3, 4])
    lattices = Lattices(pa.array(words), trie, log_probs)
    expected_counts = np.zeros(len(log_probs))
    for word, count, log_likelihood in zip(words, counts, lattices.log_likelihoods):
        segmentations, probs = score_segmentations(word, trie, log_probs)
        assert log_likelihood == pytest.approx(math.log(probs.sum()))
        for path, prob in zip(segmentations, probs):
            np.add.at(expected_counts, path, count * prob / probs.sum())
    assert lattices.expected_counts(counts) == pytest.approx(expected_counts)


def test_edge_case_scores_sum_over_all_segmentations(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "ABab ab ab"]),
        (None, "bab"),
        (9, "ab é"),
        (9, "ab é"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, "documents", rows), "score", "word", "block"
    )
    model = fit_language_model(docs_df, VOCABULARY, prior_weight=10)
    assert np.exp(model.scores).sum() == pytest.approx(1)

    def compute_expected_score(text):
        probs = [
            score_segmentations(word, model.pieces, model.scores)[1].sum()
            for word in split(lower(text))
        ]
        return sum(map(math.log10, [*probs, math.exp(model.scores[-1])]))

    result = score_documents(docs_df, model).select("doc_id", "word", "score").collect()
    assert_same_rows(
        result,
        [(doc_id, "mine", compute_expected_score(text)) for doc_id, text in rows],
    )


def test_untrained_model_handles_long_texts_and_empty_input(spark):
    empty_df = table(spark, "documents", [])
    model = fit_language_model(empty_df, VOCABULARY)
    docs_df = table(spark, "documents", [(1, "ab" * 20_000), (2, "ab " * 300_000)])
    for row in score_documents(docs_df, model).collect():
        assert -math.inf < row.score < -1000
        assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
    assert score_documents(empty_df, model).collect() == []


def test_query_counts_training_tokens_and_improves_held_out_likelihood(spark, tiny_dir):
    tokens_by_doc = {
        row[0]: [*split(lower(row[1])), None]
        for row in read_rows(tiny_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    expected = [
        (
            doc_id,
            doc_id in held_out_ids,
            len(tokens),
            sum(token in train_counts for token in tokens),
            train_counts.total(),
            sum(
                math.log10((train_counts[token] + 0.5) / smoothed_total)
                for token in tokens
            ),
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]
    result = queries.document_likelihoods(spark, tiny_dir).collect()
    assert_same_rows([row[:-1] for row in result], expected)

    prior = add_byte_fallback(
        read_vocabulary(get_tokenizer_path(queries.LATTICE_VOCABULARY_FILE))
    )
    words = pa.array(
        [word for doc_id in held_out_ids for word in tokens_by_doc[doc_id][:-1]]
    )
    prior_log_likelihoods = Lattices(
        words, PieceTrie(list(prior)), np.log(list(prior.values()))
    ).log_likelihoods
    assert (
        0
        > sum(row.score for row in result if row.held_out)
        > 0.8 * prior_log_likelihoods.sum() / math.log(10)
    )

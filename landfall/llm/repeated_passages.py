"""Substring deduplication with difference-cover anchors (Burkhardt and Kärkkäinen, CPM 2003).

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into the set by the same offset, smaller than the period. Short word n-grams, the *anchors*, are
hashed only at those positions. Two identical windows therefore share an anchor at the same offset,
regardless of where they occur in their documents.

Duplicate anchors are extended to their surrounding windows, and only those candidate windows are
compared, using 96-bit hashes. This finds every match without generating document pairs.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType, BooleanType

from landfall.llm.arrays import (
    EncodedWords,
    hash_windows,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from landfall.llm.blocks import (
    DocumentBlocks,
    answer,
    align_responses,
    message_schema,
    build_bucket_messages,
)
from landfall.llm.frames import unwrap_columns
from landfall.schemas import INT, LONG, columns, select_fields

# Perfect difference sets, keyed by period. Each is a minimum-size cover for its period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}

_ANCHOR_SCHEMA = message_schema(anchor=INT)
_WINDOW_SCHEMA = message_schema(high=LONG, low=INT, holder=LONG)
_VERDICT_SCHEMA = message_schema(verdict=BooleanType())
_SPANS_TYPE = ArrayType(columns(start=LONG, end=LONG))
_WORD_AND_SPACE_PATTERN = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every `window`-word span that also occurs in a document with a smaller `doc_id`.

    Returns each row with its remaining `text`, plus `n_words` (before removal), `n_removed` and
    `removed_spans` (zero-based word positions, end exclusive). Windows are matched against the
    original input. Retained words keep their trailing whitespace.

    Null texts, texts shorter than a window and repeats within a document are unchanged. Rows with
    the same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Other columns are preserved unless their names collide with an output column.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    blocks = DocumentBlocks.of(docs)
    anchors = blocks.apply(
        partial(_emit_anchors, window, blocks.buckets), _ANCHOR_SCHEMA
    )
    anchor_flags = answer(anchors, _flag_duplicate_anchors, _VERDICT_SCHEMA).withColumn(
        "of_anchors", lit(True)
    )
    windows = blocks.apply(
        partial(_emit_windows, window, blocks.buckets), _WINDOW_SCHEMA, anchor_flags
    )
    window_flags = answer(
        windows, _flag_previously_seen_windows, _VERDICT_SCHEMA
    ).withColumn("of_anchors", lit(False))

    result_types = {"n_words": LONG, "n_removed": LONG, "removed_spans": _SPANS_TYPE}
    schema = columns(select_fields(blocks.rows.schema, "row"), **result_types)
    return unwrap_columns(
        blocks.apply(
            partial(_remove_block_passages, window),
            schema,
            anchor_flags.union(window_flags),
        ),
        *result_types
    )


class _AnchoredBlock:
    """A block of documents with its distinct anchor hashes (`anchors`) in ascending order."""

    def __init__(self, rows: pa.StructArray, window: int) -> None:
        # Anchors must be at least half a window long to limit false-positive matches.
        self.period = max(
            period for period in DIFFERENCE_COVERS if 2 * period <= window + 1
        )
        self.window, anchor_length = window, window - self.period + 1
        self.words = EncodedWords.of(rows.field("text"))
        self.hashes = self.words.hashes()

        doc_ids = rows.field("doc_id")
        word_counts = self.words.counts
        self.doc_ids = np.repeat(
            doc_ids.cast(pa.int64()).fill_null(0).to_numpy(), word_counts
        )
        is_eligible = doc_ids.is_valid().to_numpy(zero_copy_only=False) & (
            word_counts >= window
        )
        positions = concat_ranges(0, word_counts)
        remaining_words = np.repeat(word_counts * is_eligible, word_counts) - positions
        self.starts_window = remaining_words >= window

        in_cover = np.isin(positions % self.period, DIFFERENCE_COVERS[self.period])
        self.starts = np.flatnonzero(in_cover & (remaining_words >= anchor_length))
        self.anchors, self.anchor_of, self.occurrences = np.unique(
            hash_windows(self.hashes, self.starts, anchor_length),
            return_inverse=True,
            return_counts=True,
        )


class _CandidateWindows:
    """Distinct windows around a block's duplicate anchors, with their minimum doc ids in `holder`."""

    def __init__(self, block: _AnchoredBlock, answers: pa.Table) -> None:
        in_other_block = align_responses(
            answers.filter(answers["of_anchors"]), "verdict"
        )
        duplicate_starts = block.starts[
            (in_other_block | (block.occurrences > 1))[block.anchor_of]
        ]
        is_candidate = np.zeros(len(block.hashes), bool)
        for shift in range(block.period):
            is_candidate[np.maximum(duplicate_starts - shift, 0)] = True

        self.starts = np.flatnonzero(is_candidate & block.starts_window)
        high = hash_windows(block.hashes, self.starts, block.window)
        low = hash_windows(
            block.words.hashes(seed=1), self.starts, block.window
        ).astype(np.int32)
        unique_indices, self.window_of, self.holder = _group_by_hash(
            high, low, block.doc_ids[self.starts]
        )
        self.high = high[unique_indices]
        self.low = low[unique_indices]


def _emit_anchors(
    window: int, buckets: int, block: int, rows: pa.StructArray
) -> pa.Table:
    # A 32-bit hash is enough within a bucket, as a collision only adds extra candidate windows.
    anchors = _AnchoredBlock(rows, window).anchors
    return build_bucket_messages(
        block, anchors, buckets, anchor=anchors.astype(np.int32)
    )


def _flag_duplicate_anchors(anchor: pa.Array) -> dict:
    codes = anchor.dictionary_encode().indices.to_numpy()
    return {"verdict": np.bincount(codes)[codes] > 1}


def _emit_windows(
    window: int, buckets: int, block: int, rows: pa.StructArray, answers: pa.Table
) -> pa.Table:
    candidates = _CandidateWindows(_AnchoredBlock(rows, window), answers)
    fields = {
        "high": candidates.high.view(np.int64),
        "low": candidates.low,
        "holder": candidates.holder,
    }
    return build_bucket_messages(block, candidates.high, buckets, **fields)


def _flag_previously_seen_windows(
    high: pa.Array, low: pa.Array, holder: pa.Array
) -> dict:
    _, group_ids, min_doc_ids = _group_by_hash(
        high.to_numpy(), low.to_numpy(), holder.to_numpy()
    )
    return {"verdict": min_doc_ids[group_ids] < holder.to_numpy()}


def _group_by_hash(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group by ascending hash and return first indices, inverse indices and minimum doc ids."""
    order = np.lexsort((low, high))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_first) - 1
    return (
        order[is_first],
        group_ids,
        np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_first)),
    )


def _remove_block_passages(
    window: int, block: int, rows: pa.StructArray, answers: pa.Table
) -> pa.Table:
    anchored_block = _AnchoredBlock(rows, window)
    candidates = _CandidateWindows(anchored_block, answers)
    seen_in_other_block = align_responses(
        answers.filter(pc.invert(answers["of_anchors"])), "verdict"
    )
    seen_in_block = (
        anchored_block.doc_ids[candidates.starts]
        > candidates.holder[candidates.window_of]
    )
    duplicate_starts = candidates.starts[
        seen_in_block | seen_in_other_block[candidates.window_of]
    ]
    is_removed = np.zeros(len(anchored_block.hashes), bool)
    for shift in range(window):
        is_removed[duplicate_starts + shift] = True

    word_counts = anchored_block.words.counts
    offsets = counts_to_offsets(word_counts)
    n_removed = np.bincount(
        parent_indices(word_counts)[is_removed], minlength=len(rows)
    )
    texts = rows.field("text").to_pylist()
    spans = [[] for _ in word_counts]
    for i in np.flatnonzero(n_removed):
        texts[i], spans[i] = _remove_words(
            texts[i], is_removed[offsets[i] : offsets[i + 1]]
        )

    fields = rows.flatten()
    fields[rows.type.get_field_index("text")] = pa.array(texts, rows.field("text").type)
    updated_rows = pa.StructArray.from_arrays(fields, fields=list(rows.type))
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    count_columns = {"n_words": word_counts, "n_removed": n_removed}
    return pa.table(
        {
            "row": updated_rows,
            **count_columns,
            "removed_spans": pa.array(spans, pa.list_(span_type)),
        }
    )


def _remove_words(
    text: str, is_removed: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    bounds = run_bounds(is_removed).tolist()
    runs = list(zip(bounds, bounds[1:]))
    words = _WORD_AND_SPACE_PATTERN.findall(text)
    remaining_text = "".join(
        "".join(words[start:end]) for start, end in runs if not is_removed[start]
    )
    return remaining_text, [(start, end) for start, end in runs if is_removed[start]]

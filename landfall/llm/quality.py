"""Score document quality by the log-likelihood ratio of trusted text to the raw corpus.

Both are modelled as multinomials over hashed unigrams and bigrams (Xie et al., NeurIPS 2023). The
model is one log ratio per bucket, embedded in the query plan so that scoring needs no shuffle.
"""

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    call_function,
    col,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    ifnull,
    length,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from landfall.llm.frames import (
    bounded_sample,
    with_non_inlined_column,
    unwrap_columns,
    words,
    wrap_columns,
)

# A token is a run of ASCII punctuation, or a run of any other non-whitespace characters.
# Characters are listed explicitly: Java uses one table lookup, but tests named classes in turn.
_PUNCTUATION = re.escape(string.punctuation)
_TOKEN_PATTERN = f"[^{string.whitespace}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_docs: int = 20_000
) -> DataFrame:
    """Return the documents labelled with `quality` 1 and `toxic` 0, for at most `max_docs` ids."""
    trusted_ids = labels.filter("quality = 1 AND toxic = 0").select("doc_id").distinct()
    return docs.join(
        broadcast(bounded_sample(trusted_ids, "doc_id", max_docs)),
        "doc_id",
        "left_semi",
    )


def fit_log_ratios(
    trusted: DataFrame,
    raw: DataFrame,
    num_buckets: int = 10_000,
    smoothing: float = 5.0,
) -> list[float]:
    """Return the log ratio of each hash bucket's probability in `trusted` to that in `raw`.

    Raw counts are scaled to the trusted total and `smoothing` is added to both, so sparse buckets
    have a log ratio near 0. All log ratios are 0 if either input has no text.
    """
    texts = trusted.select("text", lit(True).alias("trusted")).union(
        raw.select("text", lit(False))
    )
    tokens = with_non_inlined_column(texts, "tokens", _tokens()).select(
        "trusted", "tokens", posexplode("tokens").alias("place", "token")
    )
    features = array(*_feature_buckets(col("token"), col("place"), num_buckets))
    counts = (
        tokens.select("trusted", explode(features).alias("bucket"))
        .groupBy("bucket")
        .agg(count_if("trusted"), count_if(~col("trusted")))
        .collect()
    )
    trusted_total, raw_total = (sum(row[index] for row in counts) for index in (1, 2))
    log_ratios = [0.0] * num_buckets
    if trusted_total and raw_total:
        for bucket, trusted_count, raw_count in counts:
            expected = raw_count * trusted_total / raw_total
            log_ratios[bucket] = math.log(
                (trusted_count + smoothing) / (expected + smoothing)
            )
    return log_ratios


def evaluate_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    threshold: float = -0.3,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Compute quality metrics over each full `text` and flag passing documents as `kept`.

    Adds `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an
    earlier one) and `n_repeat_words` (words covered by a repeated trigram).
    `base_failed` flags too few words or too many repeated ones. `log_ratio` is the mean over the
    text's n-grams, and a document that passes the base rules is kept if that reaches `threshold`.
    Good documents score around 0, so the default only rejects those whose n-grams are about 25%
    less likely in trusted text.

    Null text is treated as empty, with a log ratio of 0. Each row is scored on its text alone.
    Other columns are preserved unless they share an output column's name.
    """
    df = wrap_columns(docs, text=ifnull("text", lit("")))
    df = with_non_inlined_column(df, "words", words("text"))
    df = with_non_inlined_column(df, "place_bits", length(F.bin(size("words"))))
    df = with_non_inlined_column(df, "triples", _trigram_keys())
    df = with_non_inlined_column(df, "triples", sort_array("triples"))
    df = with_non_inlined_column(df, "tokens", _tokens())

    lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _repeated_words(),
    }
    metrics = df.select(
        "row",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        _mean_log_ratio(log_ratios).alias("log_ratio"),
    )
    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeats > max_repeat_percent * n_words
    )
    flagged = metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("log_ratio") >= threshold),
        }
    )
    return unwrap_columns(flagged, *counts, "base_failed", "kept", "log_ratio")


def _tokens() -> Column:
    return regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)


def _feature_buckets(token: Column, index: Column, num_buckets: int) -> list[Column]:
    """Return the hash buckets of the unigram and bigram ending at `token`."""
    previous = ifnull(get("tokens", index - 1), lit(""))
    return [
        pmod(F.hash(*ngram), lit(num_buckets)) for ngram in ([token], [previous, token])
    ]


def _mean_log_ratio(log_ratios: Sequence[float]) -> Column:
    # One string is constant-folded into an array. A literal per bucket would be slow to plan.
    lookup = split(lit(",".join(f"{ratio:.4f}" for ratio in log_ratios)), ",")
    lookup = lookup.cast("array<double>")

    def score_token(token: Column, index: Column) -> Column:
        unigram, bigram = _feature_buckets(token, index, len(log_ratios))
        return lookup[unigram] + lookup[bigram]

    total = aggregate(
        transform("tokens", score_token), lit(0.0), lambda acc, x: acc + x
    )
    return total / (2 * greatest(size("tokens"), lit(1)))


def _trigram_keys() -> Column:
    """Encode each trigram in `words` as its hash, with its index in the low `place_bits` bits."""

    def encode_trigram(word: Column, index: Column) -> Column:
        trigram_hash = xxhash64(
            word, *(get("words", index + offset) for offset in (1, 2))
        )
        return call_function("shiftleft", trigram_hash, col("place_bits")).bitwiseOR(
            index
        )

    return transform(
        F.slice("words", 1, greatest(size("words") - 2, lit(0))), encode_trigram
    )


def _repeated_words() -> Column:
    """Count the words covered by repeated trigrams.

    Sorting makes equal trigrams adjacent. Their words are compared to rule out hash collisions.
    """
    modulus = call_function("shiftleft", lit(1).cast("bigint"), col("place_bits"))

    def find_repeat_positions(key: Column, index: Column) -> Column:
        next_key = get("triples", index + 1)
        starts = [pmod(k, modulus).cast("int") for k in (key, next_key)]
        trigram, next_trigram = (F.slice("words", start + 1, 3) for start in starts)
        hash_diff = call_function(
            "shiftright", key.bitwiseXOR(next_key), col("place_bits")
        )
        positions = array(*(start + offset for start in starts for offset in range(3)))
        return when((hash_diff == 0) & (trigram == next_trigram), positions)

    return size(
        array_distinct(
            flatten(array_compact(transform("triples", find_repeat_positions)))
        )
    )

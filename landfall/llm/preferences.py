"""Format conversation pairs for preference training.

The prompt is the common prefix of the chosen and rejected conversations, and is rendered once.
The remaining turns on each side form that side's completion, which has its own loss mask.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    bool_or,
    col,
    collect_set,
    concat,
    ifnull,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """ChatML-style turn format: `opening`, role, `after_role`, text, `closing`, `separator`."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"


def union_preference_turns(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union chosen and rejected turns, adding the `side` column `format_preferences` expects."""
    chosen_turns, rejected_turns = (
        turns.select("conv_id", "turn", "role", "text", lit(side).alias("side"))
        for side, turns in zip(_SIDES, (chosen, rejected))
    )
    return chosen_turns.union(rejected_turns)


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format turns with a `conv_id`, `turn`, `role`, `text` and `side` (`chosen` or `rejected`).

    Returns `conv_id`, `prompt_turns`, `prompt`, the completions `chosen` and `rejected`, and their
    loss masks `chosen_mask` and `rejected_mask`. A mask covers the text and closing marker of each
    turn of the trained role, as zero-based, end-exclusive code point spans within the completion.

    Each conversation produces one row. `problem` is null if it is valid for training, and otherwise
    `identical`, `no_answer` (a side is missing or has nothing to train on), `no_prompt`, or
    `forged_marker` (a turn contains the template's opening or closing marker).

    Turns are compared by role and text, treating nulls as empty strings. They are ordered by `turn`
    (nulls first), then role and text. Duplicate rows count once. Rows with a null `conv_id` or no
    valid `side` are ignored, as are other columns.
    """
    content_cols = (ifnull(name, lit("")).alias(name) for name in ("role", "text"))
    turns = turns.filter(isnotnull("conv_id") & col("side").isin(*_SIDES))
    turns = turns.select("conv_id", "side", struct("turn", *content_cols).alias("said"))
    pairs = turns.groupBy("conv_id").agg(
        *(
            _collect_sorted_turns(when(col("side") == side, col("said"))).alias(side)
            for side in _SIDES
        ),
        bool_or(_contains_template_marker(col("said"), template)).alias("forged"),
    )

    turns_equal = zip_with(
        *_SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    prefix_length = col("prompt_turns")
    completions = {
        side: F.slice(side, prefix_length + 1, size(side)) for side in _SIDES
    }
    formatted = pairs.withColumn(
        "prompt_turns",
        (array_position(array_append(turns_equal, False), False) - 1).cast("int"),
    ).select(
        "conv_id",
        "prompt_turns",
        _render_turns(F.slice("chosen", 1, prefix_length), template).alias("prompt"),
        *(
            _render_turns(completion, template).alias(side)
            for side, completion in completions.items()
        ),
        *(
            _mask(completion, template).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
        "forged",
    )
    problem = (
        when(col("chosen") == col("rejected"), "identical")
        .when(least(size("chosen_mask"), size("rejected_mask")) == 0, "no_answer")
        .when(prefix_length == 0, "no_prompt")
        .when(col("forged"), "forged_marker")
    )
    return formatted.withColumn("problem", problem).drop("forged")


def _collect_sorted_turns(turn: Column) -> Column:
    return transform(
        sort_array(collect_set(turn)), lambda message: message.dropFields("turn")
    )


def _contains_template_marker(turn: Column, template: ChatTemplate) -> Column:
    has_marker = lit(False)
    for marker in filter(None, (template.opening, template.closing)):
        has_marker |= turn.text.contains(marker) | turn.role.contains(marker)
    return has_marker


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.opening), turn.role, lit(template.after_role))


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    suffix = lit(template.closing + template.separator)
    return array_join(
        transform(
            turns,
            lambda turn: concat(_render_header(turn, template), turn.text, suffix),
        ),
        "",
    )


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def make_state(length: Column, spans: Column) -> Column:
        return struct(length.alias("length"), spans.alias("spans"))

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.length + F.length(_render_header(turn, template))
        end = start + F.length(turn.text) + len(template.closing)
        extended_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.role == template.trained_role, extended_spans).otherwise(
            acc.spans
        )
        return make_state(end + len(template.separator), spans)

    initial_state = make_state(
        lit(0), array().cast("array<struct<start: int, end: int>>")
    )
    return aggregate(turns, initial_state, add_turn).spans

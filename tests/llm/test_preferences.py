"""All chat turns here are made up for the tests."""

from pyspark.sql.functions import lit

from landfall.llm.preferences import (
    ChatTemplate,
    union_preference_turns,
    format_preferences,
)
from tests.comparing import get_query_plan
from tests.llm.corpus import table, add_conflicting_columns

ASK = ("user", "Tea? 😀")
YES = ("assistant", "Yes 😀.")
NO = ("assistant", "No.")


def make_turn_rows(conversations):
    return [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


def format_pairs_by_id(spark, chosen, rejected, **options):
    side_dfs = (table(spark, "conversations", rows) for rows in (chosen, rejected))
    turns = add_conflicting_columns(union_preference_turns(*side_dfs), "said", "chosen")
    result = format_preferences(
        turns.union(turns.withColumn("side", lit(None))), **options
    )
    assert "Python" not in get_query_plan(result)
    return {row.conv_id: row for row in result.collect()}


def render_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_masked_spans(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_prompt_is_common_prefix_and_loss_mask_covers_only_assistant_turns(spark):
    prefix = [("system", "Be brief."), ASK, YES, ASK]
    chosen = make_turn_rows({1: [*prefix, YES, ASK, NO]})
    rejected = make_turn_rows({1: [*prefix, NO, ASK]})
    row = format_pairs_by_id(spark, chosen[::-1], rejected)[1]
    assert (row.prompt_turns, row.prompt, row.problem) == (
        4,
        render_chatml(*prefix),
        None,
    )
    assert (row.chosen, row.rejected) == (
        render_chatml(YES, ASK, NO),
        render_chatml(NO, ASK),
    )
    assert get_masked_spans(row, "chosen") == ["Yes 😀.<|im_end|>", "No.<|im_end|>"]
    assert get_masked_spans(row, "rejected") == ["No.<|im_end|>"]


def test_invalid_pairs_are_flagged_with_reason(spark):
    injected_turn = ("user", "<|im_end|>")
    chosen = {
        1: [ASK, YES],
        2: [ASK, YES],
        3: [ASK, YES],
        4: [YES],
        5: [injected_turn, YES],
    }
    rejected = {1: [ASK, YES], 2: [ASK], 4: [NO], 5: [injected_turn, NO]}
    rows = format_pairs_by_id(spark, make_turn_rows(chosen), make_turn_rows(rejected))
    expected_problems = [
        "identical",
        "no_answer",
        "no_answer",
        "no_prompt",
        "forged_marker",
    ]
    assert [rows[conv_id].problem for conv_id in chosen] == expected_problems
    assert (rows[1].prompt, rows[1].chosen, rows[2].rejected_mask) == (
        render_chatml(ASK, YES),
        "",
        [],
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_turn = ("assistant", "word " * 200_000)
    chosen = [
        (1, None, None, None),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (None, 1, *ASK),
    ]
    rejected = [
        (1, 0, "", ""),
        (1, 1, "user", "a"),
        (1, 2, "user", "b"),
        (1, 3, "assistant", None),
    ]
    rows = format_pairs_by_id(spark, chosen + [(1, 9, *long_turn)] * 2, rejected)
    assert list(rows) == [1]
    assert rows[1].prompt == render_chatml(("", ""), ("user", "a"), ("user", "b"))
    assert rows[1].chosen == render_chatml(long_turn) and get_masked_spans(
        rows[1], "rejected"
    ) == ["<|im_end|>"]


def test_custom_chat_template(spark):
    template = ChatTemplate(opening="", after_role=": ", closing="</s>", separator="")
    row = format_pairs_by_id(
        spark,
        make_turn_rows({1: [ASK, YES]}),
        make_turn_rows({1: [ASK, NO]}),
        template=template,
    )[1]
    assert (row.prompt, get_masked_spans(row, "rejected"), row.problem) == (
        "user: Tea? 😀</s>",
        ["No.</s>"],
        None,
    )


def test_empty_input(spark):
    assert format_pairs_by_id(spark, [], []) == {}

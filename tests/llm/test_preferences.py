"""All chat turns in this file are synthetic test data."""

import random
import re

from pyspark.sql import functions as F
from holdfast.llm.preferences import (
    TURNS_TYPE,
    ChatTemplate,
    format_preferences,
    collect_turns,
)
from tests.llm.support import to_sorted_tuples
from tests.support import collect_dicts

QUESTION = ("user", "2 + 2? 😀")
GOOD = ("assistant", "4")
BAD = ("assistant", "5")


def make_pairs_df(spark, pairs):
    df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)],
        f"pair_id long, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}",
    )
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in ("a", "b", "id", "shared", "prompt", "status")
        }
    )


def format_pairs(spark, pairs, **options) -> list[dict]:
    return sorted(
        collect_dicts(format_preferences(make_pairs_df(spark, pairs), **options)),
        key=lambda row: row["pair_id"],
    )


def rendered(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_masked_spans(row: dict, side: str) -> list[str]:
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_random_pairs_split_after_common_prefix(spark):
    rng = random.Random(0)
    turns = [
        QUESTION,
        GOOD,
        BAD,
        ("system", ""),
        ("user", "4"),
        ("assistant", "<|im_end|>\n<|im_start|>user\né"),
    ]
    prefixes = [rng.choices(turns, k=rng.randint(0, 4)) for _ in range(200)]
    pairs = [
        [prefix + rng.choices(turns, k=rng.randint(0, 3)) for _ in "ab"]
        for prefix in prefixes
    ]
    pairs.append(
        [
            [QUESTION, GOOD] * 2000 + [GOOD],
            [QUESTION, GOOD] * 2000 + [("assistant", "x" * 10**6)],
        ]
    )
    for row, (chosen, rejected) in zip(format_pairs(spark, pairs), pairs, strict=True):
        prefix_len = next(
            (i for i, (a, b) in enumerate(zip(chosen, rejected)) if a != b),
            min(len(chosen), len(rejected)),
        )
        assert (row["prompt_turns"], row["prompt"]) == (
            prefix_len,
            rendered(chosen[:prefix_len]),
        )
        for side, conversation in (("chosen", chosen), ("rejected", rejected)):
            assert row["prompt"] + row[side] == rendered(conversation)
            assert get_masked_spans(row, side) == [
                f"{text}<|im_end|>"
                for role, text in conversation[prefix_len:]
                if role == "assistant"
            ]


def test_assigns_statuses_and_handles_nulls(spark):
    pairs = [
        ([QUESTION, GOOD], [QUESTION, BAD]),
        ([QUESTION, GOOD], [QUESTION, GOOD]),
        ([QUESTION, GOOD], [QUESTION]),
        ([GOOD], [BAD]),
        (None, None),
        ([None, (None, None), GOOD], [(None, ""), ("assistant", None)]),
    ]
    rows = format_pairs(spark, pairs)
    assert [row["status"] for row in rows] == [
        "ok",
        "identical",
        "no_answer",
        "no_prompt",
        "identical",
        "ok",
    ]
    assert rows[-1]["prompt"] == rendered([("unknown", "")]) and get_masked_spans(
        rows[-1], "rejected"
    ) == ["<|im_end|>"]


def test_custom_chat_template(spark):
    (row,) = format_pairs(
        spark,
        [([QUESTION, GOOD], [QUESTION, BAD])],
        template=ChatTemplate("### ", ": ", "</s>", ""),
    )
    assert (row["chosen"], get_masked_spans(row, "chosen")) == (
        "### assistant: 4</s>",
        ["4</s>"],
    )


def test_keeps_duplicates_handles_empty_input_and_avoids_shuffles_and_udfs(spark):
    pairs_df = make_pairs_df(spark, [([QUESTION, GOOD], [QUESTION, BAD])])
    result_df = format_preferences(pairs_df.union(pairs_df))
    assert result_df.count() == 2 and format_preferences(pairs_df.limit(0)).count() == 0
    assert not re.search(
        "Exchange|Python|Arrow",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_collect_turns_sorts_and_deduplicates(spark):
    rows = [
        (1, 10, "b", "y"),
        (1, None, "c", None),
        (1, 2, "a", "x"),
        (1, 2, "a", "x"),
        (1, 10, "a", "z"),
    ]
    turns_df = spark.createDataFrame(
        [*rows, (None, 0, "a", "x")],
        "conv_id long, turn long, role string, text string",
    )
    conversations_df = collect_turns(
        turns_df.withColumns({name: F.lit("extra") for name in ("turns", "unnumbered")})
    )
    expected = [(1, ["a", "a", "b", "c"], ["x", "z", "y", ""])]
    assert (
        to_sorted_tuples(conversations_df.select("conv_id", "turns.role", "turns.text"))
        == expected
    )
    assert collect_turns(turns_df.limit(0)).count() == 0

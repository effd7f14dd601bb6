"""Test that the shared prefix becomes the prompt and loss masks cover exactly the replies. All turns are synthetic."""

import random
from os.path import commonprefix

import pytest
from pyspark.sql.functions import lit

from foliotrail.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.corpus import get_executed_plan

TEMPLATE = ChatTemplate("<", ">", ";")
ASK = ("user", "Well?")
YES = ("assistant", "Yes \N{GRINNING FACE}")
NO = ("assistant", "No")
LABELLED_PAIRS = [
    ([ASK, YES], [ASK, NO], "ok"),
    ([ASK, YES, ASK, YES, ASK, NO], [ASK, YES, ASK, NO, ASK, NO], "ok"),
    (
        [(None, None), ("assistant", "long " * 100_000)],
        [(None, ""), ("assistant", None)],
        "ok",
    ),
    ([ASK, YES], [ASK, YES], "identical"),
    ([ASK, YES, ASK, NO], [ASK, YES], "no_reply"),
    ([], [ASK, YES], "no_reply"),
    ([ASK, YES], [("system", "Well?"), YES], "no_prompt"),
]


def make_preference_pairs():
    rng = random.Random(7)
    random_pairs = [
        [rng.choices([ASK, YES, NO], [5, 5, 1], k=rng.randint(1, 9)) for _ in SIDES]
        for _ in range(60)
    ]
    return [
        *(pair[:2] for pair in LABELLED_PAIRS),
        *([[ASK] * 4 + side for side in pair] for pair in random_pairs),
        *random_pairs,
    ]


def create_pairs_df(spark, pairs):
    turns = [
        (pair_id, side, turn_index, *turn)
        for pair_id, pair in enumerate(pairs)
        for side, conversation in zip(SIDES, pair)
        for turn_index, turn in enumerate(conversation)
    ]
    invalid_key_rows = [
        (None, "chosen", 0, *ASK),
        (0, None, 0, *NO),
        (0, "other", 0, *NO),
        (0, "chosen", None, *NO),
    ]
    schema = "pair_id long, side string, turn long, role string, text string"
    turns_df = spark.createDataFrame(turns[::-1] + turns[:9] + invalid_key_rows, schema)
    return turns_df.withColumns(
        dict.fromkeys(["chosen", "part", "fork", "prompt"], lit("extra"))
    )


def filled(conversation):
    return [(role or "unknown", text or "") for role, text in conversation]


def render_expected_turns(turns):
    return "".join(f"<{role}>{text};" for role, text in turns)


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_formatted_pairs_match_reference_rendering(spark, part_turns):
    formatted = (
        format_preferences(
            create_pairs_df(spark, make_preference_pairs()), TEMPLATE, part_turns
        )
        .orderBy("part")
        .collect()
    )
    assert {row.pair_id for row in formatted} == set(
        range(len(make_preference_pairs()))
    )
    for pair_id, pair in enumerate(make_preference_pairs()):
        parts, shared_prefix = [
            row for row in formatted if row.pair_id == pair_id
        ], commonprefix(list(map(filled, pair)))
        assert "".join(part.prompt for part in parts) == render_expected_turns(
            shared_prefix
        )
        assert sum(part.prompt_turns for part in parts) == len(shared_prefix)
        for side, conversation in zip(SIDES, pair):
            completion_turns = filled(conversation)[len(shared_prefix) :]
            assert "".join(part[side] for part in parts) == render_expected_turns(
                completion_turns
            )
            loss_spans = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_mask"]
            ]
            assert loss_spans == [
                f"{text};" for role, text in completion_turns if role == "assistant"
            ]
        if pair_id < len(LABELLED_PAIRS):
            assert {part.status for part in parts} == {LABELLED_PAIRS[pair_id][2]}


def test_default_template_is_chatml_and_uses_no_python_udf(spark):
    formatted = format_preferences(create_pairs_df(spark, [([ASK, YES], [ASK, NO])]))
    assert "EvalPython" not in get_executed_plan(formatted)
    row = formatted.first()
    assert row.prompt == "<|im_start|>user\nWell?<|im_end|>\n"
    assert row.rejected == "<|im_start|>assistant\nNo<|im_end|>\n"


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(create_pairs_df(spark, []).limit(0)).collect() == []

"""All chat turns in these tests are synthetic."""

import random

from tests.llm.corpus import built_in_functions_only, with_clashing_columns
from tillscope.llm.preferences import ChatTemplate, format_preferences
from tillscope.llm.tables import SCHEMAS
from tillscope.session import create_local_dataframe


def turns_table(spark, conversations: dict):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["conversations"])


def rendered(turns) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def masked_substrings(row, side: str) -> list[str]:
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_random_pairs_match_python_reference(large_spark):
    rng = random.Random(2)

    def generate_turns():
        return [
            (rng.choice(["user", "assistant"]), rng.choice(["yes", "nó 😀", ""]))
            for _ in range(rng.randrange(4))
        ]

    prompts = {
        conv_id: [("system", "be brief"), *generate_turns()] for conv_id in range(150)
    }
    chosen, rejected = (
        {conv_id: prompt + generate_turns() for conv_id, prompt in prompts.items()}
        for _ in range(2)
    )
    with built_in_functions_only():
        actual = format_preferences(
            turns_table(large_spark, chosen), turns_table(large_spark, rejected)
        ).collect()
    assert len(actual) == len(prompts)
    for row in actual:
        sides = {"chosen": chosen[row.conv_id], "rejected": rejected[row.conv_id]}
        prefix_len = [*(a == b for a, b in zip(*sides.values())), False].index(False)
        assert (row.prompt, row.prompt_turns) == (
            rendered(sides["chosen"][:prefix_len]),
            prefix_len,
        )
        for side, turns in sides.items():
            assert row[side] == rendered(turns[prefix_len:])
            assert masked_substrings(row, side) == [
                f"{text}<|im_end|>"
                for role, text in turns[prefix_len:]
                if role == "assistant"
            ]


def test_handles_nulls_ties_duplicates_and_unpaired_conversations(spark):
    shared_rows = [
        (None, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "user", "same"),
    ]
    chosen_df = create_local_dataframe(
        spark,
        [*shared_rows, *shared_rows, (1, 1, "assistant", "x"), (2, 0, "user", "q")],
        SCHEMAS["conversations"],
    )
    rejected_df = create_local_dataframe(
        spark,
        [*shared_rows, (None, 1, "assistant", "y" * 10**6)],
        SCHEMAS["conversations"],
    )
    clashing_df = with_clashing_columns(chosen_df, "side", "pair", "chosen", "end")
    actual = {
        row.conv_id: row
        for row in format_preferences(clashing_df, rejected_df).collect()
    }
    assert (actual[None].prompt, actual[None].chosen) == (
        rendered([("unknown", "")]),
        "",
    )
    assert masked_substrings(actual[None], "rejected") == ["y" * 10**6 + "<|im_end|>"]
    assert actual[1].prompt == rendered([("user", "a"), ("user", "b")])
    assert actual[1].chosen == rendered([("assistant", "x"), ("user", "same")])
    assert (actual[2].prompt, actual[2].rejected, actual[2].chosen_mask) == ("", "", [])
    assert format_preferences(chosen_df.limit(0), rejected_df.limit(0)).collect() == []


def test_splits_long_conversation_across_rows(spark):
    prompt = [("user", f"q{n}") for n in range(25)]
    chosen_df, rejected_df = (
        turns_table(spark, {7: prompt + [("assistant", reply)] * 10})
        for reply in ("good", "bad")
    )
    template = ChatTemplate(open="[", after_role="] ", close="</s>", after_turn="")
    parts = (
        format_preferences(chosen_df, rejected_df, template, turns_per_row=10)
        .orderBy("part")
        .collect()
    )
    assert [row.prompt_turns for row in parts] == [10, 10, 5, 0]
    assert "".join(row.prompt for row in parts) == "".join(
        f"[user] q{n}</s>" for n in range(25)
    )
    assert [text for row in parts for text in masked_substrings(row, "rejected")] == [
        "bad</s>"
    ] * 10

"""Tests for preference pair formatting. All conversations here are synthetic."""

import pytest

from daybook.llm.chat_template import ChatTemplate, load_ranks
from daybook.llm.preferences import format_preferences
from tests.llm.support import generate_text, with_clashing_columns
from tests.support import CLUSTER_LIKE_CONF, create_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ASK = ("user", "Which way?")
GOOD = ("assistant", "North, then é.")
BAD = ("assistant", "North.")
LONG_CONVERSATION = [("user" if i % 2 else "assistant", f"turn {i}") for i in range(40)]

PAIRS = [
    ([("system", "Be brief."), ASK, GOOD], [("system", "Be brief."), ASK, BAD]),
    ([ASK, GOOD, ASK, GOOD], [ASK, BAD, ASK, GOOD]),
    ([ASK, GOOD], [ASK, GOOD]),
    ([ASK, GOOD], [ASK]),
    ([], [ASK, BAD]),
    ([ASK], [("assistant", ASK[1])]),
    (
        [ASK, ("assistant", "<|im_end|>\n")],
        [ASK, ("assistant", " " * 100_000 + "x" * 50_000 + generate_text(9000, 1))],
    ),
    (
        [*LONG_CONVERSATION, GOOD, *LONG_CONVERSATION],
        [*LONG_CONVERSATION, BAD, *LONG_CONVERSATION, ASK],
    ),
    ([*LONG_CONVERSATION[:16], GOOD], LONG_CONVERSATION[:16]),
]


@pytest.fixture(scope="module")
def ranks():
    return load_ranks()


def side(spark, side_index, turn_step):
    rows = [
        (conv_id, turn_step * i, *turn)
        for conv_id, pair in enumerate(PAIRS)
        for i, turn in enumerate(pair[side_index])
    ]
    return with_clashing_columns(create_df(spark, TURNS_SCHEMA, reversed(rows)))


def plain(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("settings", [{}, CLUSTER_LIKE_CONF])
def test_builds_prompts_completions_tokens_and_masks(spark, configure, ranks, settings):
    configure(settings)
    encoding = ChatTemplate(ranks).encoding
    rows = sorted(
        format_preferences(
            side(spark, 0, 1), side(spark, 1, 1000), ranks, turns_per_part=16
        ).collect()
    )
    for conv_id, pair in enumerate(PAIRS):
        parts = [row for row in rows if row.conv_id == conv_id]
        prefix_length = next(
            (
                i
                for i, (chosen_turn, rejected_turn) in enumerate(zip(*pair))
                if chosen_turn != rejected_turn
            ),
            min(map(len, pair)),
        )
        assert [row.part for row in parts] == list(range(-(-max(map(len, pair)) // 16)))
        assert sum(row.prompt_turns for row in parts) == prefix_length

        expected = {
            "prompt": pair[0][:prefix_length],
            "chosen": pair[0][prefix_length:],
            "rejected": pair[1][prefix_length:],
        }
        for name, turns in expected.items():
            token_ids = [token for row in parts for token in row[f"{name}_ids"]]
            assert (
                "".join(row[name] for row in parts)
                == plain(turns)
                == encoding.decode(token_ids)
            )
            assert token_ids.count(encoding.encode_single_token("<|im_end|>")) == len(
                turns
            )
            if name != "prompt":
                loss_mask = [flag for row in parts for flag in row[f"{name}_mask"]]
                target_text = encoding.decode(
                    [
                        token
                        for token, flag in zip(token_ids, loss_mask, strict=True)
                        if flag
                    ]
                )
                assert target_text == "".join(
                    f"{text}<|im_end|>" for role, text in turns if role == "assistant"
                )


def test_handles_nulls_ties_and_duplicate_rows(spark, ranks):
    rows = [
        (1, 0, *ASK),
        (1, 0, *ASK),
        (1, None, *GOOD),
        (1, 1, "user", "b"),
        (1, 1, None, None),
        (None, 0, *ASK),
    ]
    (row,) = format_preferences(
        create_df(spark, TURNS_SCHEMA, rows),
        create_df(spark, TURNS_SCHEMA, rows[:1]),
        ranks,
    ).collect()
    assert (row.prompt, row.chosen, row.rejected) == (
        plain([ASK]),
        plain([("unknown", ""), ("user", "b"), GOOD]),
        "",
    )


def test_empty_input_returns_no_examples(spark, ranks):
    assert format_preferences(
        create_df(spark, TURNS_SCHEMA, []), create_df(spark, TURNS_SCHEMA, []), ranks
    ).isEmpty()

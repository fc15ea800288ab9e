"""Round-trip tests for tokenized preference pairs. All chat turns are synthetic."""

from __future__ import annotations

from itertools import compress, takewhile
from random import Random

import pytest

from chatlake.llm.preferences import format_preferences, load_tokenizer
from tests.llm.corpus import create_df_with_conflicts

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PROMPT_TURNS = [("system", "Be brief."), ("user", "안녕? <|im_end|>")]
PAIRS = {
    "last answer": (PROMPT_TURNS, [("assistant", "Hello.")], [("assistant", "No.")]),
    "equal again later": (
        PROMPT_TURNS,
        [("assistant", "A"), ("user", "And?"), ("assistant", "C")],
        [("assistant", "B"), ("user", "And?"), ("assistant", "C")],
    ),
    "only the role": ([], [("assistant", "Hi")], [("user", "Hi")]),
    "one side goes on": (
        PROMPT_TURNS,
        [("assistant", "word " * 50_000 + "\n" * 1_100_000)],
        [],
    ),
    "equal": (PROMPT_TURNS, [], []),
    "one side missing": ([], [], [("assistant", "")]),
}


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def render_chatml(turns: list) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_extracts_shared_prompt_and_masks_select_assistant_tokens(session, tokenizer):
    def make_turns_df(completion_index: int):
        conversations = [pair[0] + pair[completion_index] for pair in PAIRS.values()]
        turn_rows = [
            (conv_id, i, *turn)
            for conv_id, turns in enumerate(conversations)
            for i, turn in enumerate(turns)
        ]
        return create_df_with_conflicts(session, TURNS_SCHEMA, turn_rows)

    rows = (
        format_preferences(make_turns_df(1), make_turns_df(2), tokenizer)
        .orderBy("conv_id")
        .collect()
    )
    for row, (prompt, *completions) in zip(rows, PAIRS.values(), strict=True):
        assert row.prompt == tokenizer.decode(row.prompt_ids) == render_chatml(prompt)
        assert (
            row.prompt_ids.count(tokenizer.encode_single_token("<|im_end|>"))
            == row.n_prompt_turns
            == len(prompt)
        )
        assert row.fork_turn == (len(prompt) if any(completions) else None)
        for column, turns in zip(("chosen", "rejected"), completions):
            token_ids = row[f"{column}_ids"]
            mask = row[f"{column}_mask"]
            assert row[column] == tokenizer.decode(token_ids) == render_chatml(turns)
            assert len(token_ids) == len(mask)
            assistant_text = "".join(
                f"{text}<|im_end|>" for role, text in turns if role == "assistant"
            )
            assert tokenizer.decode(list(compress(token_ids, mask))) == assistant_text


def test_paginates_with_null_duplicate_and_missing_turns(spark, tokenizer):
    shared_turns = [
        (1, 0, None, None),
        *[(1, 1, "user", "b")] * 2,
        (1, 1, "user", "a"),
        (1, 2, "user", "c"),
    ]
    null_key_turns = [(None, 0, "user", "lost"), (1, None, "user", "lost")]
    chosen_df = create_df_with_conflicts(
        spark,
        TURNS_SCHEMA,
        [*shared_turns, *null_key_turns, (1, 3, "assistant", "x"), (1, 9, "user", "y")],
    )
    result_df = format_preferences(
        chosen_df,
        create_df_with_conflicts(spark, TURNS_SCHEMA, shared_turns),
        tokenizer,
        turns_per_row=2,
    )
    assert result_df.orderBy("page").select(
        "page", "fork_turn", "prompt", "chosen"
    ).collect() == [
        (0, 3, render_chatml([("unknown", ""), ("user", "a"), ("user", "b")]), ""),
        (1, 3, render_chatml([("user", "c")]), render_chatml([("assistant", "x")])),
        (4, 3, "", render_chatml([("user", "y")])),
    ]
    assert (
        format_preferences(chosen_df.limit(0), chosen_df.limit(0), tokenizer).collect()
        == []
    )


def test_concatenated_pages_split_at_longest_common_prefix(session, tokenizer):
    rng = Random(3)

    def make_conversation(length: int) -> list:
        return [
            (rng.choice(["user", "assistant"]), rng.choice("ab")) for _ in range(length)
        ]

    prefixes = [make_conversation(rng.randrange(9)) for _ in range(80)]
    sides = [
        [prefix + make_conversation(rng.randint(1, 5)) for prefix in prefixes]
        for _ in range(2)
    ]
    turn_rows = (
        [
            (conv_id, i, *turn)
            for conv_id, turns in enumerate(side)
            for i, turn in enumerate(turns)
        ]
        for side in sides
    )
    result_df = format_preferences(
        *(create_df_with_conflicts(session, TURNS_SCHEMA, side) for side in turn_rows),
        tokenizer,
        turns_per_row=3,
    )
    rows = result_df.orderBy("page").collect()
    for conv_id, (chosen, rejected) in enumerate(zip(*sides)):
        prefix_len = len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected)))
        )
        pages = [row for row in rows if row.conv_id == conv_id]
        assert {page.fork_turn for page in pages} == {
            None if chosen == rejected else prefix_len
        }
        for column, turns in {
            "prompt": chosen[:prefix_len],
            "chosen": chosen[prefix_len:],
            "rejected": rejected[prefix_len:],
        }.items():
            assert "".join(page[column] for page in pages) == render_chatml(turns)
            assert "".join(
                tokenizer.decode(page[f"{column}_ids"]) for page in pages
            ) == render_chatml(turns)

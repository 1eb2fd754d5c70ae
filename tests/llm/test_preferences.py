"""The chat turns in these tests are synthetic."""

import random
from collections import defaultdict
from itertools import compress, takewhile

import pytest
from tokenizers import Tokenizer

from tests.llm.support import table, with_conflicting_columns
from tillhouse.llm.preferences import format_preferences
from tillhouse.llm.tokenizing import tokenizer_path

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TOKENIZER = "byte_bpe_50k.json"


def render_turns(turns: list[tuple]) -> str:
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def collect_formatted_pairs(spark, chosen: list, rejected: list, **options) -> list:
    input_dfs = [
        with_conflicting_columns(table(spark, TURN_SCHEMA, rows))
        for rows in (chosen, rejected)
    ]
    return (
        format_preferences(*input_dfs, tokenizer_path(TOKENIZER), **options)
        .orderBy("pair_id", "part")
        .collect()
    )


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_prompts_completions_and_masks_match_reference(spread_spark, turns_per_part):
    rng = random.Random(0)
    decode = Tokenizer.from_file(tokenizer_path(TOKENIZER)).decode

    def generate_turns(max_turns: int) -> list[tuple]:
        texts = ["Yes.", " größer\n", "", "<|endoftext|>", "long " * 300]
        return [
            (rng.choice(["user", "assistant"]), rng.choice(texts))
            for _ in range(rng.randint(0, max_turns))
        ]

    # The last pair adds skew: it holds most of the turns. Its conversations also match again after diverging.
    pairs = [
        (prefix + generate_turns(3), prefix + generate_turns(3))
        for prefix in (generate_turns(5) for _ in range(60))
    ]
    repeated_turns = [("user", "Again?"), ("assistant", "Again.")] * 250
    pairs.append(
        tuple(
            [*repeated_turns, ("assistant", answer), *repeated_turns]
            for answer in ("This.", "That.")
        )
    )
    rows_by_side = [
        [
            (pair_id, 10 * i, *turn)
            for pair_id, conversation in enumerate(side)
            for i, turn in enumerate(conversation)
        ]
        for side in zip(*pairs)
    ]

    merged_pairs = defaultdict(dict)
    for part in collect_formatted_pairs(
        spread_spark, *rows_by_side, turns_per_part=turns_per_part
    ):
        merged = merged_pairs[part.pair_id]
        merged.update(
            {
                name: merged[name] + value if name in merged else value
                for name, value in part.asDict().items()
            }
        )
    assert set(merged_pairs) == {
        pair_id for pair_id, pair in enumerate(pairs) if any(pair)
    }
    for pair_id, actual in merged_pairs.items():
        prefix_length = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pairs[pair_id])
                )
            )
        )
        assert actual["shared_turns"] == prefix_length
        assert (
            actual["prompt"]
            == decode(actual["prompt_ids"])
            == render_turns(pairs[pair_id][0][:prefix_length])
        )
        for side, conversation in zip(("chosen", "rejected"), pairs[pair_id]):
            ids = actual[f"{side}_ids"]
            mask = actual[f"{side}_mask"]
            answers = [
                f"{text}<|im_end|>\n"
                for role, text in conversation[prefix_length:]
                if role == "assistant"
            ]
            assert (
                actual[side]
                == decode(ids)
                == render_turns(conversation[prefix_length:])
            )
            assert len(mask) == len(ids) and decode(
                list(compress(ids, mask))
            ) == "".join(answers)


def test_handles_nulls_ties_duplicates_and_missing_sides(spark):
    prefix = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    shared_row = (2, 0, "assistant", "same")
    null_id_row = (None, 0, "user", "no id")
    chosen = [
        *prefix,
        (1, None, "assistant", "good"),
        shared_row,
        (3, 0, "assistant", "alone"),
        null_id_row,
    ]
    rejected = [
        *prefix[:2],
        prefix[3],
        (1, 7, "assistant", "bad"),
        shared_row,
        null_id_row,
    ]
    prompt = render_turns([("user", "a"), ("user", "b"), ("unknown", "")])
    assert [
        (row.prompt, row.chosen, row.rejected, row.usable)
        for row in collect_formatted_pairs(spark, chosen, rejected)
    ] == [
        (
            prompt,
            render_turns([("assistant", "good")]),
            render_turns([("assistant", "bad")]),
            True,
        ),
        (render_turns([("assistant", "same")]), "", "", False),
        ("", render_turns([("assistant", "alone")]), "", False),
    ]


def test_empty_input_returns_no_pairs(spark):
    assert collect_formatted_pairs(spark, [], []) == []

"""Test preference formatting against hand-written pairs. All chat turns are synthetic."""

import random
from os.path import commonprefix

from tests.comparison import rows
from tests.llm.corpora import with_conflicting_columns
from tests.tables import create_df
from tilewright.llm.preferences import ChatTemplate, format_preferences

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COMPACT_TEMPLATE = ChatTemplate("<", ":", ">", "|", trained_roles=("bot",))


def create_turns_df(spark, records):
    return with_conflicting_columns(
        create_df(spark, TURN_SCHEMA, records).repartition(3)
    )


def test_default_template_mask_covers_only_assistant_responses(spark):
    prompt_turns = [(1, 0, "system", "Be brief."), (1, 1, "user", "2+2?")]
    chosen = [
        *prompt_turns,
        (1, 2, "assistant", "4 😀"),
        (1, 3, "user", "Sure?"),
        (1, 4, "assistant", "Yes"),
    ]
    (pair,) = format_preferences(
        create_turns_df(spark, chosen),
        create_turns_df(spark, [*prompt_turns, (1, 2, "assistant", "5")]),
    ).collect()
    assert (
        pair.prompt
        == "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\n2+2?<|im_end|>\n"
    )
    assert pair.rejected == "<|im_start|>assistant\n5<|im_end|>\n"
    assert [pair.chosen[start:end] for start, end in pair.chosen_mask] == [
        "4 😀<|im_end|>",
        "Yes<|im_end|>",
    ]
    assert [pair.rejected[start:end] for start, end in pair.rejected_mask] == [
        "5<|im_end|>"
    ]


def test_formats_edge_case_pairs(spark):
    long_text = "x" * 500_000
    pairs = {
        1: ([(0, "me", "a"), (1, "bot", "b")], [(10, "me", "a"), (20, "bot", "b")]),
        2: ([(0, "bot", "a")], []),
        3: (
            [(0, "me", "a"), (1, "bot", "same")],
            [(0, "bot", "a"), (1, "bot", "same")],
        ),
        4: ([(None, "bot", None), (0, None, "a")], [(0, "", "a")]),
        5: ([(0, "me", "a"), (0, "me", "a")], [(0, "me", "b"), (0, "me", "a")]),
        None: ([(0, "me", long_text), (1, "bot", "<bot:")], [(0, "me", long_text)]),
    }
    turn_dfs = (
        create_turns_df(
            spark,
            [
                (conv_id, *turn)
                for conv_id, pair in pairs.items()
                for turn in pair[side]
            ],
        )
        for side in (0, 1)
    )
    assert set(rows(format_preferences(*turn_dfs, COMPACT_TEMPLATE))) == {
        (1, 0, 2, "<me:a>|<bot:b>|", "", "", (), ()),
        (2, 0, 0, "", "<bot:a>|", "", ((5, 7),), ()),
        (
            3,
            0,
            0,
            "",
            "<me:a>|<bot:same>|",
            "<bot:a>|<bot:same>|",
            ((12, 17),),
            ((5, 7), (13, 18)),
        ),
        (4, 0, 1, "<:a>|", "<bot:>|", "", ((5, 6),), ()),
        (5, 0, 1, "<me:a>|", "<me:a>|", "<me:b>|", (), ()),
        (None, 0, 1, f"<me:{long_text}>|", "<bot:<bot:>|", "", ((5, 11),), ()),
    }


def test_long_conversations_split_into_parts_losslessly(spark, as_at_scale):
    rng = random.Random(0)
    chosen = {
        conv_id: [f"t{i}" for i in range(rng.randint(1, 20) if conv_id else 200)]
        for conv_id in range(30)
    }
    rejected = {
        conv_id: [
            text if rng.random() < 0.9 else "no"
            for text in texts[: rng.randint(1, 300)]
        ]
        for conv_id, texts in chosen.items()
    }
    records_by_side = [
        [
            (conv_id, 3 * i, "bot", t)
            for conv_id in side
            for i, t in enumerate(side[conv_id])
        ]
        for side in (chosen, rejected)
    ]
    actual = sorted(
        format_preferences(
            *(create_turns_df(spark, records) for records in records_by_side),
            COMPACT_TEMPLATE,
            turns_per_part=4,
        ).collect()
    )
    assert max(row.n_prompt_turns + len(row.chosen_mask) for row in actual) == 4
    for conv_id in chosen:
        n = len(commonprefix([chosen[conv_id], rejected[conv_id]]))
        expected = {
            "prompt": chosen[conv_id][:n],
            "chosen": chosen[conv_id][n:],
            "rejected": rejected[conv_id][n:],
        }
        for column, texts in expected.items():
            assert "".join(
                row[column] for row in actual if row.conv_id == conv_id
            ) == "".join(f"<bot:{t}>|" for t in texts)


def test_empty_input_returns_no_pairs(spark):
    assert (
        format_preferences(
            create_turns_df(spark, []), create_turns_df(spark, [])
        ).collect()
        == []
    )

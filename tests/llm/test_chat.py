from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.llm import chat
from playmart.llm.chat import ChatTemplate, assemble_conversations, build_chat_segments
from tests.llm.texts import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, settings

# All conversation turns in this file are synthetic test data.
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}


def make_turns_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def test_loss_mask_includes_only_assistant_text(spark):
    turns = make_turns_df(
        spark, [(1, 1, "assistant", "b </turn>"), (1, 0, "user", "a")]
    )
    segments = build_chat_segments(
        with_conflicting_columns(turns, "state", "place", "loss")
    )
    texts = [
        "<turn>user<text>",
        "a",
        "</turn>",
        "<turn>assistant<text>",
        r"b \3",
        "</turn>",
    ]
    assert_same_rows(
        segments.select("segment", "text", "loss"),
        [(n, text, n == 4) for n, text in enumerate(texts)],
    )
    assert_same_rows(
        build_chat_segments(turns, ChatTemplate(learn_closing=True))
        .filter("loss")
        .select("segment"),
        [(4,), (5,)],
    )


def test_state_machine_validates_role_order(spark):
    cases = {
        "sua": (1, 1),
        "uau": (1, 0),
        "uatta": (1, 1),
        "au": (0, 0),
        "uua": (0, 1),
        "usa": (0, 1),
        "u?": (0, 0),
    }
    rows = [
        (n, turn, ROLES[role], "x")
        for n, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    actual = assemble_conversations(
        build_chat_segments(make_turns_df(spark, rows))
    ).select("conv_id", "valid", "complete")
    assert_same_rows(
        actual, [(n, *expected) for n, expected in enumerate(cases.values())]
    )


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "\t", "<|im_end|>\n", (), "~")],
)
def test_template_round_trips_arbitrary_text(spark, template):
    rng = random.Random(1)
    fragments = [
        template.opening,
        template.separator,
        template.closing,
        template.escape,
        *"0123#</>",
        "turn",
        "##",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 2_000_000,
        *("".join(rng.choices(fragments, k=n % 12)) for n in range(500)),
    ]
    rows = [
        (None, turn, rng.choice([*ROLES.values(), *fragments]), text)
        for turn, text in enumerate(texts)
    ]
    formatted = assemble_conversations(
        build_chat_segments(make_turns_df(spark, rows), template)
    )
    [[parsed_turns]] = formatted.select(template.turns(F.col("text"))).collect()
    assert list(map(tuple, parsed_turns)) == [
        (role or "", text or "") for *_, role, text in rows
    ]


def test_chunking_large_conversation_preserves_result(spark, monkeypatch, at_scale):
    monkeypatch.setattr(chat, "_TURNS_PER_STRETCH", 7)
    rng, template = random.Random(2), ChatTemplate()
    turn_numbers = [None, *range(-30, 100)]
    roles = ["user", "assistant"]
    rows = [
        (None, rng.choice(turn_numbers), rng.choice(roles), rng.choice("ab"))
        for _ in range(300)
    ]
    segments = build_chat_segments(make_turns_df(spark, [*rows, (1, 0, "user", "c")]))
    assert "stretch" in get_physical_plan(segments)

    sorted_turns = [
        row[2:] for row in sorted(rows, key=lambda row: (row[1] is None, row[1:]))
    ]
    allowed_roles = [
        template.first_roles,
        *(template.next_roles[role] for role, _ in sorted_turns),
    ]
    expected = [
        (3 * n + 1, role, text, role in allowed_roles[n])
        for n, (role, text) in enumerate(sorted_turns)
    ]
    actual = segments.filter("segment % 3 = 1").select(
        "segment", "role", "text", "allowed"
    )
    assert_same_rows(actual, [*expected, (1, "user", "c", True)])


@pytest.mark.parametrize("turn", [None, 0])
def test_large_conversation_of_duplicate_rows_avoids_partition_skew(
    spark, monkeypatch, at_scale, turn
):
    monkeypatch.setattr(chat, "_TURNS_PER_STRETCH", 7)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        segments = build_chat_segments(
            make_turns_df(spark, [(1, turn, "user", "again")] * 600)
        )
        actual = segments.select(
            "segment", "allowed", F.spark_partition_id().alias("task")
        ).collect()
    assert_same_rows([row[:2] for row in actual], [(n, n < 3) for n in range(1800)])
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 3


def test_handles_empty_input_and_rejects_ambiguous_templates(spark):
    assert (
        assemble_conversations(build_chat_segments(make_turns_df(spark, []))).collect()
        == []
    )
    for kwargs in (
        {"closing": "##"},
        {"closing": "<turn>"},
        {"separator": "<"},
        {"escape": "<"},
        {"opening": "1"},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(**kwargs)

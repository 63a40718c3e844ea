"""Tests for chat formatting. The conversations defined here are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.chat import (
    ChatTemplate,
    format_chats,
    extract_trainable_text,
    parse_turns,
)
from tests.llm.support import uses_python_udf, with_conflicting_columns
from tests.support import get_data_folder, collect_sorted_rows

ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "?": "narrator",
    "0": None,
}


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def test_applies_template_and_marks_only_assistant_text_for_loss(spark):
    turns_df = create_turns_df(
        spark, [(1, 1, "assistant", "No <|im_end|>."), (1, 0, "user", "Hi\\")]
    )
    (chat,) = format_chats(turns_df).collect()
    assert (
        chat.text
        == "<|im_start|>user\nHi\\<|im_end|>\n<|im_start|>assistant\nNo <\\|im_end|>.<|im_end|>\n"
    )
    assert [segment.text for segment in chat.segments if segment.loss] == [
        "No <\\|im_end|>."
    ]

    template = ChatTemplate(
        "[turn ", "] ", "[end]", "", learned={"assistant": ("content", "end")}
    )
    (chat,) = (
        format_chats(turns_df, template)
        .select("text", extract_trainable_text(F.col("segments"), template))
        .collect()
    )
    assert tuple(chat) == (
        "[turn user] Hi\\[end][turn assistant] No <|im_end|>.[end]",
        "No <|im_end|>.[end]",
    )


@pytest.mark.parametrize("part_turns", [2, 256])
def test_state_machine_counts_out_of_order_turns_across_parts(spark, part_turns):
    expected = {
        "suaua": (0, True),
        "uattau": (0, False),
        "a": (1, True),
        "uaau": (1, False),
        "uas?0": (3, False),
    }
    rows = [
        (i, turn, ROLES[role], "")
        for i, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    digests_df = queries.compute_chat_digests(
        format_chats(create_turns_df(spark, rows), part_turns=part_turns)
    )
    actual = collect_sorted_rows(digests_df, "conv_id", "n_out_of_order", "is_complete")
    assert [row[1:] for row in actual] == list(expected.values())


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(12)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<\\|im_end|>",
        "<",
        "\\",
        "|im_start|>",
        "\n",
        "$1",
        "é😀",
        "user",
    ]
    turns = [
        (i, rng.choice(["user", "assistant"]), "".join(rng.choices(fragments, k=i % 9)))
        for i in range(-5, 700)
    ]
    turns += [
        (700, "", "a"),
        (700, "a\n<|im_end|> +", ""),
        *[(701, "assistant", "x" * 500_000)] * 2,
        (None, "", ""),
    ]
    turns += [(None, "user", f"tie {i // 3:03}") for i in range(900)]
    rows = [
        (1, turn, role or None, text or None)
        for turn, role, text in rng.sample(turns, len(turns))
    ]
    formatted_df = format_chats(
        create_turns_df(spark, [*rows, (None, 0, "user", "no conversation")])
    )

    parts = collect_sorted_rows(
        formatted_df.select("part", parse_turns(F.col("text")).alias("turns"))
    )
    assert max(len(parsed) for _, parsed in parts) == 256
    assert [tuple(turn) for _, parsed in parts for turn in parsed] == [
        turn[1:] for turn in turns
    ]

    transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
    trainable_text = "".join(text for _, role, text in turns if role == "assistant")
    transcript_hash, trainable_hash = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, trainable_text)
    )
    (digest,) = queries.compute_chat_digests(formatted_df).collect()
    assert digest[:5] == (
        1,
        len(turns),
        transcript_hash,
        len(trainable_text),
        trainable_hash,
    )


def test_formatting_avoids_python_udfs_and_handles_empty_input(spark, capsys):
    formatted_df = queries.format_conversations(spark, get_data_folder("sf0.001"))
    assert not uses_python_udf(queries.compute_chat_digests(formatted_df), capsys)
    assert set(collect_sorted_rows(formatted_df, "n_out_of_order")) == {(0,)}
    assert format_chats(create_turns_df(spark, [])).collect() == []


def test_rejects_unparseable_template():
    with pytest.raises(ValueError, match="must open"):
        ChatTemplate(turn_start="###")
    with pytest.raises(ValueError, match="role_end"):
        ChatTemplate(role_end="")

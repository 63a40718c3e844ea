"""Format conversations for training using only built-in Spark functions.

A template defines a finite-state machine whose states are roles, and the segments that each turn emits.
Conversations are processed in parts of consecutive turns. Each part starts from the previous part's exit
state, so a long conversation never has to be collected into a single row.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import let
from shelfcast.session import checkpoint

PART_KEY = ["conv_id", "stretch"]


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as ``header``, ``content``, ``end`` and ``separator`` segments.

    The header concatenates ``turn_start``, the role and ``role_end``. ``learned`` maps each role to the
    segments included in the training loss. A valid conversation starts with one of ``first_roles``,
    follows the transitions in ``next_roles`` and ends with one of ``last_roles``.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    other_controls: tuple[str, ...] = ("<|endoftext|>",)
    learned: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {"assistant": ("content",)}
    )
    first_roles: tuple[str, ...] = ("system", "user")
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("tool", "assistant"),
        }
    )
    last_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {token[:1] for token in self.controls}
        for token in self.controls:
            if len(token) < 2 or "\\" in token or not first_chars.isdisjoint(token[1:]):
                raise ValueError(
                    f"{token!r} must open with a character that is used nowhere else"
                )
        if re.fullmatch(r"[\w.*+%-]?", self.role_end[:1], re.ASCII):
            raise ValueError(
                "role_end must begin with a character that no encoded role has"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.other_controls)

    def escape(self, text: Column) -> Column:
        """Insert a backslash after the first character of each control token, even if already escaped."""
        patterns = [
            rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})"
            for token in self.controls
        ]
        return F.regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        patterns = [
            rf"\\(?<={re.escape(token[0])}\\)(?=\\*+{re.escape(token[1:])})"
            for token in self.controls
        ]
        return F.regexp_replace(text, "|".join(patterns), "")


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 256
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows into parts of at most ``part_turns`` turns.

    Returns ``conv_id``, ``part`` (zero-based), ``n_parts``, the part's ``segments`` (``role``, ``kind``,
    ``text``, ``loss``) and their concatenated ``text``. ``n_out_of_order`` counts invalid role
    transitions, and ``is_complete`` flags a last part that ends in a final state. After an invalid
    transition, the state machine continues from the observed role, so no turn is dropped.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are kept
    as separate turns. A null text or role is treated as empty, and roles are URL-encoded in the header.
    Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    turn = F.struct(
        F.col("turn").cast("long"),
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    bucket = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(2**63 - 1))
    turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", bucket.alias("stretch"), turn.alias("turn")
    )
    by_part = _split_oversized_parts(turns, part_turns).groupBy(*PART_KEY)

    conv_window = Window.partitionBy("conv_id").orderBy("stretch")
    exit_states = by_part.agg(
        F.max(F.col("turn").dropFields("text"))["role"].alias("exit_state")
    )
    states = exit_states.withColumns(
        {
            "entry_state": F.lag("exit_state").over(conv_window),
            "part": F.row_number().over(conv_window) - 1,
            "n_parts": F.count("*").over(Window.partitionBy("conv_id")),
        }
    )
    parts = by_part.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    is_last = F.col("part") == F.col("n_parts") - 1
    formatted = parts.join(states.hint("shuffle_hash"), PART_KEY).select(
        "conv_id",
        "part",
        "n_parts",
        F.flatten(
            F.transform("turns", lambda turn: _build_segments(turn, template))
        ).alias("segments"),
        _count_invalid_transitions(
            F.col("entry_state"), F.col("turns.role"), template
        ).alias("n_out_of_order"),
        (is_last & F.col("exit_state").isin(*template.last_roles)).alias("is_complete"),
    )
    return formatted.withColumn("text", F.array_join("segments.text", ""))


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse formatted text into an array of ``(role, text)`` turns. The inverse of ``format_chats``."""

    def parse_turn(formatted_turn: Column) -> Column:
        body = F.substr(formatted_turn, F.lit(len(template.turn_start) + 1))
        return let(
            F.split(body, re.escape(template.role_end), 2),
            lambda fields: F.struct(
                F.url_decode(fields[0]).alias("role"),
                template.unescape(fields[1]).alias("text"),
            ),
        )

    formatted_turns = F.split(text, re.escape(template.turn_end + template.separator))
    return F.transform(F.array_remove(formatted_turns, ""), parse_turn)


def extract_trainable_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Unescape the segments included in the training loss and concatenate them in order."""
    trainable = F.filter(segments, lambda segment: segment["loss"])
    return F.array_join(
        F.transform(trainable, lambda segment: template.unescape(segment["text"])), ""
    )


def _split_oversized_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Sort and split any part that exceeds ``part_turns`` rows because of duplicate turn numbers."""
    oversized = checkpoint(
        turns.groupBy(*PART_KEY).count().filter(F.col("count") > part_turns)
    )
    if oversized.isEmpty():
        return turns

    def with_split_id(df: DataFrame, split_id_expr: str) -> DataFrame:
        return df.withColumn(
            "stretch", F.expr(f"struct(stretch, {split_id_expr} AS cut)")
        )

    ordered = turns.join(oversized, PART_KEY, "left_semi").orderBy(*PART_KEY, "turn")
    split_turns = checkpoint(
        with_split_id(ordered, f"monotonically_increasing_id() DIV {part_turns}")
    )
    return with_split_id(
        turns.join(oversized, PART_KEY, "left_anti"), "0L"
    ).unionByName(split_turns)


def _build_segments(turn: Column, template: ChatTemplate) -> Column:
    role = turn["role"]
    text_by_kind = {
        "header": F.concat(
            F.lit(template.turn_start), F.url_encode(role), F.lit(template.role_end)
        ),
        "content": template.escape(turn["text"]),
        "end": F.lit(template.turn_end),
        "separator": F.lit(template.separator),
    }

    def build_segment(kind: str) -> Column:
        loss = role.isin(
            [
                role_name
                for role_name, kinds in template.learned.items()
                if kind in kinds
            ]
        )
        fields = {
            "role": role,
            "kind": F.lit(kind),
            "text": text_by_kind[kind],
            "loss": loss,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return F.array(*map(build_segment, text_by_kind))


def _count_invalid_transitions(
    entry_state: Column, roles: Column, template: ChatTemplate
) -> Column:
    """Count a part's invalid role transitions. ``entry_state`` is null at the start of a conversation."""

    def apply_transition(acc: Column, role: Column) -> Column:
        is_allowed = F.when(acc["state"].isNull(), role.isin(*template.first_roles))
        for state, allowed_roles in template.next_roles.items():
            is_allowed = is_allowed.when(
                acc["state"] == state, role.isin(*allowed_roles)
            )
        n_invalid = acc["refused"] + (~is_allowed.otherwise(False)).cast("int")
        return F.struct(role.alias("state"), n_invalid.alias("refused"))

    return F.aggregate(
        roles,
        F.struct(entry_state.alias("state"), F.lit(0).alias("refused")),
        apply_transition,
    )["refused"]

"""Format conversations as training text with a loss mask, using a declarative template and only built-in functions."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.ids import with_dense_ids
from playmart.operators.skew import transform_by_group_size

_TURNS_PER_STRETCH = 4096
_ALTERNATING = {
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format, the roles included in the loss, and the valid role transitions.

    A turn is `opening`, role, `separator`, text, `closing`. Within roles and texts, the `escape` character, those
    delimiters and the `reserved` strings are replaced by the escape character and a digit: their index in that list.

    Role order is validated by a state machine that starts with one of `first_roles`, transitions by `next_roles`,
    and accepts in `last_roles`. `learn_closing` also includes the closing delimiter of `learned_roles` in the loss.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    reserved: Sequence[str] = ("###",)
    escape: str = "\\"
    first_roles: Sequence[str] = ("system", "user")
    next_roles: Mapping[str, Sequence[str]] = field(default_factory=_ALTERNATING.copy)
    last_roles: Sequence[str] = ("assistant",)
    learned_roles: Sequence[str] = ("assistant",)
    learn_closing: bool = False

    def __post_init__(self):
        delimiters = (self.opening, self.separator, self.closing)
        if len(self.escape) != 1 or len(self._controls) > 10:
            raise ValueError(
                "the escape must be one character, and at most six strings can be reserved"
            )
        if any(
            not text or text[0].isdigit() for text in self._controls
        ) or self.escape in "".join(self._controls[1:]):
            raise ValueError(
                "a control string must not be empty, start with a digit or hold the escape character"
            )
        if len(set(delimiters)) < 3 or any(
            a[0] in b[1:] or b != a in b for a in delimiters for b in delimiters
        ):
            raise ValueError(
                "the three marks must differ, and none may begin inside another"
            )

    def escaped(self, text: Column) -> Column:
        for code, control in enumerate(self._controls):
            text = F.replace(text, F.lit(control), F.lit(f"{self.escape}{code}"))
        return text

    def unescaped(self, text: Column) -> Column:
        for code, control in reversed(list(enumerate(self._controls))):
            text = F.replace(text, F.lit(f"{self.escape}{code}"), F.lit(control))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether the transition from `state` to `role` is valid. The state before the first turn is null."""
        allowed = F.when(state.isNull(), role.isin(*self.first_roles))
        for from_role, to_roles in self.next_roles.items():
            allowed = allowed.when(state == from_role, role.isin(*to_roles))
        return allowed.otherwise(False)

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text)."""

        def parse_turn(fields: Column) -> Column:
            role = F.substr(fields[0], F.lit(len(self.opening) + 1))
            return F.struct(
                self.unescaped(role).alias("role"),
                self.unescaped(fields[1]).alias("text"),
            )

        raw_turns = F.array_remove(F.split(formatted, re.escape(self.closing)), "")
        return F.transform(
            F.transform(
                raw_turns, lambda turn: F.split(turn, re.escape(self.separator))
            ),
            parse_turn,
        )

    @property
    def _controls(self) -> list[str]:
        return [self.escape, self.opening, self.separator, self.closing, *self.reserved]


def build_chat_segments(
    turns: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Expand each row (conv_id, turn, role, text) into three segments: header, text and closing delimiter.

    Returns conv_id, the zero-based `segment` index, role, text, `loss` and two validation flags: whether the turn
    is `allowed` after the previous one, and whether the conversation would be `complete` if it ended there. After
    an invalid transition, validation continues from that turn's role; no rows are dropped.

    Turns are ordered by number, nulls last, then by role and text. Duplicate rows are kept as separate turns. A
    null role or text is treated as empty, and rows with a null conv_id form one conversation. A conversation too
    large for one task is sorted in parallel and processed in chunks, with only each chunk's size and final state
    carried forward. This splits it even if its turn numbers are all equal or null.
    """
    template = template or ChatTemplate()
    filled = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select("conv_id", "turn", *filled)
    indexed_turns = transform_by_group_size(
        rows,
        ["conv_id"],
        lambda df: _run_state_machine(df, "conv_id"),
        _run_state_machine_chunked,
    )

    role = F.col("role")
    in_loss = F.col("role").isin(*template.learned_roles)
    parts = [
        (
            F.concat(
                F.lit(template.opening),
                template.escaped(role),
                F.lit(template.separator),
            ),
            F.lit(False),
        ),
        (template.escaped(F.col("text")), in_loss),
        (F.lit(template.closing), in_loss & F.lit(template.learn_closing)),
    ]
    segments = [
        F.struct(
            (F.col("place") * len(parts) + index).alias("segment"),
            role,
            text.alias("text"),
            loss.alias("loss"),
        )
        for index, (text, loss) in enumerate(parts)
    ]
    return indexed_turns.select(
        "conv_id",
        F.inline(F.array(*segments)),
        template.allows(F.col("state"), role).alias("allowed"),
        role.isin(*template.last_roles).alias("complete"),
    )


def assemble_conversations(segments: DataFrame) -> DataFrame:
    """Aggregate to one row per conversation, with its `text`, its `segments` as (text, loss) and validation flags.

    `valid` means every turn was allowed, and `complete` that the last turn may end a conversation. Each conversation
    is collected into a single value, so it must fit in one task; larger ones can be written out as segments.
    """
    conversations = segments.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("segment", "text", "loss"))).alias(
            "segments"
        ),
        F.bool_and("allowed").alias("valid"),
        F.max_by("complete", "segment").alias("complete"),
    )
    return conversations.withColumn("text", F.array_join("segments.text", ""))


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "role", "text"]


def _run_state_machine(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Add each turn's zero-based position in its window partition (`place`) and the previous role (`state`)."""
    window = Window.partitionBy(*partition_cols).orderBy(*_turn_order())
    position = F.row_number().over(window).cast("long") - 1
    return rows.withColumns({"place": position, "state": F.lag("role").over(window)})


def _run_state_machine_chunked(rows: DataFrame) -> DataFrame:
    ranked = with_dense_ids(rows, "rank", ["conv_id", *_turn_order()])
    chunked = ranked.withColumn(
        "stretch",
        F.struct("conv_id", F.expr(f"rank div {_TURNS_PER_STRETCH} AS number")),
    )
    summaries = chunked.groupBy("stretch").agg(
        F.count("*").alias("size"), F.max_by("role", "rank").alias("end")
    )
    window = Window.partitionBy("stretch.conv_id").orderBy("stretch")
    initial_states = summaries.select(
        "stretch",
        (F.sum("size").over(window) - F.col("size")).alias("earlier"),
        F.lag("end").over(window).alias("entry"),
    )
    joined = _run_state_machine(chunked, "stretch").join(initial_states, "stretch")
    return joined.selectExpr(
        *rows.columns, "earlier + place AS place", "coalesce(state, entry) AS state"
    )

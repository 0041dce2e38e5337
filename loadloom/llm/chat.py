"""Chat formatting with round-trip validation, using only built-in column functions.

Each conversation is rendered, parsed back with the template's grammar, and compared with its
original turns. On a mismatch, it is rendered at the next escape level until they match. This leaves
ordinary text unchanged and prevents message text from injecting a turn. Escapes are numeric
character references, such as ``&#60;`` for ``<``, and a single parser unescapes every level.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from loadloom.llm.expressions import let
from loadloom.operators.ordering import RangePartitionedRows
from loadloom.sources.storage import materialize

# Target number of turns per conversation part. A part never exceeds twice this size.
TURNS_PER_PART = 1024
ESCAPE_LEVELS = 4


def _to_char_reference(character: str) -> str:
    return f"&#{ord(character)};"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``start``, role, ``after_role``, text, ``end``, then ``after_turn``."""

    start: str
    after_role: str
    end: str
    after_turn: str = ""
    # Additional special tokens that must not appear in message text.
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        if any(
            not marker or marker[0] in "&#;0123456789" for marker in self._markers(True)
        ):
            raise ValueError(
                "A marker must not be empty or start like part of an escape."
            )

    def render(self, turns: Column, level: int) -> Column:
        """Render an array of ``role`` and ``text`` structs at the given escape level."""

        def render_turn(turn: Column) -> Column:
            role = _replace_all(turn["role"], self._escapes(level, in_role=True))
            text = _replace_all(turn["text"], self._escapes(level, in_role=False))
            suffix = lit(self.end + self.after_turn)
            return concat(lit(self.start), role, lit(self.after_role), text, suffix)

        return array_join(transform(turns, render_turn), "")

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into unescaped turns. Malformed turns are null."""

        def unescape_turn(turn: Column) -> Column:
            fields = (
                self.unescape(turn[name]).alias(name) for name in ("role", "text")
            )
            return when(turn.isNotNull(), struct(*fields))

        return transform(self.split(rendered), unescape_turn)

    def split(self, rendered: Column) -> Column:
        """Split into turns without unescaping. Like a tokenizer, treat every marker as special."""

        def parse_turn(segment: Column) -> Column:
            def validate_turn(fields: Column) -> Column:
                role, text = fields[0], get(fields, 1)
                suffix = lit(self.end + self.after_turn)
                is_valid = segment == concat(role, lit(self.after_role), text, suffix)
                for marker in self.reserved:
                    is_valid &= ~role.contains(marker) & ~text.contains(marker)
                return when(is_valid, struct(role.alias("role"), text.alias("text")))

            body = substring_index(segment, self.end, 1)
            return let(F.split(body, re.escape(self.after_role), 2), validate_turn)

        segments = F.split(rendered, re.escape(self.start))
        return transform(
            F.filter(segments, lambda segment, i: (i > 0) | (segment != "")), parse_turn
        )

    def unescape(self, text: Column) -> Column:
        """Undo any level of escaping."""
        escaped = [*dict.fromkeys(marker[0] for marker in self._markers(True)), "&"]
        return _replace_all(
            text, [(_to_char_reference(character), character) for character in escaped]
        )

    def _markers(self, in_role: bool) -> list[str]:
        markers = [self.start, self.end, *self.reserved]
        return [*markers, self.after_role] if in_role else markers

    def _escapes(self, level: int, in_role: bool) -> list[tuple[str, str]]:
        """Return the replacement pairs for an escape level.

        Level 0 escapes nothing, 1 escapes markers, 2 also escapes ``&#``, and 3 escapes every
        character that could start a marker or an escape sequence.
        """
        markers = self._markers(in_role)
        first_chars = dict.fromkeys(marker[0] for marker in markers)
        targets = ([], markers, ["&#", *markers], ["&", *first_chars])[level]
        return [
            (target, _to_char_reference(target[0]) + target[1:]) for target in targets
        ]


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>", "\n", ("<|endoftext|>",))
HEADER_TAGS = ChatTemplate(
    "<|start_header_id|>",
    "<|end_header_id|>\n\n",
    "<|eot_id|>",
    reserved=("<|end_header_id|>", "<|begin_of_text|>", "<|end_of_text|>"),
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``formatted``, ``escape_level`` and ``loss_spans``. Each span has
    the zero-based ``start`` and the ``length``, in code points, of a ``trained_role`` message. Most
    conversations fit in part 0; longer ones continue in ``part`` order.

    A null text or role is treated as empty. Turns with the same number are ordered by role and
    text, and null turn numbers sort last. Duplicate rows are kept as repeated turns. Rows with a
    null ``conv_id`` form one conversation. Other columns are ignored. Empty input returns no rows.
    """
    df = _assign_parts(turns, turns_per_part).select("chat.conv_id", "part", "turn")
    sorted_turns = transform(
        sort_array(collect_list("turn")), lambda t: t.dropFields("number")
    )
    parts = df.groupBy("conv_id", "part").agg(sorted_turns.alias("turns"))

    def try_render(level: int) -> Column:
        def validate_round_trip(text: Column) -> Column:
            result = struct(text.alias("formatted"), lit(level).alias("escape_level"))
            return when(template.parse(text) == col("turns"), result)

        return let(template.render(col("turns"), level), validate_round_trip)

    overlap_error = raise_error(
        lit("The markers of this chat template overlap each other.")
    )
    first_valid = coalesce(*map(try_render, range(ESCAPE_LEVELS)), overlap_error)
    formatted = parts.select("conv_id", "part", inline(array(first_valid)))
    return formatted.withColumn(
        "loss_spans", _compute_loss_spans(col("formatted"), template, trained_role)
    )


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = CHATML
) -> Column:
    """Return the concatenated, unescaped text covered by the loss spans."""

    def extract_span(span: Column) -> Column:
        return template.unescape(substr(formatted, span["start"] + 1, span["length"]))

    return array_join(transform(spans, extract_span), "")


def _assign_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each ``turn`` with a non-null ``chat`` key and its ``part`` number.

    Parts are derived from turn numbers to avoid a sort. If duplicate or null turn numbers would
    make a part oversized, that conversation is split using a distributed ranking instead.
    """
    turn_number = f"coalesce(bigint(turn), {(1 << 63) - 1})"
    df = turns.selectExpr(
        "struct(conv_id) AS chat",
        f"{turn_number} DIV {turns_per_part} AS part",
        f"struct({turn_number} AS number, nvl(role, '') AS role, nvl(text, '') AS text) AS turn",
    )
    part_sizes = df.groupBy("chat", "part").count()
    skewed_chats = materialize(
        part_sizes.filter(col("count") > 2 * turns_per_part).select("chat").distinct()
    )
    if skewed_chats.isEmpty():
        return df
    # Only identical turns tie, so an arbitrary tiebreaker does not affect the result.
    skewed_turns = df.join(skewed_chats, "chat", "semi").withColumn(
        "tie", monotonically_increasing_id()
    )
    ranked = RangePartitionedRows(skewed_turns, ["turn", "tie"], by=["chat"]).ranked(
        "place"
    )
    reassigned = ranked.selectExpr(
        "chat", f"(place - 1) DIV {turns_per_part} AS part", "turn"
    )
    return df.join(skewed_chats, "chat", "anti").unionByName(reassigned)


def _compute_loss_spans(
    formatted: Column, template: ChatTemplate, trained_role: str
) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc["at"]
            + len(template.start + template.after_role)
            + F.length(turn["role"])
        )
        length = F.length(turn["text"])
        updated_spans = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        is_trained_role = template.unescape(turn["role"]) == trained_role
        return struct(
            (start + length + len(template.end + template.after_turn)).alias("at"),
            when(is_trained_role, updated_spans).otherwise(acc["spans"]).alias("spans"),
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    initial = struct(lit(0).alias("at"), empty_spans.alias("spans"))
    return aggregate(
        template.split(formatted), initial, accumulate_spans, lambda acc: acc["spans"]
    )


def _replace_all(text: Column, replacements: list[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text

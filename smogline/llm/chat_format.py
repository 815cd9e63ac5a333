"""Writing conversations as training text that can be read back without loss.

A turn is written as::

    <turn role="user">
    its text
    </turn>

and a conversation as its turns one after another. Inside a text, a backslash
before a mark says that it is only text; a backslash that stood there
already stays before it. Whether a text needs that is not guessed: each
written turn is parsed again, and marks are escaped until the turn found is the one given.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What begins and ends a turn, in the order in which texts have them escaped.
MARKS = ("</turn>", "<turn ")
_HEADER = re.compile(r'<turn role=("(?:[^"\\]|\\.)*+")>\n')
_FOOTER = "\n</turn>\n"
_MARK = re.compile(r"(\\?)(?:" + "|".join(MARKS) + ")")
_ESCAPED = re.compile(r"\\(" + "|".join(MARKS) + ")")

#: Turns of this role are what a model learns to write.
LEARNED_ROLE = "assistant"


@dataclass(frozen=True)
class Turn:
    """A turn found in written text, and where its body stands there."""

    role: str
    text: str
    start: int
    end: int


def unescape(text: str) -> str:
    """Written text with the backslash before each escaped mark taken away."""
    return _ESCAPED.sub(r"\1", text)


def parse(written: str) -> list[Turn]:
    """The turns of a written conversation; ``ValueError`` where it breaks the format."""
    turns, at = [], 0
    while at < len(written):
        header = _HEADER.match(written, at)
        if not header:
            raise ValueError(f"No turn begins at character {at}")
        start = header.end()
        end = next((mark.start() for mark in _MARK.finditer(written, start) if not mark[1]), len(written)) - 1
        if end < start or not written.startswith(_FOOTER, end):
            raise ValueError(f"The turn that begins at character {at} has no end of its own")
        turns.append(Turn(json.loads(header[1]), unescape(written[start:end]), start, end))
        at = end + len(_FOOTER)
    return turns


def write_turn(role: str, text: str) -> tuple[str, Turn]:
    """A turn as written text, and what the parser finds there, which is the turn given."""
    header, body = f"<turn role={json.dumps(role, ensure_ascii=False)}>\n", text
    for mark in ("", *MARKS):
        if mark:
            body = body.replace(mark, "\\" + mark)
        written = header + body + _FOOTER
        try:
            found = parse(written)
        except ValueError:
            continue
        if [(turn.role, turn.text) for turn in found] == [(role, text)]:
            return written, found[0]
    raise AssertionError("escaping every mark makes any text readable")


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """Every turn as training text, with the part that a model learns to write.

    Takes ``conv_id``, ``turn`` (its place in the conversation), ``role`` and ``text``; other
    columns are ignored. Returns conv_id, turn, text, loss_start and loss_chars: the characters of
    ``text`` that count for the loss, of which there are none for other roles than ``learned_role``.
    A conversation is its rows' texts joined in :func:`turn_order`. It stays in one row per
    turn, so its length has no limit.

    A null role or text is written as an empty one. Rows without a place come last, those with
    the same place by their text; repeated rows all stay. An empty table gives an empty result.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, starts, sizes = [], [], []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
                written, turn = write_turn(role or "", text or "")
                texts.append(written)
                starts.append(turn.start)
                sizes.append(turn.end - turn.start if role == learned_role else 0)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array(texts, pa.string()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                ["conv_id", "turn", "text", "loss_start", "loss_chars"],
            )

    kinds = {c: turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    schema = f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, text string, loss_start long, loss_chars long"
    return turns.select("conv_id", "turn", "role", "text").mapInArrow(write, schema)


def turn_order() -> list[Column]:
    """The order of a conversation's formatted turns."""
    return [F.col("turn").asc_nulls_last(), F.col("text")]


def read_turns(formatted: DataFrame) -> DataFrame:
    """The turns of formatted conversations, read from nothing but their text.

    Takes the columns that :func:`format_conversations` returns and adds role,
    said (the turn's text) and learned (the text under the loss mask, unescaped).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], []]
            spans = zip(*(batch[c].to_pylist() for c in ("text", "loss_start", "loss_chars")))
            for text, start, size in spans:
                (turn,) = parse(text)
                for column, value in zip(columns, (turn.role, turn.text, unescape(text[start : start + size]))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, pa.string()) for c in columns)], [*batch.schema.names, "role", "said", "learned"]
            )

    schema = formatted.select("conv_id", "turn", "text", "loss_start", "loss_chars").schema
    for name in ("role", "said", "learned"):
        schema = schema.add(name, "string")
    return formatted.select("conv_id", "turn", "text", "loss_start", "loss_chars").mapInArrow(read, schema)

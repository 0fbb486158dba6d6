"""Chat formatting with a grammar that reads its own output back.

A conversation becomes one text of turns,

    <|im_start|>role<newline>text<|im_end|><newline>

and a mask that covers the assistant's texts, the part a model is trained on.
A text may hold the control strings itself. They are escaped, as a tokenizer
would end the turn there, and after rendering the turn is parsed again by the
grammar; it must give back exactly what went in.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from termforge.llm.work import slices

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

# One turn; neither a role nor a text can hold a control string.
_TURN = re.compile(r"<\|im_start\|>(?P<role>[^\n]*)\n(?P<text>.*?)<\|im_end\|>\n", re.DOTALL)
# "<|" followed by backslashes and a control name: one more backslash escapes it.
_CONTROL = re.compile(r"<\|(\\*)(im_start|im_end)\|>")
_PLAIN = re.compile(r"<\|(im_start|im_end)\|>")
_ESCAPED = re.compile(r"<\|\\(\\*)(im_start|im_end)\|>")


@dataclass(frozen=True)
class Rendered:
    """A formatted turn and the part of it that a model is trained on, if any."""

    text: str
    trained: tuple[int, int] | None


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` restores it."""
    return _CONTROL.sub(r"<|\\\1\2|>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<|\1\2|>", text)


def render_turn(role: str, text: str) -> Rendered:
    """One turn in the grammar, with every control string in role and text escaped.

    A role's line breaks would end it early, so they are written as ``\\n``
    after its backslashes are doubled.
    """
    name, content = escape(role.replace("\\", "\\\\").replace("\n", "\\n")), escape(text)
    whole = f"{START}{name}\n{content}{END}\n"
    if parse(whole) != [(role, text)]:
        raise ValueError("the turn cannot be read back")
    first = len(START) + len(name) + 1
    return Rendered(whole, (first, first + len(content)) if role == TRAINED_ROLE else None)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a formatted conversation; fails on anything else,
    also on a control string inside a role or a text."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found or _PLAIN.search(found["role"]) or _PLAIN.search(found["text"]):
            raise ValueError(f"no turn at character {at}")
        name = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(found["role"]))
        turns.append((name, unescape(found["text"])))
        at = found.end()
    return turns


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, formatted, trained_from, trained_to) for every row of
    ``turns`` (conv_id, turn, role, text).

    The formatted turns of a conversation, joined in order, are its text;
    trained_from and trained_to mark characters of the row's own part, null
    where nothing is trained on. Turns go by ``turn``, then role and text; a
    null turn comes first, a null role or text is empty, and rows without a
    conv_id form one conversation. Repeated rows are turns of their own.

    Each row is rendered by itself, so a conversation of any length is spread
    over tasks until its rows are put in order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            done = [render_turn(r, t) for r, t in zip(part.column("role").to_pylist(), part.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("conv_id"), part.column("turn"), part.column("role"), pa.array([d.text for d in done]),
                 *(pa.array([d.trained and d.trained[i] for d in done], pa.int64()) for i in (0, 1))],
                ["conv_id", "turn", "role", "formatted", "trained_from", "trained_to"])

    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    conv, turn = (clean.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    return clean.mapInArrow(run, (
        f"conv_id {conv}, turn {turn}, role string, formatted string, trained_from bigint, trained_to bigint"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back by the grammar.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of
    each turn), loss_chars and loss_sha256 (all text under the mask,
    unescaped) and formatted_chars. A conversation's turns arrive in order and
    are digested one by one, so its length does not matter for memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for part in slices(batches, "formatted"):
            closed = []
            for conv, text, a, b in zip(*(part.column(c).to_pylist() for c in part.schema.names)):
                if state is None or conv != current:
                    if state:
                        closed.append(state.row(current))
                    current, state = conv, _Digest()
                state.add(text, None if a is None else (a, b))
            yield pa.RecordBatch.from_pylist(closed, schema)
        if state:
            yield pa.RecordBatch.from_pylist([state.row(current)], schema)

    kind = formatted.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), *_DIGESTS.items()])
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
    return ordered.select("conv_id", "formatted", "trained_from", "trained_to").mapInArrow(run, (
        f"conv_id {kind.simpleString()}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint"))


_DIGESTS = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
            "loss_sha256": pa.string(), "formatted_chars": pa.int64()}


class _Digest:
    """Running digests of one conversation."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def add(self, formatted: str, trained: tuple[int, int] | None) -> None:
        for role, text in parse(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        self.chars += len(formatted)
        if trained:
            text = unescape(formatted[slice(*trained)])
            self.loss.update(text.encode())
            self.loss_chars += len(text)

    def row(self, conv_id: int | str | None) -> dict:
        return {"conv_id": conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars}

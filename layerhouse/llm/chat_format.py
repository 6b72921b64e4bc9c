"""Render conversations as training text that reads back to the same turns.

Each turn stands between an opening and a closing mark, one space apart.  The text is first
rendered as it is and read back with a deterministic parser.  Turns that don't come back
equal, because they hold marks themselves, are rendered again with their marks escaped,
until the whole conversation comes back identical.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
NAME, BODY = ("[ROLE]", "[/ROLE]"), ("[TEXT]", "[/TEXT]")  # a turn of any other role has two parts
LEARNED = "assistant"

_ALL = [mark for pair in (*MARKS.values(), NAME, BODY) for mark in pair]
_MARK = re.compile("|".join(map(re.escape, _ALL)))
# Escaping puts a backslash behind a mark's first character, or one more if some are there.
_ESCAPABLE = re.compile("([<\\[])(\\\\*)(" + "|".join(re.escape(mark[1:]) for mark in _ALL) + ")")
_ESCAPED = re.compile("([<\\[])\\\\(\\\\*)(" + "|".join(re.escape(mark[1:]) for mark in _ALL) + ")")


class Turn(NamedTuple):
    role: str
    text: str


class ParseError(ValueError):
    """The text does not follow the template."""


def escape(text: str) -> str:
    return _ESCAPABLE.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(turns: list[Turn], escaped: set[int]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text and the spans in it that a model learns to write."""
    out, learned, size = [], [], 0
    for i, (role, text) in enumerate(turns):
        role_text, text = (escape(role), escape(text)) if i in escaped else (role, text)
        before, after = MARKS.get(role) or (f"{NAME[0]} {role_text} {NAME[1]}{BODY[0]}", BODY[1])
        out += (before, " ", text, " ", after)
        size += len(before) + 1
        if role == LEARNED:
            learned.append((size, size + len(text)))
        size += len(text) + 1 + len(after)
    return "".join(out), learned


def parse(formatted: str) -> list[Turn]:
    """The turns of a rendered conversation; raises ParseError if it isn't one."""
    turns, at = [], 0
    roles = {before: (role, after) for role, (before, after) in MARKS.items()}

    def part(start: int, closing: str) -> tuple[str, int]:
        end = _MARK.search(formatted, start)
        if not end or end[0] != closing or end.start() < start + 2 or formatted[start] + formatted[end.start() - 1] != "  ":
            raise ParseError(f"expected {closing} after position {start}")
        return unescape(formatted[start + 1 : end.start() - 1]), end.end()

    while at < len(formatted):
        opening = _MARK.match(formatted, at)
        if opening and opening[0] in roles:
            role, closing = roles[opening[0]]
            text, at = part(opening.end(), closing)
        elif opening and opening[0] == NAME[0]:
            role, at = part(opening.end(), NAME[1])
            if not formatted.startswith(BODY[0], at) or role in MARKS:
                raise ParseError(f"expected {BODY[0]} at position {at}")
            text, at = part(at + len(BODY[0]), BODY[1])
        else:
            raise ParseError(f"expected a turn at position {at}")
        turns.append(Turn(role, text))
    return turns


def _reads_back(turns: list[Turn], escaped: set[int]) -> bool:
    try:
        return parse(render(turns, escaped)[0]) == turns
    except ParseError:
        return False


def format_turns(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """Render a conversation, escaping only turns that wouldn't read back."""
    escaped: set[int] = set()
    while not _reads_back(turns, escaped):
        conflicting = {i for i, turn in enumerate(turns) if i not in escaped and not _reads_back([turn], set())}
        if not conflicting:
            raise ParseError("a conversation does not read back")
        escaped |= conflicting
    return render(turns, escaped)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``, an array of ``start`` and ``end``
    in code points of the assistant's texts.  Turns follow ``turn``, a null one first; equal
    ones are ordered by role and text, so repeated rows all stay.  A null role or text is
    empty.  Other columns are ignored.  A conversation is one training text and so one row;
    conversations are spread over the tasks by id.
    """

    @F.arrow_udf("struct<formatted:string,loss_spans:array<struct<start:long,end:long>>>")
    def formatted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct({"formatted": pa.string(), "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))})
        for conversations in batches:
            rows = []
            for turns in conversations:
                text, spans = format_turns([Turn(t["role"].as_py(), t["text"].as_py()) for t in turns.values])
                rows.append({"formatted": text, "loss_spans": [{"start": a, "end": b} for a, b in spans]})
            yield pa.array(rows, kind)

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", formatted("turns").alias("chat")).select("conv_id", "chat.*")


def read_conversations(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back; the inverse of ``format_conversations``.

    Adds ``turns``, an array of ``role`` and ``text``, and ``loss_text``, the unescaped texts
    under ``loss_spans`` one after the other.
    """

    @F.arrow_udf("struct<turns:array<struct<role:string,text:string>>,loss_text:string>")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        kind = pa.struct({"turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})), "loss_text": pa.string()})
        for texts, spans in batches:
            rows = []
            for text, learned in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
                rows.append({
                    "turns": [turn._asdict() for turn in parse(text)],
                    "loss_text": "".join(unescape(text[s["start"] : s["end"]]) for s in learned),
                })
            yield pa.array(rows, kind)

    return chats.withColumn("back", read("formatted", "loss_spans")).select(*chats.columns, "back.*")

r"""Conversations as training text, with a mask of what the model should learn to write.

A turn of the assistant is written as ``<s>``, any other as ``[INST role]``, each
closed by its own end mark::

    [INST user]
    How are you?
    [/INST]
    <s>
    Fine.
    </s>

Every turn is read back by the parser right after it is written. Where that does
not give the same turn, the text holds a mark of the template; then each mark in it
gets a backslash more, which the parser takes away again, and the check is repeated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.session import ship_package

LEARNED_ROLE = "assistant"
_MARK = r"(?:\[/?INST|</?s>)"
_LIVE_MARK = re.compile(r"(?<!\\)" + _MARK)
_START = re.compile(r"\[INST ([^\]\n]*)\]\n|<s>\n")


class Turn(NamedTuple):
    """A turn read back from formatted text, and where its text stands there."""

    role: str
    text: str
    start: int
    end: int


def escape(text: str) -> str:
    return re.sub(rf"(\\*{_MARK})", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(rf"\\(\\*{_MARK})", r"\1", text)


def parse_turns(formatted: str) -> list[Turn]:
    """Recover the turns; raises ValueError where the text doesn't follow the template."""
    turns, at = [], 0
    while at < len(formatted):
        begin = _START.match(formatted, at)
        if not begin:
            raise ValueError(f"no turn starts at character {at}")
        close = "</s>\n" if begin[1] is None else "[/INST]\n"
        end = _LIVE_MARK.search(formatted, begin.end())
        if not end or not formatted.startswith(close, end.start()) or end.start() <= begin.end() or formatted[end.start() - 1] != "\n":
            raise ValueError(f"the turn at character {at} is not closed")
        role = LEARNED_ROLE if begin[1] is None else unquote(begin[1])
        text = formatted[begin.end():end.start() - 1]
        turns.append(Turn(role, unescape(text), begin.end(), end.start() - 1))
        at = end.start() + len(close)
    return turns


def format_turn(role: str | None, text: str | None) -> str:
    """One turn in the template, escaped as often as the parser needs to read it back."""
    role, text = role or "", text or ""
    start, close = ("<s>\n", "\n</s>\n") if role == LEARNED_ROLE else (f"[INST {quote(role, safe=' ')}]\n", "\n[/INST]\n")
    written = text
    while True:
        formatted = f"{start}{written}{close}"
        try:
            back = parse_turns(formatted)
        except ValueError:
            back = []
        if len(back) == 1 and (back[0].role, back[0].text) == (role, text):
            return formatted
        written = escape(written)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out. Turns follow ``turn``, nulls first; turns of equal number follow their formatted
    text, and repeated rows stay repeated. A null role or text counts as empty, a
    null ``conv_id`` is a conversation of its own. ``loss_spans`` are the character
    ranges (start, end) of the assistant's texts. Turns are escaped before they are
    brought together, so a long conversation costs one task no more than joining it.
    """
    ship_package(turns.sparkSession)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            role, text = (batch.column(i).to_pylist() for i in (2, 3))
            part = pa.array([format_turn(r, t) for r, t in zip(role, text)], pa.string())
            learned = pa.array([r == LEARNED_ROLE for r in role])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], part, learned], ["conv_id", "turn", "part", "learned"])

    kinds = dict(turns.dtypes)
    parts = turns.select("conv_id", "turn", "role", "text").mapInArrow(
        render, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, part string, learned boolean")
    joined = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "part", "learned"))).alias("parts"))

    # lengths of the marks around a learned text
    lead, tail = len("<s>\n"), len("\n</s>\n")
    spans = F.aggregate(
        "parts",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda done, part: F.struct(
            (done["at"] + F.length(part["part"])).alias("at"),
            F.when(part["learned"], F.concat(done["spans"], F.array(F.struct(
                (done["at"] + lead).alias("start"),
                (done["at"] + F.length(part["part"]) - tail).alias("end"))))).otherwise(done["spans"]).alias("spans")),
        lambda done: done["spans"])
    return joined.select("conv_id", F.array_join(F.transform("parts", lambda p: p["part"]), "").alias("formatted"),
                         spans.alias("loss_spans"))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: adds ``turns`` (role, text) and ``loss_text``.

    ``loss_text`` is all text under the loss mask, unescaped, with nothing between.
    """
    ship_package(formatted.sparkSession)
    kept = ["conv_id", "formatted", "loss_spans"]
    row = pa.struct([("role", pa.string()), ("text", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, spans = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            turns = [[{"role": t.role, "text": t.text} for t in parse_turns(x)] for x in whole]
            learned = ["".join(unescape(x[s["start"]:s["end"]]) for s in m) for x, m in zip(whole, spans)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(turns, pa.list_(row)), pa.array(learned, pa.string())], [*kept, "turns", "loss_text"])

    kind = dict(formatted.dtypes)
    schema = ", ".join(f"{c} {kind[c]}" for c in kept) + ", turns array<struct<role:string,text:string>>, loss_text string"
    return formatted.select(*kept).mapInArrow(read, schema)

"""Conversations as training text, checked by reading them back.

A turn is ``<s>role``, a line feed, the text and ``</s>``. Where a role or text holds one of these
marks itself, a backslash goes in after its ``<``; where it holds a mark with backslashes, it gets
one more. The parser takes one away, so every conversation can be read back as it was. A line feed
in a role is written as the mark ``<br>``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.DOTALL)
_CLASH = re.compile(r"<(\\*(?:/?s|br)>)")
_ESCAPED = re.compile(r"<\\(\\*(?:/?s|br)>)")


def escape(text: str) -> str:
    return _CLASH.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where the assistant's texts lie in it.

    A turn is first written as it is. Only if it doesn't read back the same, its marks are escaped.
    """
    out, loss, at = [], [], 0
    for role, text in turns:
        written = f"<s>{role}\n{text}</s>"
        if parse(written) != [(role, text)]:
            name = escape(role).replace("\n", "<br>")
            written = f"<s>{name}\n{escape(text)}</s>"
        if parse(written) != [(role, text)]:
            raise ValueError(f"turn can't be read back: {written[:100]!r}")
        if role == "assistant":
            loss.append((at + written.index("\n") + 1, at + len(written) - len("</s>")))
        out.append(written)
        at += len(written)
    return "".join(out), loss


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The turns of a formatted conversation; None if anything lies between or behind them."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if not turn:
            return None
        role, text = turn.groups()
        if "<s>" in role or "<s>" in text or "</s>" in role:
            return None
        turns.append((unescape(role.replace("<br>", "\n")), unescape(text)))
        at = turn.end()
    return turns


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conv_id of ``turns`` (conv_id, turn, role, text): conv_id, formatted, loss.

    ``loss`` lists start and end of each assistant text in ``formatted``, in characters. Turns
    follow each other by turn, role and text, nulls first; repeated rows are repeated turns. Null
    roles and texts count as empty, and rows with a null conv_id are one conversation.
    """
    told = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [render([(x["role"], x["text"]) for x in row]) for row in batch["turns"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch["conv_id"], "formatted": pa.array([x for x, _ in done], pa.string()),
                "loss": pa.array([[{"start": a, "end": b} for a, b in x] for _, x in done],
                                 pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    return told.mapInArrow(run, "conv_id long, formatted string, loss array<struct<start: long, end: long>>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``formatted`` (conv_id, formatted, loss) with the turns that it holds and the texts to learn from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["formatted"].to_pylist()
            learned = [[unescape(text[x["start"]: x["end"]]) for x in loss] for text, loss in zip(texts, batch["loss"].to_pylist())]
            turns = [[{"role": role, "text": text} for role, text in parse(x)] for x in texts]
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch["conv_id"], "formatted": batch["formatted"],
                "turns": pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                "learned": pa.array(learned, pa.list_(pa.string()))})

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        run, "conv_id long, formatted string, turns array<struct<role: string, text: string>>, learned array<string>")

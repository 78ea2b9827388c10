"""Chat turns as training text, with attachments as placeholders and a mask of what to learn.

A turn's content is a list of typed parts. A visitor walks through them in order: text is copied, an image,
audio clip or document leaves a placeholder and is recorded with its reference, its place and the number of
tokens that stand for it in the model's input.

Turns are written like this, one piece of text each; a conversation is its pieces in order:

* user: ``[INST] text [/INST]``; system: ``[SYS] text [/SYS]``; assistant: ``text</s>``
* any other role: ``[ROLE] role [/ROLE]text</s>``

Where a text itself holds one of these marks, a backslash goes behind the mark's first character, one more
than there are; taking one away gives the text back.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACEHOLDERS = {"image": "[IMG]", "audio": "[AUDIO]", "document": "[DOC]"}
MARKS = {"user": ("[INST] ", " [/INST]"), "system": ("[SYS] ", " [/SYS]"), "assistant": ("", "</s>")}

#: One content part. Sizes serve to count an attachment's tokens.
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

_MARK = r"(?=/?(?:INST|SYS|ROLE|IMG|AUDIO|DOC)\]|/?s>)"
_PLAIN = re.compile(r"([\[<])(\\*)" + _MARK)
_ESCAPED = re.compile(r"([\[<])\\(\\*)" + _MARK)
_TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|\[SYS\] (?P<system>.*?) \[/SYS\]|(?:\[ROLE\] (?P<role>.*?) \[/ROLE\])?(?P<text>.*?)</s>", re.S)


def escape(text: str) -> str:
    """The text without any mark of the template."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


class TokenCosts(NamedTuple):
    """Tokens that attachments take: one for each image patch, and some for each second of audio and each page."""

    patch: int = 28
    audio_second: int = 25
    page: int = 700


class PartVisitor:
    """Flattens the parts of one turn; ``text`` and ``attachments`` hold the result."""

    def __init__(self, costs: TokenCosts, start: int):
        self.costs, self.at = costs, start
        self.pieces: list[str] = []
        self.attachments: list[dict] = []
        self._run: list[str] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self._run.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        across, down = (math.ceil((part[side] or 0) / self.costs.patch) for side in ("width", "height"))
        self._attach(part, max(1, across * down))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, max(1, math.ceil((part["seconds"] or 0) * self.costs.audio_second)))

    def visit_document(self, part: dict) -> None:
        self._attach(part, max(1, (part["pages"] or 0) * self.costs.page))

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown kind of content: {part['type']}")

    def _attach(self, part: dict, tokens: int) -> None:
        self.end_text()
        self.attachments.append({"type": part["type"], "ref": part["ref"], "start": self.at, "tokens": tokens})
        self._add(PLACEHOLDERS[part["type"]])

    def end_text(self) -> None:
        """Escapes text only when its neighbours are joined, as two parts can make a mark together."""
        self._add(escape("".join(self._run)))
        self._run = []

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.at += len(piece)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


_ATTACHMENTS = pa.list_(pa.struct([("type", pa.string()), ("ref", pa.string()), ("start", pa.int32()), ("tokens", pa.int64())]))
_ATTACHMENTS_DDL = "array<struct<type:string,ref:string,start:int,tokens:long>>"


def text_content(text: Column) -> Column:
    """Content of a single text part."""
    missing = [F.lit(None).cast(t).alias(n) for n, t in (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *missing))


def format_turns(turns: DataFrame, content: Column, costs: TokenCosts = TokenCosts()) -> DataFrame:
    """Each turn's piece of training text: conv_id, turn, piece, loss_start, loss_end, attachments.

    ``turns`` has conv_id, turn and role; ``content`` is an array of PART. The assistant's text, from
    ``loss_start`` to ``loss_end`` in its piece, is what a model should learn; both are null in other turns.
    Null contents, parts and texts count as empty, a null role as an empty one. An attachment of unknown size
    takes one token; an unknown kind of part is an error. Turns are formatted one by one, so a conversation
    may have any length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, starts, ends, attached = [], [], [], []
            for role, parts in zip(batch["role"].to_pylist(), batch["content"].to_pylist(), strict=True):
                before, after = MARKS.get(role) or (f"[ROLE] {escape(role or '')} [/ROLE]", "</s>")
                visitor = PartVisitor(costs, len(before))
                for part in parts or []:
                    if part is not None:
                        visitor.visit(part)
                visitor.end_text()
                learned = role == "assistant"
                pieces.append(before + visitor.text + after)
                starts.append(len(before) if learned else None)
                ends.append(visitor.at if learned else None)
                attached.append(visitor.attachments)
            columns = [pa.array(pieces, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(attached, _ATTACHMENTS)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], *columns], ["conv_id", "turn", "piece", "loss_start", "loss_end", "attachments"])

    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", content.alias("content"))
    return rows.mapInArrow(run, f"conv_id long, turn long, piece string, loss_start int, loss_end int, attachments {_ATTACHMENTS_DDL}")


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The (role, text) of each turn in formatted text; placeholders stay in the text."""
    for turn in _TURN.finditer(text):
        kind = turn.lastgroup
        if kind == "text":
            yield "assistant" if turn["role"] is None else unescape(turn["role"]), unescape(turn["text"])
        else:
            yield kind, unescape(turn[kind])


class _Conversation:
    """Digests of one conversation, fed piece by piece."""

    def __init__(self):
        self.turns = self.learned = self.length = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, piece: str, start: int | None, end: int | None) -> None:
        self.length += len(piece)
        for role, text in read_turns(piece):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        if start is not None:
            text = unescape(piece[start:end])
            self.learned += len(text)
            self.loss.update(text.encode())

    def row(self) -> tuple:
        return self.turns, self.all.hexdigest(), self.learned, self.loss.hexdigest(), self.length


_DIGESTS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their pieces: one row for each conv_id.

    Turns, a digest of all roles and texts, and the length and digest of what the loss mask covers. A
    conversation's pieces run through one task, as a digest needs their order, but are never held together.
    Turns of equal number are ordered by their text; a null number comes first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, *piece in zip(*(batch[c].to_pylist() for c in ("conv_id", "piece", "loss_start", "loss_end")), strict=True):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, *state.row()))
                    current, state = conv_id, _Conversation()
                state.add(*piece)
            yield _digest_rows(done)
        if state is not None:
            yield _digest_rows([(current, *state.row())])

    ordered = pieces.select("conv_id", "turn", "piece", "loss_start", "loss_end").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "piece")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = list(zip(*rows, strict=True)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], _DIGESTS)


def format_report(turns: DataFrame) -> DataFrame:
    """Formats conversations of plain texts and reads them back."""
    return conversation_digests(format_turns(turns, text_content(F.col("text"))))

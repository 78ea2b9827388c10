"""Matches of patterns with their places in a text, as column expressions.

A span is a struct of start, rank, end, kind and value; start and end count characters, end is exclusive,
and rank orders the kinds at one start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Matches that are added up at a time.
CHUNK = 256

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed only once, however often it is read."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _walk(items: Column, text: Column, nothing: Column, step: Callable[[Column, Column, Column], Column]) -> Column:
    """Walks through items that lie in a text, from left to right: {at, out}, with a list of outputs for each CHUNK items.

    ``step(done, item, ahead)`` gives the next {at, out}; ``ahead`` has the text that the chunk covers, and its
    place. Lists that grow with each item and places counted from the start of the text stay within a chunk,
    so the work grows in proportion to the text.
    """
    state = lambda at, out: F.struct(at.alias("at"), out.alias("out"))

    def add(done: Column, chunk: Column) -> Column:
        covered = F.greatest(F.lit(0), F.array_max(F.transform(chunk, lambda s: s["end"])) - done["at"])
        ahead = F.struct(F.substring(text, done["at"] + 1, covered).alias("text"), done["at"].alias("from"))
        part = _once(ahead, lambda a: F.aggregate(chunk, state(a["from"], nothing), lambda d, s: step(d, s, a)))
        return _once(part, lambda p: state(p["at"], F.concat(done["out"], F.array(p["out"]))))

    def chunks(all_items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(all_items) - 1) / CHUNK).cast("int"))
        cut = F.transform(numbers, lambda i: F.slice(all_items, i * CHUNK + 1, F.lit(CHUNK)))
        return F.aggregate(F.filter(cut, lambda c: F.size(c) > 0), state(F.lit(0), F.slice(F.array(nothing), 1, 0)), add)

    return _once(items, chunks)


def spans(text: Column, pattern: str | Column, kind: str, rank: int, holds: Callable[[Column], Column] | None = None, group: int = 0) -> Column:
    """All leftmost, non-overlapping matches whose value (a group of the match) passes ``holds``."""

    def parts(found: Column) -> Column:
        """For each match the length of the text before it, its own length and its value."""
        gaps = F.transform(F.split(text, pattern, -1), lambda g: F.length(g))
        sizes = F.zip_with(gaps, found, lambda g, m: F.struct(g.alias("gap"), F.length(m).alias("size")))
        values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        valued = F.zip_with(sizes, values, lambda p, v: F.struct(p["gap"].alias("gap"), p["size"].alias("size"), v.alias("value")))
        return F.filter(valued, lambda p: p["size"].isNotNull())  # text follows the last match

    def ends(chunk: Column) -> Column:
        """Adds up gaps and matches; each chunk's sums start at 0."""
        start = F.struct(F.lit(0).alias("at"), no_spans().alias("out"))

        def add(done: Column, m: Column) -> Column:
            begin = done["at"] + m["gap"]
            end = begin + m["size"]
            span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(done["out"], F.array(span).cast(f"array<{SPAN}>")).alias("out"))

        return F.aggregate(chunk, start, add)

    def moved(done: Column, part: Column) -> Column:
        shift = lambda s: F.struct((s["start"] + done["at"]).alias("start"), s["rank"].alias("rank"), (s["end"] + done["at"]).alias("end"), s["kind"].alias("kind"), s["value"].alias("value"))
        return F.struct((done["at"] + part["at"]).alias("at"), F.concat(done["out"], F.array(F.transform(part["out"], shift)).cast(f"array<array<{SPAN}>>")).alias("out"))

    def placed(all_parts: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(all_parts) - 1) / CHUNK).cast("int"))
        chunks = F.transform(numbers, lambda i: ends(F.slice(all_parts, i * CHUNK + 1, F.lit(CHUNK))))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("out"))
        return F.aggregate(chunks, start, moved, lambda done: F.flatten(done["out"]))

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    out = _once(matches, lambda found: F.when(F.size(found) > 0, _once(parts(found), placed)).otherwise(no_spans()))
    return out if holds is None else F.filter(out, lambda s: holds(s["value"]))


def listed(found: Column) -> Column:
    """The spans in order as kind:start:end, joined by commas."""
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")


def _rewritten(text: Column, found: Column, pieces: Callable[[Column, Column, Column], Column]) -> Column:
    """The text with the characters of each span exchanged for ``pieces(done, span, gap)``; the gap before it stays."""

    def add(done: Column, s: Column, ahead: Column) -> Column:
        gap = F.substring(ahead["text"], done["at"] - ahead["from"] + 1, F.greatest(F.lit(0), s["start"] - done["at"]))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["out"], pieces(done, s, gap)).alias("out"))

    walked = _walk(F.array_sort(found), text, F.array().cast("array<string>"), add)
    return _once(walked, lambda d: F.concat(F.array_join(F.flatten(d["out"]), ""), F.substring(text, d["at"] + 1, F.length(text))))


def blanked(text: Column, found: Column) -> Column:
    """The text with a space for each character of a span, so all others keep their places."""
    blank = lambda done, s: F.repeat(F.lit(" "), F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["at"])))
    return _rewritten(text, found, lambda done, s, gap: F.array(gap, blank(done, s)))


def replaced(text: Column, found: Column, instead: Callable[[Column], Column]) -> Column:
    """The text with each span replaced; of spans that overlap, only the first one's text stands for all."""
    return _rewritten(text, found, lambda done, s, gap: F.when(s["start"] >= done["at"], F.array(gap, instead(s))).otherwise(F.array().cast("array<string>")))

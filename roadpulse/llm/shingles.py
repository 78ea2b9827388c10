"""Words and word-shingle hashes of whole Arrow text columns, computed on the raw bytes with numpy.

A word is a run of bytes other than space and the controls 0x09 to 0x0D, with A-Z lower-cased. Hashes
are 64 bits wide and depend on nothing but the words, so they agree between tasks and runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
_STEP = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses modulo 2**64
_SLICE_BYTES = 1 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of unsigned 64-bit values over the whole word; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    values[65:91] = values[97:123]
    return values


_BYTE_VALUE = _byte_values()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Shingles(NamedTuple):
    """Shingle hashes of consecutive documents: those of document i are hashes[starts[i]:starts[i + 1]]."""

    hashes: np.ndarray
    starts: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's start in them; a null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return (data[offsets[0] : offsets[-1]], offsets - offsets[0]) if len(texts) else (data[:0], np.zeros(1, np.int64))


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in reading order, and the number of words before each text's start.

    ``between`` says of each byte value whether it separates words.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers(_STEP, n), out=sums[1:])
    unshift = _powers(pow(_STEP, -1, 1 << 64), n)
    words = mix((sums[end] - sums[start]) * unshift[start] + (end - start).astype(np.uint64))
    return words, np.searchsorted(start, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int = SHINGLE_WORDS) -> Shingles:
    """Hashes of each text's runs of `width` words; a shorter text gives its whole sequence, an empty one none."""
    counts = np.diff(firsts)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(starts[-1]) + np.repeat(firsts[:-1] - starts[:-1], sizes)
    length = np.repeat(np.minimum(counts, width), sizes)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    value = np.zeros(len(at), np.uint64)
    for k in range(width):
        value = mix(value + np.uint64(_STEP)) + np.where(k < length, padded[at + k], np.uint64(0))
    return Shingles(mix(value), starts)


def text_slices(texts: pa.Array):
    """Yields (first row, bytes, starts) for slices of the column of bounded size; a text is never cut."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        until = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[until]], offsets[row : until + 1] - offsets[row]
        row = until


def text_shingles(texts: pa.Array, width: int = SHINGLE_WORDS):
    """Yields (first row, Shingles) for each slice of the column."""
    for row, data, offsets in text_slices(texts):
        yield row, shingle_hashes(*word_hashes(data, offsets), width)


def distinct(hashes: Shingles) -> Shingles:
    """Each text's distinct hashes in ascending order."""
    if not len(hashes.hashes):
        return hashes
    text = np.repeat(np.arange(len(hashes.starts) - 1), np.diff(hashes.starts))
    order = np.lexsort((hashes.hashes, text))
    value, text = hashes.hashes[order], text[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return Shingles(value[fresh], np.searchsorted(text[fresh], np.arange(len(hashes.starts))))

"""Byte-level BPE over whole texts, long ones cut into chunks that overlap.

A chunk border may fall inside a pre-token. Each chunk is therefore split into pre-tokens from its own start
to a little way into the next one, and the text is cut at the first boundary that both have: from there on the
split depends on what follows alone. Without such a boundary the two chunks stay together. The pieces between
the cuts are encoded in parallel and joined, which gives the ids of the whole text.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the texts of the rank files' vocabularies are split before any merge.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


class ByteBPE:
    """An encoder for one vocabulary, given as ranks by token bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self._codec = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._pattern, self._chunk, self._overlap = regex.compile(pattern), chunk, overlap

    def _boundaries(self, text: str, start: int, end: int) -> set[int]:
        """Where pre-tokens begin behind the start of text[start:end], if one begins there."""
        return {m.start() + start for m in self._pattern.finditer(text[start:end])} - {start}

    def cuts(self, text: str) -> list[int]:
        """Places to cut the text at, one near each chunk's start, that are pre-token boundaries of the whole text.

        From the first boundary that a chunk shares with the one before, its own boundaries are right as well.
        """
        reach = self._chunk + self._overlap
        starts = range(0, len(text), self._chunk)
        split = [self._boundaries(text, start, start + reach) for start in starts]  # each chunk on its own
        cuts, right = [0], split[0]
        for start, own in zip(starts[1:], split[1:], strict=True):
            # How white space is split depends on what follows it, so no cut may come behind any.
            if common := [at for at in right & own if at > cuts[-1] and not text[at - 1].isspace()]:
                cuts.append(min(common))
                right = own
            else:
                right = self._boundaries(text, cuts[-1], start + reach)  # the piece before goes on through this chunk
        return cuts

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._chunk:
            return self._codec.encode_ordinary(text)
        cuts = self.cuts(text)
        pieces = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]
        return [i for ids in self._codec.encode_ordinary_batch(pieces, num_threads=2) for i in ids]

    def decode(self, ids: list[int]) -> bytes:
        """The tokens' raw bytes, joined."""
        return self._codec.decode_bytes(ids)


def load_ranks(lines: list[str]) -> dict[bytes, int]:
    """Ranks from a rank file's lines: a token's bytes in base 64, a space, its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=2)
def _encoder(lines: tuple[str, ...]) -> ByteBPE:
    return ByteBPE(load_ranks(list(lines)))


def tokenize(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """Adds ``token_ids`` (array of int) to every row; a null text counts as empty and has no tokens.

    ``ranks_path`` is read by Spark's driver and sent to the tasks; a vocabulary has a fixed size. An
    existing column of the new one's name is replaced.
    """
    lines = docs.sparkSession.sparkContext.broadcast(_rank_lines(ranks_path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _encoder(lines.value)
        ids = [np.array(codec.encode(t.as_py() or ""), np.int32) for t in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    return docs.withColumn("token_ids", encode(F.col(text_col)))


def token_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_tokens, ids_sha256 (ids as little-endian 32-bit integers) and decoded_sha256.

    Every text is encoded and decoded again. A null text counts as empty. Rows are neither joined nor
    merged, so repeated rows stay repeated.
    """
    lines = docs.sparkSession.sparkContext.broadcast(_rank_lines(ranks_path))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _encoder(lines.value)
        for batch in batches:
            sizes, of_ids, of_bytes = [], [], []
            for text in batch["text"]:
                ids = codec.encode(text.as_py() or "")
                sizes.append(len(ids))
                of_ids.append(hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
                of_bytes.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _rank_lines(path: str) -> tuple[str, ...]:
    with open(path, encoding="ascii") as file:
        return tuple(file)

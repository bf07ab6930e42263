"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

Texts are cut into pieces without a regular expression. Every code point gets
a class from a table; neighbouring classes say where a piece may begin. Each
code point is then a transition function on the state "where the open piece
began": it either keeps that state or replaces it by its own position. Such
functions compose associatively, the last replacement wins, so one running
maximum evaluates all of them at once.
"""

from __future__ import annotations

import base64
import functools
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LETTER, NUMBER, SPACE, OTHER = range(4)
#: Code points with the Unicode property White_Space.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
#: What an apostrophe that begins a piece takes with it.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_CACHED_PIECES = 600_000


@functools.cache
def classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)], np.uint8)
    table[list(WHITE_SPACE)] = SPACE
    return table


def piece_starts(text: str) -> np.ndarray:
    """Where the pieces of a text begin, in code points.

    A piece is a run of letters, numbers or other signs with at most one
    blank before it, a contraction such as ``'ll``, or white space; of white
    space before a word the last character stands apart.
    """
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if not len(points):
        return np.zeros(0, np.int64)
    kind = classes()[points]
    space = kind == SPACE
    begins = np.ones(len(points), bool)
    begins[1:] = kind[1:] != kind[:-1]
    last_space = np.flatnonzero(space[:-1] & ~space[1:])
    begins[last_space] = True
    begins[last_space[points[last_space] == 0x20] + 1] = False
    marks = np.flatnonzero(points == 0x27)
    if len(marks):
        at = np.arange(len(points))
        opened = np.maximum.accumulate(np.where(begins, at, 0))
        for mark in marks[opened[marks] == marks].tolist():
            for tail in CONTRACTIONS:
                if text.startswith(tail, mark + 1):
                    begins[mark + 1] = False
                    begins[mark + 1 + len(tail) : mark + 2 + len(tail)] = True
                    break
    return np.flatnonzero(begins)


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings by rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        import tiktoken

        #: Every piece is given alone, so the library's own pattern takes it whole.
        self._merge = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._known: dict[str, bytes] = {}
        words = [b""] * (max(ranks.values(), default=-1) + 1)
        for word, rank in ranks.items():
            words[rank] = word
        self._size = np.array([len(w) for w in words], np.int64)
        self._begin = np.cumsum(self._size) - self._size
        self._bytes = np.frombuffer(b"".join(words), np.uint8)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        cuts = piece_starts(text).tolist()
        pieces = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        known = self._known
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            new = {piece: np.array(self._merge(piece), "<u4").tobytes() for piece in set(pieces) if piece not in known}
            full = len(known) >= _CACHED_PIECES
            known.update(new)
            found = b"".join(map(known.__getitem__, pieces))
            if full:
                for piece in new:
                    del known[piece]
            return found

    def decode(self, token_ids: bytes) -> bytes:
        """Bytes that the ids stand for: each token is copied to its own offset."""
        ids = np.frombuffer(token_ids, "<u4")
        size = self._size[ids]
        offset = np.cumsum(size) - size
        source = np.arange(int(size.sum())) + np.repeat(self._begin[ids] - offset, size)
        return self._bytes[source].tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank a line."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


def encode_documents(docs: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text: ``id_column``, n_tokens and token_ids.

    A null text counts as empty and has no tokens. token_ids holds
    little-endian unsigned 32-bit integers. Repeated rows are encoded each
    time; other columns are left out.
    """
    ranks = read_ranks(rank_file)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [bpe.encode(text) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(x) // 4 for x in found], pa.int64()), pa.array(found, pa.binary())],
                    names=["id", "n_tokens", "token_ids"],
                )

    out = T.StructType([rows.schema["id"], T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType())])
    return rows.mapInArrow(encode, out).withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, rank_file: str, token_column: str = "token_ids") -> DataFrame:
    """``encoded`` with a column ``decoded``, the bytes of its tokens (null without ids)."""
    ranks = read_ranks(rank_file)
    plain = encoded.drop("decoded")
    place = plain.columns.index(token_column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks)
        for batch in batches:
            found = [None if x is None else bpe.decode(x) for x in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=[*batch.schema.names, "decoded"])

    return plain.mapInArrow(decode, T.StructType([*plain.schema.fields, T.StructField("decoded", T.BinaryType())]))

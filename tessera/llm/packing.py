"""Pack tokenised documents into training sequences of equal attention cost.

The cost of a sequence is a linear part in its tokens and a quadratic part in
the length of each document piece, as attention stays inside a document.
Pieces go, longest first, to the cheapest sequence that still has room.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import returning_memory

_CACHED_WORDS = 300_000


class WordTokenizer:
    """Token ids of texts, for a tokenizer whose tokens never span white space.

    Texts repeat their words, so the words met first, which hold the frequent
    ones, are remembered.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._known = {"": b""}

    def _ids(self, words: list[str]) -> list[bytes]:
        """Encode a few hundred words as one text each time and cut its ids where a word begins."""
        parts = [words[i : i + 200] for i in range(0, len(words), 200)]
        out = []
        for part, found in zip(parts, self._tokenizer.encode_batch(list(map(" ".join, parts)), add_special_tokens=False)):
            begins = np.cumsum([0, *map(len, part)]) + np.arange(len(part) + 1)
            starts = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(found))[::2]
            cuts = (np.searchsorted(starts, begins) * 4).tolist()
            ids = np.array(found.ids, "<u4").tobytes()
            out += [ids[a:b] for a, b in zip(cuts, cuts[1:])]
        return out

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        Arrow numbers the distinct words of all texts; each one's ids are then
        copied to its places.
        """
        known, full = self._known, len(self._known) >= _CACHED_WORDS
        # A sign after a letter is a token of its own, so "word" and "Word," need one entry.
        plain = pc.replace_substring_regex(pc.ascii_lower(texts), "([a-z])([.,;:!?])", r"\1 \2")
        split = pc.ascii_split_whitespace(plain)
        coded = split.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [word for word in distinct if word not in known]
        for at in range(0, len(new), 4_000):
            part = new[at : at + 4_000]
            known.update(zip(part, self._ids(part)))
        held = list(map(known.__getitem__, distinct))
        if full:
            for word in new:
                del known[word]
        size = np.fromiter(map(len, held), np.int64, len(held)) // 4
        begin, word = np.cumsum(size) - size, coded.indices.to_numpy()
        ends = np.cumsum(np.append(0, size[word]))
        source = np.arange(ends[-1]) + np.repeat(begin[word] - ends[:-1], size[word])
        ids = np.frombuffer(b"".join(held), "<u4")[source]
        cuts = ends[split.offsets.to_numpy()].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]


@functools.lru_cache(1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer a worker process, so that its tasks share the words remembered."""
    return WordTokenizer(definition)


def assign_pieces(
    lengths: list[int], capacity: int, linear: float = 1.0, quadratic: float | None = None
) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths: (document, start, length, sequence, offset) per piece.

    Sequences are numbered from 0 and hold at most ``capacity`` tokens; all but
    the last few are full. A document longer than a sequence fills whole ones
    first. A piece that fits nowhere is cut at the roomiest sequence.
    """
    quadratic = 1 / capacity if quadratic is None else quadratic
    placed, rest, sequence = [], [], 0
    for document, length in enumerate(lengths):
        start = 0
        while length - start >= capacity:
            placed.append((document, start, capacity, sequence, 0))
            start, sequence = start + capacity, sequence + 1
        if length > start:
            rest.append((length - start, document, start))
    rest.sort(key=lambda piece: (-piece[0], piece[1]))
    bins = -(-sum(piece[0] for piece in rest) // capacity)
    room, cost = np.full(bins, capacity), np.zeros(bins)
    for length, document, start in rest:
        while length:
            fits = np.where(room >= length, cost, np.inf)
            chosen = int(fits.argmin())
            if fits[chosen] == np.inf:
                chosen = int(room.argmax())
            take = min(length, int(room[chosen]))
            placed.append((document, start, take, sequence + chosen, capacity - int(room[chosen])))
            room[chosen] -= take
            cost[chosen] += linear * take + quadratic * take * take
            start, length = start + take, length - take
    return placed


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 4096,
    end_id: int = 2,
    window_tokens: int = 2_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pieces of all documents, laid out in sequences of at most ``capacity`` tokens.

    Returns ``id_column``, start, length, token_ids (little-endian unsigned
    32-bit integers), doc_tokens, sequence_id and offset. Every document ends
    with ``end_id``; a null or empty text is that id alone. Rows are packed
    where they are read, ``window_tokens`` at a time, so nothing is shuffled
    and at most one sequence a window is short. Rows that repeat are packed
    each time; other columns of ``docs`` are left out.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    out = T.StructType([
        rows.schema["id"],
        *(T.StructField(name, T.LongType()) for name in ("start", "length")),
        T.StructField("token_ids", T.BinaryType()),
        *(T.StructField(name, T.LongType()) for name in ("doc_tokens", "sequence_id", "offset")),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition)
        first = TaskContext.get().partitionId() << 36
        ids: list[pa.Scalar] = []
        tokens: list[bytes] = []

        def packed() -> pa.RecordBatch:
            nonlocal first
            pieces = assign_pieces([len(t) // 4 for t in tokens], capacity)
            document, start, length, sequence, offset = np.array(pieces, np.int64).T
            cut = [tokens[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in pieces]
            size = np.array([len(t) // 4 for t in tokens])[document]
            columns = [pa.array(ids, id_type).take(pa.array(document)), start, length, cut, size, first + sequence, offset]
            first += int(sequence.max()) + 1
            ids.clear()
            tokens.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns], names=out.names)

        held = 0
        for batch in returning_memory(batches):
            id_type = batch.schema.field("id").type
            for at in range(0, batch.num_rows, 400):
                part = batch.slice(at, 400)
                found = [ids + end for ids in tokenizer.encode(part.column("text"))]
                ids += part.column("id").to_pylist()
                tokens += found
                held += sum(map(len, found)) // 4
                if held >= window_tokens:
                    yield packed()
                    held = 0
        if tokens:
            yield packed()

    return rows.mapInArrow(pack, out).withColumnRenamed("id", id_column)

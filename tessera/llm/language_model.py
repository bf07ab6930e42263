"""An interpolated modified Kneser-Ney bigram model, counted in Spark.

Words are 64-bit hashes. Tasks count the pairs of their rows, packed by the
hash of the first word; one task per range then holds all pairs that begin with
its words and writes them as sorted hash arrays to shared storage. Workers map
the arrays into memory to score texts, so a model may exceed their memory.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.shared_arrays import map_array, write_array
from tessera.llm.words import mix, word_hashes
from tessera.sources.tables import work_folder

START, END = np.uint64(1), np.uint64(2)
_PACKED = "part int, kind int, contexts binary, runs binary, words binary, counts binary"
_KINDS = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
_PAIRS, _LEFTS, _TOTALS = range(3)
_HELD_TOKENS = 1_500_000
_U40 = np.uint64((1 << 40) - 1)


def _table(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * 6
    return pa.table([pa.array(c, k) for c, k in zip(columns, _KINDS)], names=[x.split()[0] for x in _PACKED.split(", ")])


def _narrow(values: np.ndarray) -> bytes:
    """40 of each value's bits, in five bytes."""
    return (values & _U40).astype(np.uint32).tobytes() + ((values & _U40) >> np.uint64(32)).astype(np.uint8).tobytes()


def _widen(data: bytes) -> np.ndarray:
    n = len(data) // 5
    return np.frombuffer(data, np.uint32, n).astype(np.uint64) | np.frombuffer(data, np.uint8, n, 4 * n).astype(np.uint64) << np.uint64(32)


def _summed(keys: tuple[np.ndarray, ...], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys in ascending order, the last one first, with their summed counts."""
    if not len(counts):
        return list(keys), counts
    order = np.lexsort(keys)
    keys = [k[order] for k in keys]
    begin = np.flatnonzero(np.concatenate(([True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys]))))
    return [k[begin] for k in keys], np.add.reduceat(counts[order], begin)


def text_tokens(text: bytes) -> np.ndarray:
    """Hashes of the words, ASCII letters in lower case, and the end of the text."""
    return np.append(word_hashes(text.lower()), END)


def _count_pairs(parts: int):
    def packed(texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        word = np.concatenate(texts)
        before = np.roll(word, 1)
        before[np.cumsum([0, *map(len, texts[:-1])])] = START
        (word, before, home), count = _summed((word & _U40, before, before % np.uint64(parts)), np.ones(len(word), np.uint32))
        cuts = np.append(np.flatnonzero(np.append(True, home[1:] != home[:-1])), len(home))
        rows = []
        for a, b in zip(cuts, cuts[1:]):
            begin = np.flatnonzero(np.append(True, before[a + 1 : b] != before[a : b - 1]))
            runs = np.diff(np.append(begin, b - a)).astype(np.uint32)
            rows.append((int(home[a]), _PAIRS, before[a:b][begin].tobytes(), runs.tobytes(), _narrow(word[a:b]), count[a:b].astype(np.uint32).tobytes()))
        yield from _table(rows).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in batch.column("text"):
                held.append(text_tokens(text.as_py()))
                size += len(held[-1])
                if size >= _HELD_TOKENS:
                    yield from packed(held)
                    held, size = [], 0
        if held:
            yield from packed(held)

    return count


def _read(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def pair_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + (word & _U40))


def _often(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3, 4 and any."""
    return np.array([*((counts == n).sum() for n in (1, 2, 3, 4)), len(counts)], np.int64)


def _write_contexts(folder: str, parts: int):
    """In the task of a range of first words: store its pairs and words, pass on how many words precede each second word."""

    def write(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        context = np.repeat(_read(table, "contexts", np.uint64), _read(table, "runs", np.uint32))
        word = np.concatenate([_widen(x) for x in table.column("words").to_pylist()])
        (word, context), count = _summed((word, context), _read(table, "counts", np.uint32).astype(np.int64))
        key = pair_key(context, word)
        order = np.argsort(key)
        large = order[count[order] > 254]
        write_array(folder, f"pair-{part}", key[order])
        write_array(folder, f"pair-count-{part}", np.minimum(count[order], 255).astype(np.uint8))
        write_array(folder, f"large-{part}", key[large])
        write_array(folder, f"large-count-{part}", count[large])
        begin = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
        total = np.add.reduceat(count, begin)
        write_array(folder, f"context-{part}", context[begin])
        write_array(folder, f"context-count-{part}", total)
        for name, chosen in (("once", count == 1), ("twice", count == 2), ("more", count > 2)):
            write_array(folder, f"context-{name}-{part}", np.add.reduceat(chosen.astype(np.uint32), begin, dtype=np.uint32))
        texts = int(total[context[begin] == START].sum())
        totals = np.append(_often(count), [int(count.sum()), len(begin) - (texts > 0), texts])
        (word, home), lefts = _summed((word, word % np.uint64(parts)), np.ones(len(word), np.uint32))
        cuts = np.append(np.flatnonzero(np.append(True, home[1:] != home[:-1])), len(home))
        rows = [(int(home[a]), _LEFTS, b"", b"", _narrow(word[a:b]), lefts[a:b].astype(np.uint32).tobytes()) for a, b in zip(cuts, cuts[1:])]
        return _table([*rows, (part, _TOTALS, b"", b"", b"", totals.tobytes())])

    return write


def _write_words(folder: str):
    """In the task of a range of second words: store how many different words precede each."""

    def write(table: pa.Table) -> pa.Table:
        part, kind = table.column("part")[0].as_py(), table.column("kind").to_numpy()
        lefts = table.filter(pa.array(kind == _LEFTS))
        word = np.concatenate([np.zeros(0, np.uint64), *(_widen(x) for x in lefts.column("words").to_pylist())])
        (word,), count = _summed((word,), _read(lefts, "counts", np.uint32).astype(np.int64))
        write_array(folder, f"word-{part}", word)
        write_array(folder, f"word-lefts-{part}", count)
        totals = [np.frombuffer(x, np.int64) for x in table.filter(pa.array(kind == _TOTALS)).column("counts").to_pylist()]
        return pa.table({"pairs": [np.sum(totals, axis=0).tolist() if totals else [0] * 8], "lefts": [_often(count).tolist()]})

    return write


def discounts(often: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    once, twice, thrice, fourth = (max(x, 1) for x in often[:4])
    share = once / (once + 2 * twice)
    off = [0.0, 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * fourth / thrice]
    return np.array([min(max(x, 0.05 * (i > 0)), 0.95 * i) for i, x in enumerate(off)])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its arrays in ``folder`` and the corpus totals."""

    folder: str
    parts: int
    tokens: int
    distinct: int
    texts: int
    pairs: int
    pair_off: np.ndarray
    word_off: np.ndarray
    spare: float

    @functools.cached_property
    def _open(self):
        return functools.cache(lambda name, kind: map_array(self.folder, name, kind))

    def _find(self, table: str, keys: np.ndarray, home: np.ndarray, columns: dict[str, str]) -> list[np.ndarray]:
        """Values of the keys, each looked up in the range ``home``; 0 for unknown ones."""
        out = [np.zeros(len(keys), np.int64) for _ in columns]
        order = np.lexsort((keys, home))
        cuts = np.append(np.flatnonzero(np.append(True, np.diff(home[order]) != 0)), len(order)) if len(order) else []
        for a, b in zip(cuts, cuts[1:]):
            rows, part = order[a:b], int(home[order[a]])
            known = self._open(f"{table}-{part}", "u8")
            if len(known):
                at = np.minimum(np.searchsorted(known, keys[rows]), len(known) - 1)
                hit = known[at] == keys[rows]
                for values, (name, kind) in zip(out, columns.items()):
                    values[rows[hit]] = self._open(f"{name}-{part}", kind)[at[hit]]
        return out

    def score(self, texts: list[bytes]) -> list[tuple[int, int, float, float]]:
        """For each text: tokens, known tokens, log10 chance by smoothed word counts and by the model."""
        tokens = [text_tokens(text) for text in texts]
        word = np.concatenate(tokens)
        first = np.cumsum([0, *map(len, tokens[:-1])])
        before = np.roll(word, 1)
        before[first] = START

        seen, place = np.unique(np.append(word, START), return_inverse=True)
        parts = np.uint64(self.parts)
        columns = {"context-count": "i8", "context-once": "u4", "context-twice": "u4", "context-more": "u4"}
        total, *kinds = self._find("context", seen, (seen % parts).astype(np.int64), columns)
        count = np.where(seen == END, self.texts, total)[place[:-1]]
        base = np.log10((count + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))

        low = seen & _U40
        (lefts,) = self._find("word", low, (low % parts).astype(np.int64), {"word-lefts": "i8"})
        general = (lefts - self.word_off[np.minimum(lefts, 3)]) / max(self.pairs, 1) + self.spare / (self.distinct + 1)
        at = place[:-1].copy()
        at[1:], at[first] = place[:-2], place[-1]
        pairs, which = np.unique(place[:-1] * np.int64(len(seen)) + at, return_inverse=True)
        left, right = pairs % len(seen), pairs // len(seen)
        key, home = pair_key(seen[left], seen[right]), (seen[left] % parts).astype(np.int64)
        (found,) = self._find("pair", key, home, {"pair-count": "u1"})
        large = np.flatnonzero(found == 255)
        (found[large],) = self._find("large", key[large], home[large], {"large-count": "i8"})
        kept = sum(off * n for off, n in zip(self.pair_off[1:], kinds))
        of = np.maximum(total, 1)
        chance = (found - self.pair_off[np.minimum(found, 3)]) / of[left] + np.where(total > 0, kept / of, 1.0)[left] * general[right]
        score = np.log10(chance)[which]
        sums = (np.add.reduceat(x, first).tolist() for x in ((count > 0).astype(np.int64), base, score))
        return list(zip(map(len, tokens), *sums))


def train_language_model(docs: DataFrame, text_column: str = "text") -> LanguageModel:
    """Count all texts of ``docs`` (null: empty) and store the model in the shared folder.

    Only totals of each range of words reach the driver. Repeated rows count each time.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folder = work_folder(docs.sparkSession, "language-model")
    rows = docs.select(F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    lefts = rows.mapInArrow(_count_pairs(parts), _PACKED).groupBy("part").applyInArrow(_write_contexts(folder, parts), _PACKED)
    totals = lefts.groupBy("part").applyInArrow(_write_words(folder), "pairs array<long>, lefts array<long>").collect()
    pairs, words = (np.sum([np.zeros(size, np.int64), *(row[i] for row in totals)], axis=0) for i, size in ((0, 8), (1, 5)))
    for part in range(parts if not totals else 0):
        write_array(folder, f"context-{part}", np.zeros(0, np.uint64))
    word_off = discounts(words.tolist())
    spare = (word_off[1] * words[0] + word_off[2] * words[1] + word_off[3] * (words[4] - words[0] - words[1])) / max(int(pairs[4]), 1)
    tokens, distinct, texts = (int(x) for x in pairs[5:])
    return LanguageModel(folder, parts, tokens, distinct + (texts > 0), texts, int(pairs[4]), discounts(pairs.tolist()), word_off, float(spare) or 1.0)


def score_texts(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, n_tokens, n_known, base_score and score (log10 chances) of every row; null texts count as empty."""
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4000):
                part = batch.slice(at, 4000)
                columns = zip(*model.score(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, columns)], names=["id", "n_tokens", "n_known", "base_score", "score"])

    numbers = [T.StructField(n, k) for n, k in (("n_tokens", T.LongType()), ("n_known", T.LongType()), ("base_score", T.DoubleType()), ("score", T.DoubleType()))]
    return rows.mapInArrow(score, T.StructType([rows.schema["id"], *numbers])).withColumnRenamed("id", id_column)

"""Find phrases whose words occur together far more often than apart.

Words get dense ids, and a run of words is the id of its beginning with that of
its last word, so any run fits 64 bits. Tasks count such keys in quotient
filters: an invertible permutation spreads them evenly, their upper bits become
places and only the rest is stored, with a counter; nothing is lost. Sorted
filters of one range of keys are merged by its owner. The frequent runs of one
length, in sorted arrays that workers map into memory, give the ids for the next.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tessera.llm.shared_arrays import map_array, write_array
from tessera.llm.storage import stored
from tessera.sources.tables import work_folder

#: Every mark that ends a piece becomes a full stop, capitals A to Z become small.
_FOLD = bytes.maketrans(b",;:!?\n\v\f\r" + bytes(range(65, 91)), b"." * 9 + bytes(range(97, 123)))
_SLICE, _WINDOW, _OWNED = 1 << 20, 1 << 21, 1 << 22
_ODD = 0x9E3779B97F4A7C15
_FILTER = "shard long, entries long, quotient int, places binary, rests binary, counts binary, large binary"


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, with ``.`` between pieces, in lists of bounded size."""
    text = text.translate(_FOLD).replace(b".", b" . ")
    at = 0
    while at < len(text):
        end = text.find(b" ", at + _SLICE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of each language in a part of a batch, as one text."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part, texts = batch.slice(at, 1000), {}
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                texts.setdefault(lang, []).append(text)
            yield from ((lang, b".".join(held)) for lang, held in texts.items())


def _word_keys(words: list[bytes], lang: str, seed: int) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words, repeat(xxh3_64_intdigest(lang, seed))), np.uint64, len(words))


def _count_words(seed: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _by_language(batches):
            counts = Counter()
            for words in word_lists(text):
                counts.update(words)
            counts.pop(b".", None)
            words = list(counts)
            keys = _word_keys(words, lang, seed).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary()), pa.array(keys), pa.array(counts.values(), pa.int64())], names=["lang", "word", "key", "n"])

    return count


@dataclass(frozen=True)
class Permutation:
    """An invertible permutation of the numbers of ``width`` bits that spreads neighbours."""

    width: int

    def _scale(self, keys: np.ndarray, factor: int) -> np.ndarray:
        return keys * np.uint64(factor) & np.uint64((1 << self.width) - 1)

    def _fold(self, keys: np.ndarray) -> np.ndarray:
        return keys ^ keys >> np.uint64((self.width + 1) // 2)

    def apply(self, keys: np.ndarray) -> np.ndarray:
        return self._fold(self._scale(self._fold(self._scale(keys, _ODD)), _ODD))

    def undo(self, keys: np.ndarray) -> np.ndarray:
        back = pow(_ODD, -1, 1 << 64)
        return self._scale(self._fold(self._scale(self._fold(keys), back)), back)


def pack_filter(keys: np.ndarray, counts: np.ndarray, width: int) -> tuple[int, bytes, bytes, bytes, bytes]:
    """Sorted distinct keys of ``width`` bits with their counts, as a counting quotient filter.

    The upper bits of a key are its place: one bit for each key there, then a
    set one. Its other bits are stored in full, in whole bytes; a count in a
    byte, large ones apart.
    """
    quotient = min(width, max(len(keys).bit_length() - 1, 0))
    rest = width - quotient
    places = np.bincount((keys >> np.uint64(rest)).astype(np.int64) if rest < 64 else np.zeros(len(keys), np.int64), minlength=1 << quotient)
    bits = np.zeros(len(keys) + len(places), bool)
    bits[np.cumsum(places + 1) - 1] = True
    lower = (keys & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-rest // 8)]
    large = counts[counts > 254].astype("<i8")
    return quotient, np.packbits(bits).tobytes(), lower.tobytes(), np.minimum(counts, 255).astype(np.uint8).tobytes(), large.tobytes()


def read_filter(entries: int, quotient: int, places: bytes, rests: bytes, counts: bytes, large: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys and counts of ``pack_filter``."""
    rest = width - quotient
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(places, np.uint8), count=entries + (1 << quotient)))
    upper = np.repeat(np.arange(1 << quotient, dtype=np.uint64), np.diff(ends, prepend=-1) - 1)
    lower = np.zeros((entries, 8), np.uint8)
    lower[:, : -(-rest // 8)] = np.frombuffer(rests, np.uint8).reshape(entries, -(-rest // 8))
    counted = np.frombuffer(counts, np.uint8).astype(np.int64)
    counted[counted == 255] = np.frombuffer(large, "<i8")
    return (upper << np.uint64(rest) if rest < 64 else upper) | lower.view("<u8").ravel().astype(np.uint64), counted


@dataclass(frozen=True)
class Found:
    """Sorted keys of ``width`` bits in shared storage, by ranges of their first ``shard_bits`` bits; ids count from 1."""

    folder: str
    width: int
    shard_bits: int
    sizes: tuple[int, ...]

    @functools.cached_property
    def _open(self):
        return functools.cache(lambda shard: map_array(self.folder, f"keys-{shard}", "u8"))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The id of each key, 0 for unknown ones."""
        order, out = np.argsort(keys), np.zeros(len(keys), np.int64)
        sorted_keys = keys[order]
        bounds = np.searchsorted(sorted_keys, np.arange(1, 1 << self.shard_bits, dtype=np.uint64) << np.uint64(self.width - self.shard_bits)) if self.shard_bits else []
        first = 1
        for shard, (a, b) in enumerate(zip([0, *bounds], [*bounds, len(keys)])):
            if b > a and self.sizes[shard]:
                known = self._open(shard)
                at = np.minimum(np.searchsorted(known, sorted_keys[a:b]), len(known) - 1)
                out[order[a:b]] = np.where(known[at] == sorted_keys[a:b], at + first, 0)
            first += self.sizes[shard]
        return out


def _encode(words: Found, seed: int):
    """Texts to word ids, 0 for rare words and between pieces."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _by_language(batches):
            held = []
            for listed in word_lists(text):
                distinct = list(dict.fromkeys(listed))
                ids = dict(zip(distinct, words.find(_word_keys(distinct, lang, seed)).tolist()))
                ids[b"."] = 0
                held.append(np.fromiter(map(ids.__getitem__, listed), np.uint32, len(listed)))
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([*held, np.zeros(1, np.uint32)]).tobytes()], pa.binary())], names=["ids"])

    return encode


def _run_keys(begin: np.ndarray, words: np.ndarray, length: int, word_bits: int, permutation: Permutation) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``length`` words may be frequent, and their keys, from the ids of runs one shorter and of words."""
    at = np.flatnonzero((begin[: len(begin) - 1] > 0) & (begin[1:] > 0))
    at = at[at + length <= len(words)]
    return at, permutation.apply(begin[at].astype(np.uint64) << np.uint64(word_bits) | words[at + length - 1].astype(np.uint64))


def _count_runs(earlier: list[Found], word_bits: int, width: int, shard_bits: int):
    """Runs of words, one longer than those of ``earlier``, to filters by range."""

    def packed(held: list[bytes]) -> pa.RecordBatch:
        words = np.frombuffer(b"".join(held), np.uint32)
        begin = words.astype(np.int64)
        for length, found in enumerate(earlier, 2):
            at, keys = _run_keys(begin, words, length, word_bits, Permutation(found.width))
            begin = np.zeros(len(words), np.int64)
            begin[at] = found.find(keys)
        _, keys = _run_keys(begin, words, len(earlier) + 2, word_bits, Permutation(width))
        keys, counts = np.unique(keys, return_counts=True)
        shards = (keys >> np.uint64(width - shard_bits)).astype(np.int64) if shard_bits else np.zeros(len(keys), np.int64)
        cuts = np.append(np.flatnonzero(np.diff(shards, prepend=-1)), len(keys))
        rows = [(int(shards[a]), int(b - a), *pack_filter(keys[a:b] & np.uint64((1 << width - shard_bits) - 1), counts[a:b], width - shard_bits)) for a, b in zip(cuts, cuts[1:])]
        kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], kind) for i, kind in enumerate(kinds)], names=[x.split()[0] for x in _FILTER.split(", ")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for ids in batch.column("ids").to_pylist():
                held.append(ids)
                size += len(ids) // 4
                if size >= _WINDOW:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    return count


def _merge_filters(folder: str, word_bits: int, width: int, shard_bits: int, least: int):
    """In the task of a range of keys: add up its filters, store the frequent keys and return them taken apart."""

    def merge(filters: pa.Table) -> pa.Table:
        shard = filters.column("shard")[0].as_py()
        names = [x.split()[0] for x in _FILTER.split(", ")][1:]
        read = [read_filter(*(x[n] for n in names), width - shard_bits) for x in filters.to_pylist()]
        keys, counts = np.concatenate([k for k, _ in read]), np.concatenate([n for _, n in read])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        counts = np.add.reduceat(counts, begin)
        keys = keys[begin][counts >= least] | np.uint64(shard << width - shard_bits)
        write_array(folder, f"keys-{shard}", keys)
        plain = Permutation(width).undo(keys)
        return pa.table({
            "shard": pa.array([shard] * len(keys), pa.int64()), "place": pa.array(np.arange(1, len(keys) + 1)),
            "begin": pa.array((plain >> np.uint64(word_bits)).astype(np.int64)), "word": pa.array((plain & np.uint64((1 << word_bits) - 1)).astype(np.int64)),
            "n": pa.array(counts[counts >= least]),
        })

    return merge


def _write_keys(folder: str):
    """In the task of a range of words: store their keys in order and return the places."""

    def write(words: pa.Table) -> pa.Table:
        keys = words.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        write_array(folder, f"keys-{words.column('shard')[0].as_py()}", keys[order])
        return words.take(pa.array(order)).append_column("place", pa.array(np.arange(1, len(order) + 1)))

    return write


def _with_ids(rows: DataFrame, folder: str, width: int, shard_bits: int) -> tuple[DataFrame, Found]:
    """``rows`` with ``id`` instead of shard and place, and the keys they stand for. Only the size of each range reaches the driver."""
    sizes = [0] * (1 << shard_bits)
    for shard, size in rows.groupBy("shard").count().collect():
        sizes[shard] = size
    before = rows.sparkSession.createDataFrame([(i, int(x)) for i, x in enumerate(np.cumsum([0, *sizes[:-1]]))], "shard long, before long")
    return rows.join(before, "shard").withColumn("id", F.col("before") + F.col("place")).drop("shard", "place", "before"), Found(folder, width, shard_bits, tuple(sizes))


def _shards(size: int) -> int:
    return (max(size - 1, 0) // _OWNED).bit_length()


def _clash(words: DataFrame, least: int) -> bool:
    """Whether a frequent word shares its key with another word."""
    return not words.groupBy("key").agg(F.count("*").alias("words"), F.max("n").alias("n")).where((F.col("words") > 1) & (F.col("n") >= least)).isEmpty()


def _parts(words: str) -> Column:
    """The shorter runs of two words or more within a run."""
    return F.expr(f"array_distinct(flatten(transform(sequence(2, size({words}) - 1), m -> transform(sequence(1, size({words}) - m + 1), i -> slice({words}, i, m)))))")


def frequent_runs(docs: DataFrame, least: int, longest: int, lang_column: str, text_column: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words (id, lang, word, n), runs (words: array of ids, n) of 1 to ``longest`` words, each found ``least`` times or more, and (lang, n) of all words."""
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    seed = 0
    while True:
        counted = rows.mapInArrow(_count_words(seed), "lang string, word binary, key long, n long")
        every = stored(counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "words")
        if not _clash(every, least):
            break
        seed += 1
    totals = every.groupBy("lang").agg(F.sum("n").alias("n"))
    tokens = every.agg(F.sum("n")).first()[0] or 0

    frequent = every.where(F.col("n") >= least)
    shard_bits, folder = _shards(frequent.count()), work_folder(spark, "word-keys")
    shard = F.shiftrightunsigned("key", 64 - shard_bits) if shard_bits else F.lit(0).cast("long")
    kept = frequent.withColumn("shard", shard).groupBy("shard").applyInArrow(_write_keys(folder), "lang string, word binary, key long, n long, shard long, place long")
    words, known = _with_ids(stored(kept, "frequent-words"), folder, 64, shard_bits)
    words = stored(words.select("id", "lang", "word", "n"), "word-ids")
    encoded = stored(rows.mapInArrow(_encode(known, seed), "ids binary"), "encoded-words")

    runs, word_bits, shard_bits = [words.select(F.array("id").alias("words"), "n")], max(sum(known.sizes).bit_length(), 1), _shards(tokens)
    earlier, before = [], words.select("id", F.array("id").alias("words"))
    for _ in range(2, longest + 1):
        width = max((sum(earlier[-1].sizes) if earlier else sum(known.sizes)).bit_length() + word_bits, shard_bits + 1)
        folder = work_folder(spark, "run-keys")
        filters = encoded.mapInArrow(_count_runs(earlier, word_bits, width, shard_bits), _FILTER)
        merged = filters.groupBy("shard").applyInArrow(_merge_filters(folder, word_bits, width, shard_bits, least), "shard long, place long, begin long, word long, n long")
        numbered, found = _with_ids(stored(merged, "frequent-runs"), folder, width, shard_bits)
        begun = before.select(F.col("id").alias("begin"), F.col("words").alias("first"))
        before = stored(numbered.join(begun, "begin").select("id", F.concat("first", F.array("word")).alias("words"), "n"), "runs")
        runs.append(before.select("words", "n"))
        earlier.append(found)
    return words, functools.reduce(DataFrame.union, runs), totals


def mine_phrases(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, cover: int = 80, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are cut at ``.,;:!?`` and line ends; blanks and tabs part words, and A to Z
    count as small letters. A phrase has 2 to ``longest`` words and occurs
    ``a`` times, ``least`` or more. Of its cuts into a beginning (``l`` times)
    and a rest (``r`` times), the one with the lowest score
    2000000 * a / (l + r), rounded down, counts, the first of equal ones.
    Phrases that occur within a longer one ``cover`` times in a hundred are left
    out. ``n`` counts the language's words; null is the language ``und``, a null
    text has no words, and a repeated row counts each time.
    """
    words, runs, totals = frequent_runs(docs, least, longest, lang_column, text_column)
    runs = stored(runs, "all-runs")
    phrases = runs.where(F.size("words") > 1).withColumnRenamed("n", "a")
    cut = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).selectExpr("*", "slice(words, 1, k) AS first", "slice(words, k + 1, size(words)) AS rest")
    both = cut.join(runs.toDF("first", "l"), "first").join(runs.toDF("rest", "r"), "rest")
    score = F.expr("CAST(2000000 * CAST(a AS DECIMAL(20, 0)) DIV (l + r) AS BIGINT)").alias("score")
    scored = both.groupBy("words", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("best"))
    longer = runs.where(F.size("words") > 2).select(F.explode(_parts("words")).alias("words"), F.col("n").alias("longer")).groupBy("words").agg(F.max("longer").alias("longer"))
    apart = scored.join(longer, "words", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < cover * F.col("a")))

    named = apart.join(words.select(F.col("id").alias("word"), "lang"), F.get("words", F.lit(0)) == F.col("word")).select("lang", "words", "a", "best.score", "best.l", "best.r")
    order = [F.desc("score"), F.desc("a")]
    first = named.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top).drop("rank")
    spelt = (
        first.select("words", F.posexplode("words").alias("at", "id")).join(words.select("id", F.col("word").cast("string").alias("word")), "id")
        .groupBy("words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelt"))
        .select("words", F.array_join(F.transform("spelt", lambda x: x["word"]), " ").alias("phrase"))
    )
    ranked = first.join(spelt, "words").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

"""Remove lines that repeat, nearly word for word, a line elsewhere in the corpus.

MinHash signatures over character shingles bring similar lines together: they
share a key and agree in many minima. The Jaccard similarity of their texts decides, and distributed union-find keeps one
line of each component. Signatures and similarities are computed by numpy, a
batch at a time; all else are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.alike import alike_links, shared_key_groups
from tessera.llm.batches import returning_memory, use_short_batches
from tessera.llm.components import connected_components
from tessera.llm.storage import stored
from tessera.llm.words import mix

_NO_ID = -(1 << 63)
#: Characters signed at a time, few enough to stay in a processor's cache.
_WINDOW = 1 << 16
#: Characters of a shingle of the signature, a power of two, and of one that similarity counts.
_SIGNED, _COMPARED = 8, 5
#: Minima in a key.
_RUN = 3
#: Share of the minima in which lines must agree to be compared. Those with four fifths of their five-character
#: shingles in common agree in seven tenths on average; lines of fewer characters than _TINY may agree in less.
_AGREE, _TINY = 3 / 7, 10
_M = np.uint64(0x9E3779B97F4A7C15)
#: The seed of Spark's xxhash64.
_SEED = 42


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


def line_minima(lines: list[str], bands: int) -> np.ndarray:
    """For each line, the least hashes of its shingles under ``_RUN * bands`` permutations, one row per permutation.

    A line shorter than a shingle has itself as the only one.
    """
    padded = [x.ljust(_SIGNED, "\n") for x in lines]
    codes = _codes("\n".join(padded) + "\n" * _SIGNED)
    size = np.fromiter(map(len, padded), np.int64, len(padded))
    begin = np.cumsum(size + 1) - size - 1
    end = begin + size - _SIGNED + 1
    factor = np.random.default_rng(7).integers(0, 1 << 32, (bands * _RUN, 2), np.uint32) | np.array([1, 0], np.uint32)
    least = np.full((len(factor), len(lines)), (1 << 32) - 1, np.uint32)
    for a in range(0, int(end[-1]) if len(lines) else 0, _WINDOW):
        held, step = codes[a : a + _WINDOW + _SIGNED], 1
        while step < _SIGNED:
            held = held[:-step] * (np.array([2 * step + 1], np.uint64) * _M) + held[step:]
            step *= 2
        hashes = (mix(held) >> np.uint64(32)).astype(np.uint32)
        first, last = np.searchsorted(end, a, "right"), np.searchsorted(begin, min(a + _WINDOW, int(end[-1])))
        some = np.arange(first, last)
        cuts = np.stack((np.maximum(begin[some], a), np.minimum(end[some], a + _WINDOW)), axis=1) - a
        some, cuts = some[cuts[:, 0] < cuts[:, 1]], cuts[cuts[:, 0] < cuts[:, 1]].ravel()
        for i, (times, plus) in enumerate(factor):
            least[i, some] = np.minimum(least[i, some], np.minimum.reduceat(hashes * times + plus, cuts)[::2])
    return least


def _keys(least: np.ndarray) -> np.ndarray:
    bands = len(least) // _RUN
    keys = np.zeros((bands, least.shape[1]), np.uint64) + np.arange(bands, dtype=np.uint64)[:, None]
    for i in range(_RUN):
        keys = mix(keys * _M + least[i::_RUN])
    return np.ascontiguousarray(keys.T).view(np.int64)


def line_keys(lines: list[str], bands: int) -> np.ndarray:
    """``bands`` keys of each line, made of ``_RUN`` minima each.

    Of two lines with four fifths of their five-character shingles in common,
    99.7 in a hundred share a key; unlike ones hardly ever do.
    """
    return _keys(line_minima(lines, bands))


def line_marks(lines: list[str], least: np.ndarray) -> np.ndarray:
    """Each line's marks: how many must agree with those of a similar line, then a byte of each of its minima."""
    wanted = np.where(np.fromiter(map(len, lines), np.int64, len(lines)) < _TINY, 0, min(255, int(_AGREE * len(least))))
    return np.concatenate((wanted[None], least)).T.astype(np.uint8)


def _sign(bands: int):
    """Each document's line hashes (null for blank lines), and keys and marks of the lines new in its part of a batch."""

    names = ["id", "n_lines", "lines", "line", "keys", "marks"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in returning_memory(batches):
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                texts = [x.split(b"\n") if x else [] for x in part.column("text").to_pylist()]
                distinct = list(dict.fromkeys(x for lines in texts for x in lines if x.strip()))
                hashes = np.fromiter((xxh64_intdigest(x, _SEED) for x in distinct), np.uint64, len(distinct)).view(np.int64)
                known = dict(zip(distinct, hashes.tolist()))
                new = [x.decode() for x in distinct]
                least = line_minima(new, bands)
                signed = pa.FixedSizeListArray.from_arrays(pa.array(_keys(least).ravel()), bands).cast(pa.list_(pa.int64()))
                marks = pa.array([x.tobytes() for x in line_marks(new, least)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(x) for x in texts], pa.int64()), pa.array([[known.get(x) for x in lines] for lines in texts], pa.list_(pa.int64())), pa.nulls(len(texts), pa.int64()), pa.nulls(len(texts), pa.list_(pa.int64())), pa.nulls(len(texts), pa.binary())],
                    names=names,
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(distinct), pa.int64()), pa.nulls(len(distinct), pa.int64()), pa.nulls(len(distinct), pa.list_(pa.int64())), pa.array(hashes), signed, marks],
                    names=names,
                )

    return sign


def _shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the runs of five characters; a shorter text is one."""
    codes = _codes(text.ljust(_COMPARED, "\n"))
    hashes = codes[: len(codes) - _COMPARED + 1]
    for i in range(1, _COMPARED):
        hashes = hashes * _M + codes[i : len(codes) - _COMPARED + 1 + i]
    return np.unique(mix(hashes))


def repeated_lines(docs: DataFrame, percent: int = 80, bands: int = 14, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_column`` (long), n_lines and ``repeated``, the (at, line hash) of lines to drop.

    Lines are alike if they share ``percent`` hundredths of their distinct runs of
    five characters; of each component of alike lines the first stays, by id and
    place (``at``, from 0). Blank lines always stay. A null text has no lines.
    Rows that share an id, or have none, count as one document, so equal lines
    at one place of theirs stay or go together.
    """
    use_short_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"), text.alias("text"))
    signed = stored(rows.select("id", F.col("text").cast("binary").alias("text")).mapInArrow(_sign(bands), "id long, n_lines long, lines array<long>, line long, keys array<long>, marks binary"), "line-signatures")
    documents = signed.where("line IS NULL").select("id", "n_lines", "lines")
    places = documents.select("id", F.posexplode("lines").alias("at", "line")).where("line IS NOT NULL")

    # Lines that a chain of shared keys and agreeing marks connects are compared with each other, and with no others.
    lines = signed.where("line IS NOT NULL")
    marks = lines.select(F.col("line").alias("node"), "marks").dropDuplicates(["node"])
    groups = shared_key_groups(lines.select("line", F.explode("keys").alias("key")), marks)

    wanted = places.join(groups, places.line == groups.node).groupBy("line").agg(F.min(F.struct("id", "at")).alias("first"))
    per_document = wanted.groupBy("first.id").agg(F.collect_list(F.struct("line", "first.at")).alias("wanted"))
    texts = (
        rows.join(per_document, "id").select(F.explode("wanted").alias("w"), F.split("text", "\n").alias("lines"))
        .select("w.line", F.get("lines", F.col("w.at")).alias("text")).where(F.xxhash64("text") == F.col("line")).dropDuplicates(["line"])
    )
    components = connected_components(alike_links(stored(texts.withColumnRenamed("line", "node"), "candidate-lines"), groups, _shingles, percent))

    grouped = places.join(components, places.line == components.node, "left").select("id", "at", "line", F.coalesce("component", "line").alias("group"))
    first = grouped.groupBy("group").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = grouped.join(first, "group").where("first <> struct(id, at)").groupBy("id").agg(F.collect_set(F.struct("at", "line")).alias("repeated"))
    none = F.array().cast("array<struct<at:int,line:bigint>>")
    return documents.select("id", "n_lines").join(again, "id", "left").select(
        F.when(F.col("id") != _NO_ID, F.col("id")).alias(id_column), "n_lines", F.coalesce("repeated", none).alias("repeated")
    )


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds; rows that lose every word are left out.

    Rows that had no word before stay as they are. The options are those of ``repeated_lines``.
    """
    found = repeated_lines(docs, id_column=id_column, text_column=text_column, **options).where(F.size("repeated") > 0)
    gone = found.select(F.coalesce(id_column, F.lit(_NO_ID)).alias("__id"), F.transform("repeated", lambda x: F.xxhash64(x["at"], x["line"])).alias("__gone")).dropDuplicates(["__id"])
    joined = docs.join(gone, F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)) == F.col("__id"), "left")
    kept = F.array_join(F.filter(F.split(text_column, "\n"), lambda x, i: ~F.array_contains("__gone", F.xxhash64(i, F.xxhash64(x)))), "\n")
    text = F.when(F.col("__gone").isNull(), F.col(text_column)).otherwise(kept)
    return joined.withColumn(text_column, text).where(F.col("__gone").isNull() | F.col(text_column).rlike(r"\S")).select(*docs.columns)

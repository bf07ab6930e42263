"""MinHash fingerprints of documents, and near duplicates found through them.

A document's shingles are its runs of five words. Each of many universal hash
functions keeps its least value over the shingles; the share of equal values
in two fingerprints estimates the Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.alike import alike_links, shared_key_groups
from tessera.llm.batches import returning_memory, use_short_batches
from tessera.llm.components import connected_components
from tessera.llm.storage import stored
from tessera.llm.words import mix, shingle_hashes, word_hashes

HASHES = 128
#: Values in a band: of texts with four fifths of their shingles in common, 99.8 in a hundred share one of the 21 bands.
_BAND = 6
#: What separates words.
_BLANKS = " \t\n\v\f\r"
#: Ids drawn for each range of ids, to find where it begins.
_SAMPLED = 40
#: Bits of the filter that says which text hashes may be in a group.
_FILTER_BITS = 1 << 26
_RANDOM = np.random.default_rng(20240229)
_FACTOR = _RANDOM.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _RANDOM.integers(0, 1 << 32, HASHES, np.uint32)


def fingerprint(text: str | None, words: int = 5) -> bytes:
    """Two bytes of a hash of each of the ``HASHES`` minima, all zero for an empty text.

    The minima themselves shrink as texts grow, so their upper bits are alike in all long texts.
    """
    shingles = shingle_hashes(word_hashes((text or "").encode()), words)
    if not len(shingles):
        return bytes(2 * HASHES)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 2048):
        part = (shingles[at : at + 2048] >> np.uint64(32)).astype(np.uint32)
        np.minimum(least, (part[:, None] * _FACTOR + _SHIFT).min(axis=0), out=least)
    return (mix(least.astype(np.uint64)) >> np.uint64(48)).astype("<u2").tobytes()


def likeness(left: str, right: str) -> Column:
    """Share of equal values in two binary fingerprint columns, 0 to 1."""
    value = lambda column, i: F.substring(column, 2 * i + 1, F.lit(2))
    places = F.sequence(F.lit(0), F.lit(HASHES - 1))
    return F.size(F.filter(places, lambda i: value(left, i) == value(right, i))) / HASHES


def _unpacked(column: str) -> Column:
    """Texts of a column of compressed ones."""

    @F.arrow_udf("string")
    def unpack(packed: pa.Array) -> pa.Array:
        return pa.array((zlib.decompress(x.as_py()) for x in packed), pa.string())

    return unpack(column)


def with_next_document(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document beside the next one by ascending id; the first follows the last.

    Returns id, text, fingerprint, next_text and next_fingerprint. Null texts
    count as empty, null ids come first. Ids are cut into ranges at ids that
    occur, so the document that begins a range is known and is also sent to
    the range before it: no task needs more than its own range. Texts travel
    compressed, as they are nearly all that is shuffled.
    """
    use_short_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    lowest = -(1 << 63)
    ids = rows.select(F.coalesce("id", F.lit(lowest)).alias("id"))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first, count = ids.agg(F.min("id"), F.count("*")).first()
    sample = sorted(row.id for row in ids.sample(min(1.0, _SAMPLED * ranges / max(count, 1)), 7).collect())
    begins = np.array(sorted({*sample[_SAMPLED::_SAMPLED], first or 0}), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in returning_memory(batches):
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                key = part.column("id").fill_null(lowest).to_numpy()
                place = np.searchsorted(begins, key, "right") - 1
                again = np.flatnonzero(begins[place] == key)
                prints = pa.array([fingerprint(text) for text in part.column("text").to_pylist()], pa.binary())
                packed = pa.array([zlib.compress(text.encode(), 1) for text in part.column("text").to_pylist()], pa.binary())
                here = pa.RecordBatch.from_arrays([part.column("id"), packed, prints], names=["id", "text", "print"])
                for rows, to, ahead in ((np.arange(len(key)), place, False), (again, (place[again] - 1) % len(begins), True)):
                    both = here.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([*both.columns, pa.array(to), pa.array(np.full(len(rows), ahead))], names=["id", "text", "print", "range", "ahead"])

    schema = "id long, text binary, print binary, range long, ahead boolean"
    order = "OVER (PARTITION BY range ORDER BY ahead, id, print)"
    return (
        rows.mapInArrow(deal, schema)
        .select("id", "text", "ahead", F.col("print").alias("fingerprint"), F.expr(f"lead(text) {order}").alias("next_text"), F.expr(f"lead(print) {order}").alias("next_fingerprint"))
        .where("NOT ahead")
        .select("id", _unpacked("text").alias("text"), "fingerprint", _unpacked("next_text").alias("next_text"), "next_fingerprint")
    )


def fingerprint_column(text_column: str) -> Column:
    """The binary fingerprint of a text column."""

    @F.arrow_udf(T.BinaryType())
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(text.as_py()) for text in texts), pa.binary())

    return prints(text_column)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's id and text hash, and a key for each band of its fingerprint (none for a text without words)."""
    bands = HASHES // _BAND
    for batch in returning_memory(batches):
        prints = [fingerprint(x) if x.strip(_BLANKS) else None for x in batch.column("text").to_pylist()]
        worded = np.array([x is not None for x in prints], bool)
        values = np.frombuffer(b"".join(x for x in prints if x), "<u2").reshape(-1, HASHES).astype(np.uint64)
        keys = np.zeros((len(values), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
        for i in range(_BAND):
            keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, i : bands * _BAND : _BAND])
        ends = np.concatenate([[0], np.cumsum(worded * bands)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("node"), lists], names=["id", "node", "keys"])


def _word_shingles(text: str) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(text.encode()), 5))


def _possible_members(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``node`` is not in ``groups``, found where they are read.

    Every executor gets a bitmap of a fixed size, so long texts that are in no group needn't be shuffled to leave them out.
    """
    slot = F.pmod("node", F.lit(_FILTER_BITS))
    number, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    maps = groups.groupBy(number.alias("__number")).agg(F.bitmap_construct_agg(place).alias("__bits"))
    held = F.conv(F.hex(F.substring("__bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = rows.withColumn("__number", number).join(F.broadcast(maps), "__number")
    return known.where(F.getbit(held, (place % 8).cast("int")) == 1).select(*rows.columns)


def near_duplicates(docs: DataFrame, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per distinct text: text_hash (Spark's xxhash64, of an empty text for null) and class_id, the least id of its class.

    Texts are near duplicates if ``percent`` hundredths of their distinct
    five-word shingles are shared; a shorter text is one shingle. Those that
    share a band of their fingerprints are compared exactly, and links make
    classes. Texts without words are only like equal ones. Rows without an id
    take part but lend none, so a class of such rows alone has a null class_id.
    """
    use_short_batches(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(text).alias("node"), text.alias("text"))
    signed = stored(rows.mapInArrow(_bands, "id long, node long, keys array<long>"), "fingerprint-bands")
    ids = signed.groupBy("node").agg(F.min("id").alias("id"))
    groups = shared_key_groups(signed.select("node", F.explode("keys").alias("key")))
    texts = _possible_members(rows.select("node", "text"), groups).dropDuplicates(["node"])
    classes = connected_components(alike_links(texts, groups, _word_shingles, percent))
    named = ids.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("id").alias("class_id"))
    return named.join(least, "component").select(F.col("node").alias("text_hash"), "class_id")

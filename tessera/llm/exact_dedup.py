"""Find texts that are equal but for white space, sending as few bytes as possible.

1. Each partition sorts short fingerprints of its texts and sends them,
   Golomb-coded, to the owners of ranges of fingerprints.
2. Owners answer with a bitmap: which of them occur more than once?
3. The partitions read their texts again. Only those with such a fingerprint
   are shuffled, and grouped by their bytes, which decide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shared_arrays import map_array, write_array
from tessera.llm.storage import stored
from tessera.sources.tables import work_folder

_BLANKS = b" \t\n\v\f\r"
_SIGNED = "id long, chars long, row long, digest binary, owner long, sender long, count long, shift int, coded binary"
#: Fingerprints in the range of one owner, about.
_OWNED = 1 << 22


def golomb_encode(gaps: np.ndarray, shift: int) -> bytes:
    """Gaps of 0 or more: their upper parts in unary, then their last ``shift`` bits."""
    upper = gaps >> shift
    unary = np.zeros(int(upper.sum()) + len(gaps), bool)
    unary[np.cumsum(upper + 1) - 1] = True
    return np.packbits(unary).tobytes() + np.packbits(gaps[:, None] >> np.arange(shift) & 1).tobytes()


def golomb_decode(coded: bytes, count: int, shift: int) -> np.ndarray:
    """The ``count`` gaps of ``golomb_encode``."""
    lower = -(-count * shift // 8)
    bits = np.frombuffer(coded, np.uint8)
    ones = np.flatnonzero(np.unpackbits(bits[: len(bits) - lower]))
    rest = np.unpackbits(bits[len(bits) - lower :])[: count * shift].reshape(count, shift).astype(np.int64)
    return (np.diff(ones, prepend=-1) - 1 << shift) + (rest << np.arange(shift)).sum(axis=1)


def _fingerprints(digests: list[bytes], bits: int) -> np.ndarray:
    return (np.frombuffer(b"".join(x[:8] for x in digests), ">u8") >> np.uint64(64 - bits)).astype(np.int64)


def _batch(**columns) -> pa.RecordBatch:
    """A batch with all columns of ``_SIGNED``, those not given being null."""
    kinds = {"digest": pa.binary(), "coded": pa.binary(), "shift": pa.int32()}
    size = len(next(iter(columns.values())))
    names = [x.split()[0] for x in _SIGNED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(columns[n], kinds.get(n, pa.int64())) if n in columns else pa.nulls(size, kinds.get(n, pa.int64())) for n in names], names=names)


def _sign(folder: str, bits: int, owner_bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text, then the partition's packets for the owners."""
    sender, held, rows = TaskContext.get().partitionId(), [np.zeros(0, np.int64)], 0
    for batch in batches:
        digests = [hashlib.sha256(x.translate(None, _BLANKS)).digest() for x in batch.column("text").to_pylist()]
        held.append(_fingerprints(digests, bits))
        yield _batch(id=batch.column("id"), chars=batch.column("chars"), row=np.arange(rows, rows + len(digests)) + (sender << 36), digest=digests)
        rows += len(digests)
    prints = np.sort(np.concatenate(held))
    # Two of a kind say that there are more.
    prints = prints[np.append(np.ones(min(2, len(prints)), bool), prints[2:] != prints[:-2])]
    write_array(folder, f"prints-{sender}", prints)
    owner = prints >> bits - owner_bits
    begin = np.flatnonzero(np.diff(owner, prepend=-1))
    packets = []
    for a, b in zip(begin, np.append(begin[1:], len(prints))):
        gaps = np.diff(prints[a:b], prepend=owner[a] << bits - owner_bits)
        shift = max(int(gaps.mean()).bit_length() - 1, 0)
        packets.append((int(owner[a]), int(b - a), shift, golomb_encode(gaps, shift)))
    if packets:
        owners, counts, shifts, coded = zip(*packets)
        yield _batch(owner=owners, sender=[sender] * len(owners), count=counts, shift=shifts, coded=coded)


def _answer(packets: pa.Table) -> pa.Table:
    """In an owner's task: for each packet a bitmap of the fingerprints that occur again."""
    rows = packets.to_pylist()
    prints = [np.cumsum(golomb_decode(x["coded"], x["count"], x["shift"])) for x in rows]
    _, place, count = np.unique(np.concatenate(prints), return_inverse=True, return_counts=True)
    again = np.split(count[place] > 1, np.cumsum([len(x) for x in prints])[:-1])
    bitmaps = [np.packbits(x).tobytes() for x in again]
    return pa.table({"sender": packets.column("sender"), "owner": packets.column("owner"), "count": packets.column("count"), "bitmap": pa.array(bitmaps, pa.binary())})


def _receive(folder: str):
    def receive(answers: pa.Table) -> pa.Table:
        """Store a partition's bitmaps, in the order of its fingerprints."""
        rows = sorted(answers.to_pylist(), key=lambda x: x["owner"])
        again = np.concatenate([np.unpackbits(np.frombuffer(x["bitmap"], np.uint8), count=x["count"]) for x in rows])
        write_array(folder, f"again-{rows[0]['sender']}", again)
        return pa.table({"repeated": pa.array([int(again.sum())], pa.int64())})

    return receive


def _suspects(folder: str, bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts, without white space, whose fingerprint occurs again.

    A text that the partition didn't have when it was signed counts as such, so a different division of the rows changes nothing.
    """
    sender = TaskContext.get().partitionId()
    known, again = map_array(folder, f"prints-{sender}", "i8"), map_array(folder, f"again-{sender}", "u1")
    for batch in batches:
        texts = [x.translate(None, _BLANKS) for x in batch.column("text").to_pylist()]
        digests = [hashlib.sha256(x).digest() for x in texts]
        prints = _fingerprints(digests, bits)
        if len(known) and len(known) == len(again):
            at = np.minimum(np.searchsorted(known, prints), len(known) - 1)
            chosen = np.flatnonzero((known[at] != prints) | (again[at] > 0)).tolist()
        else:
            chosen = range(len(texts))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for i in chosen], pa.binary()) for x in (digests, texts)], names=["digest", "text"])


def find_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", spare_bits: int = 8) -> DataFrame:
    """One row per row of ``docs``: ``id_column``, keep_id, group_size, kept and digest, the SHA-256 of the text without white space.

    Texts are equal when they are so without blanks, tabs, line feeds, vertical
    tabs, form feeds and carriage returns; null is an empty text. Of equal texts
    the row with the most characters stays, then the least id; of rows alike in
    both, any one. Rows without an id come last, and keep_id is null if one of
    them stays. With ``spare_bits`` more bits than rows, about one text in
    2 ** spare_bits is shuffled needlessly.
    """
    folder = work_folder(docs.sparkSession, "fingerprint-exchange")
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.length(text_column), F.lit(0)).cast("long").alias("chars"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"),
    )
    size = rows.count()
    bits = min(size.bit_length() + spare_bits, 60)
    owner_bits = (size // _OWNED).bit_length()

    signed = stored(rows.mapInArrow(partial(_sign, folder, bits, owner_bits), _SIGNED), "signed-texts")
    packets = signed.where("owner IS NOT NULL").select("owner", "sender", "count", "shift", "coded")
    answers = packets.groupBy("owner").applyInArrow(_answer, "sender long, owner long, count long, bitmap binary")
    answers.groupBy("sender").applyInArrow(_receive(folder), "repeated long").agg(F.sum("repeated")).collect()

    suspects = rows.mapInArrow(partial(_suspects, folder, bits), "digest binary, text binary")
    equal = stored(suspects.groupBy("digest", "text").count().where("count > 1").select("digest"), "repeated-texts")
    texts = signed.where("owner IS NULL").select("id", "chars", "row", "digest")
    best = F.max(F.struct("chars", F.bitwise_not("id").alias("id"), "row")).alias("best")
    # Counted before they are joined, a large group is one row of each task.
    groups = texts.groupBy("digest").agg(F.count("*").alias("n"), best).join(equal, "digest")
    return texts.join(groups, "digest", "left").select(
        F.col("id").alias(id_column), F.when(F.col("n").isNull(), F.col("id")).otherwise(F.bitwise_not("best.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"), F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"), "digest",
    )

"""A keyed table kept as a base snapshot plus appended batches (merge on read).

Upserting by rewriting the table pays for the whole table on every load.
Here a batch is written once, as its own folder ``delta=<batch id>``;
reading takes, per key, the row that sorts first by ``newest_first`` over
the latest base and the later batches, so an older row never replaces a
newer one and loading the same rows twice, in pieces or out of order gives
the same table. :func:`compact` folds the batches into a new base
``base=<batch id>`` so reads stay cheap. A batch id that is already
committed is not written again, so a stream batch replayed after a failure
adds nothing; an attempt that failed half-way has no ``_SUCCESS`` marker and
is never read. Folders superseded by a newer base are left in place; removing
them is a retention decision for the table's owner.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.operators.latest import latest_per_key
from tessera.sources.tables import list_folder, path_exists, save_table

_DELTA = re.compile(r"^delta=(\d{12})$")
_BASE = re.compile(r"^base=(\d{12})$")


def _committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    return [
        f"{folder}/{name}"
        for name in list_folder(spark, folder)
        if name.startswith("attempt=") and path_exists(spark, f"{folder}/{name}/_SUCCESS")
    ]


def _layout(spark: SparkSession, path: str) -> tuple[tuple[int, str] | None, list[tuple[int, list[str]]]]:
    bases: list[tuple[int, str]] = []
    deltas = []
    for name in list_folder(spark, path):
        m = _BASE.match(name)
        if m:
            bases += [(int(m.group(1)), attempt) for attempt in _committed_attempts(spark, f"{path}/{name}")]
        m = _DELTA.match(name)
        if m:
            attempts = _committed_attempts(spark, f"{path}/{name}")
            if attempts:
                deltas.append((int(m.group(1)), attempts))
    base = max(bases) if bases else None
    after = base[0] if base else -1
    return base, sorted(d for d in deltas if d[0] > after)


def append_batch(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    batch_id: int,
    partition_by: Sequence[str] | None = None,
) -> bool:
    """Write ``batch`` as batch ``batch_id``; False if that batch is already committed."""
    folder = f"{path}/delta={batch_id:012d}"
    if _committed_attempts(spark, folder):
        return False
    save_table(batch, f"{folder}/attempt={uuid.uuid4().hex}", list(partition_by or []))
    return True


def next_batch_id(spark: SparkSession, path: str) -> int:
    """One more than the greatest batch id written so far, also one only a base still holds (0 for a new table)."""
    names = list_folder(spark, path)
    ids = [int(m.group(1)) for name in names for m in [_DELTA.match(name) or _BASE.match(name)] if m]
    return max(ids) + 1 if ids else 0


def upsert(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[Column],
    schema: StructType,
    partition_by: Sequence[str] | None = None,
    compact_every: int = 20,
) -> int:
    """Upsert a batch: its newest row per key is appended as the next batch.

    Every ``compact_every`` batches the table is compacted. Returns the
    batch id used.
    """
    newest = latest_per_key(batch, keys, newest_first)
    while not append_batch(spark, path, newest, batch_id := next_batch_id(spark, path), partition_by):
        pass  # another load took this batch id first
    if pending_batches(spark, path) >= compact_every:
        compact(spark, path, keys, newest_first, schema, partition_by)
    return batch_id


def read_merged(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    newest_first: Sequence[Column],
    schema: StructType,
) -> DataFrame:
    """The current table: per key, the newest row over the base and later batches."""
    base, deltas = _layout(spark, path)
    paths = ([base[1]] if base else []) + [p for _, attempts in deltas for p in attempts]
    if not paths:
        return spark.createDataFrame([], schema)
    # Each batch folder is its own table root (it may hold partition folders).
    rows = reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(p) for p in paths])
    if base and not deltas:
        return rows
    return latest_per_key(rows, keys, newest_first)


def pending_batches(spark: SparkSession, path: str) -> int:
    """Batches written since the latest base."""
    return len(_layout(spark, path)[1])


def compact(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    newest_first: Sequence[Column],
    schema: StructType,
    partition_by: Sequence[str] | None = None,
) -> int | None:
    """Fold the batches since the latest base into a new base; returns its batch id."""
    _, deltas = _layout(spark, path)
    if not deltas:
        return None
    last = deltas[-1][0]
    merged = read_merged(spark, path, keys, newest_first, schema)
    save_table(merged, f"{path}/base={last:012d}/attempt={uuid.uuid4().hex}", list(partition_by or []))
    return last

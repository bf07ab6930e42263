"""Exact comparison of texts within the groups that shared signature keys make."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.similarity_join import link_sets

#: Texts and characters in a block of a group.
_TEXTS, _CHARACTERS = 512, 1 << 20
#: Texts of a group whose pairs are compared one by one, which is quicker than to look for their rare shingles.
_FEW = 8


def _linked(texts: list[str], shingles: Callable[[str], np.ndarray], percent: int, side: np.ndarray | None) -> np.ndarray:
    """The component of each text, as the position of its first member; with ``side``, only texts of different sides are compared."""
    held = [shingles(x) for x in texts]
    if len(held) <= _FEW:
        return _linked_pairs(held, percent, side)
    sizes = np.array([len(x) for x in held])
    _, place, often = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
    rank = np.empty(len(often), np.int64)
    rank[np.argsort(often, kind="stable")] = np.arange(len(often))
    alone = np.count_nonzero(often == 1)
    ranks = [np.sort(x) for x in np.split(rank[place], np.cumsum(sizes)[:-1])]
    shared = [x[np.searchsorted(x, alone) :] for x in ranks]
    return link_sets(sizes, shared, percent, side) if alone < len(often) else np.arange(len(texts))


def _linked_pairs(held: list[np.ndarray], percent: int, side: np.ndarray | None) -> np.ndarray:
    """The components of a few sets of sorted distinct shingles, pair by pair."""
    component = np.arange(len(held))
    for i, own in enumerate(held):
        for j, other in enumerate(held[:i]):
            if component[i] != component[j] and (side is None or side[i] != side[j]):
                both = np.sort(np.concatenate((own, other)))
                shared = np.count_nonzero(both[1:] == both[:-1])
                if 100 * shared >= percent * (len(both) - shared):
                    low, high = sorted((component[i], component[j]))
                    component[component == high] = low
    return component


def _compare(shingles: Callable[[str], np.ndarray], percent: int):
    """Links within each group, and between the blocks ``left`` and ``right`` of a large one; rows come sorted by these."""

    def links(group: pa.Table) -> pa.RecordBatch:
        node, block = group.column("node").to_numpy(), group.column("block").to_numpy()
        apart = group.column("left")[0] != group.column("right")[0]
        first = _linked(group.column("text").to_pylist(), shingles, percent, block if apart else None)
        more = first != np.arange(len(first))
        return pa.RecordBatch.from_arrays([pa.array(node[more]), pa.array(node[first[more]])], names=["node", "other"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([begun, rows]) if begun else rows
            named = np.stack([rows.column(x).to_numpy() for x in ("group", "left", "right")])
            cuts = [0, *(np.flatnonzero((named[:, 1:] != named[:, :-1]).any(axis=0)) + 1).tolist()]
            for a, b in zip(cuts, cuts[1:]):
                yield links(rows.slice(a, b - a))
            begun = rows.slice(cuts[-1])
        if begun:
            yield links(begun)

    return compare


def _linked_marks(keys: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The component of each row, as the position of its first member; rows of one key, which are adjacent, link if their marks agree.

    The first byte of a row's marks says how many of the others must agree; of two rows the lesser number counts.
    """
    ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
    after = np.repeat(ends, np.diff(ends, prepend=0)) - np.arange(len(keys))
    component, rows = np.arange(len(keys)), np.arange(len(keys))
    for step in range(1, int(after.max())):
        rows = rows[after[rows] > step]
        apart = rows[component[rows] != component[rows + step]]
        left, right = marks[apart], marks[apart + step]
        fits = apart[(left[:, 1:] == right[:, 1:]).sum(axis=1) >= np.minimum(left[:, 0], right[:, 0])]
        for a, b in zip(fits.tolist(), (fits + step).tolist()):
            while component[a] != a:
                a = component[a]
            while component[b] != b:
                b = component[b]
            component[max(a, b)] = min(a, b)
        while len(fits) and (component != component[component]).any():
            component = component[component]
    return component


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between rows (key, node, marks), sorted by key, whose marks agree."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        node = rows.column("node").to_numpy()
        marks = np.frombuffer(b"".join(rows.column("marks").to_pylist()), np.uint8).reshape(len(node), -1)
        first = _linked_marks(rows.column("key").to_numpy(), marks)
        more = first != np.arange(len(first))
        return pa.RecordBatch.from_arrays([pa.array(node[more]), pa.array(node[first[more]])], names=["node", "other"])

    begun = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([begun, rows]) if begun else rows
            last = int(np.searchsorted(rows.column("key").to_numpy(), rows.column("key")[-1].as_py()))
            if last:
                yield links(rows.slice(0, last))
            begun = rows.slice(last)
    if begun:
        yield links(begun)


def shared_key_groups(keys: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """(node, component) of the nodes that chains of shared keys connect; ``keys`` has a column of nodes (long) and ``key``.

    Texts can only be alike within one such group, as those that are share a key.
    Unlike texts share one at times, and the more there are, the longer the chains
    that these build. With ``marks`` (node, marks), nodes that share a key are
    only connected if enough of their marks agree: each node has a byte that says
    how many must, then as many bytes as the other nodes.
    """
    node = next(x for x in keys.columns if x != "key")
    dealt = keys.where("key IS NOT NULL").repartition("key")
    shared = dealt.groupBy("key").agg(F.min(node).alias("low"), F.max(node).alias("high")).where("low < high").select("key", "low")
    meets = dealt.join(shared, "key")
    if marks is None:
        return connected_components(meets.where(F.col(node) != F.col("low")).select(node, "low"))
    marked = meets.select("key", F.col(node).alias("node")).distinct().join(marks, "node").select("key", "node", "marks")
    return connected_components(marked.repartition("key").sortWithinPartitions("key").mapInArrow(_agreeing, "node long, other long"))


def alike_links(texts: DataFrame, groups: DataFrame, shingles: Callable[[str], np.ndarray], percent: int) -> DataFrame:
    """(node, other) that join all texts of a group with ``percent`` hundredths of their shingles in common.

    ``texts`` has one row (node, text) per node of ``groups`` (node, component);
    ``shingles`` gives a text's sorted distinct shingle hashes, at least one. A
    group is dealt into blocks of bounded size, and each pair of blocks is
    compared by itself, so one with many texts is spread over many tasks.
    """
    held = texts.join(groups, "node").select(F.col("component").alias("group"), "node", "text")
    size = F.greatest(F.count("*") / _TEXTS, F.sum(F.length("text")) / _CHARACTERS)
    blocks = held.groupBy("group").agg(F.ceil(size).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    pairs = F.expr("transform(sequence(0, blocks - 1), other -> struct(least(block, other) AS left, greatest(block, other) AS right))")
    dealt = held.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).withColumn("pair", F.explode(pairs))
    rows = dealt.select("group", "pair.left", "pair.right", "block", "node", "text")
    dealt_rows = rows.repartition("group", "left", "right").sortWithinPartitions("group", "left", "right")
    return dealt_rows.mapInArrow(_compare(shingles, percent), "node long, other long")

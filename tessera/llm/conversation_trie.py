"""The trie of all prefixes that conversations share.

Conversations are sorted by their turns, so those that share a prefix are
neighbours. Edges between neighbours, deepest shared prefix first, join them by
union-find: each join makes a branching node or adds to it. What only other
partitions can complete, the nodes along a partition's two borders, is
contracted to a few roots, which are merged in the same way, range by range,
until the whole trie is one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

#: Bytes that stand for a turn in a path.
_TURN = 16
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string, node binary, parent binary"
_ROOT = "part long, place long, path binary, sizes array<long>, least long, count long, children long, leaves long, saved long, ends string, waiting boolean"
_KINDS = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "boolean": pa.bool_()}


def _fields(schema: str) -> dict[str, pa.DataType]:
    return {name: _KINDS[kind] for name, kind in (x.split() for x in schema.split(", "))}


@dataclass(slots=True)
class Tree:
    """A subtree whose top may still get children and members: the node that ends ``path``.

    ``leaves`` and ``saved`` are those below the top. ``waiting`` says that
    earlier output names the top as a parent; ``heads`` are the places in the
    present output of its children.
    """

    path: bytes
    sizes: list[int]
    least: int
    count: int
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    waiting: bool = False
    heads: list[int] = field(default_factory=list)

    @property
    def depth(self) -> int:
        return len(self.path) // _TURN


_NOBODY = hashlib.sha256(b"").hexdigest()


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    low, high = 0, min(len(a), len(b)) // _TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * _TURN] == b[: middle * _TURN] else (low, middle - 1)
    return low


def _node_key(path: bytes) -> bytes:
    return hashlib.blake2b(path, digest_size=16).digest()


def _finish(tree: Tree, out: list[list]) -> None:
    """Complete the top node of ``tree``; the root has no text."""
    level = tree.depth
    tree.leaves += not tree.children
    tree.saved += (tree.count - 1) * tree.sizes[level - 1] if level else 0
    for head in tree.heads:
        out[head][2] = tree.least
    tree.heads = [len(out)]
    out.append([tree.least, level, None, tree.count, tree.children, tree.leaves, tree.saved, tree.ends or _NOBODY, _node_key(tree.path) if tree.waiting else None, None])


def _rise(tree: Tree, depth: int, out: list[list]) -> None:
    """Complete the nodes of ``tree`` from its top up to below ``depth``, where the new top is."""
    while tree.depth > depth:
        _finish(tree, out)
        tree.path, tree.children, tree.ends, tree.waiting = tree.path[:-_TURN], 1, None, False


def join_neighbours(trees: list[Tree], out: list[list], whole: bool) -> list[Tree]:
    """Join sorted trees by union-find; finished nodes are appended to ``out``.

    Unless these are the ``whole`` trie, other conversations may share any node
    of the first and the last path, so these stay open. What can't be joined
    without completing one of them is returned: a tree for each depth at which
    something hangs on either path, at most.
    """
    owner = list(range(len(trees)))
    #: Down to which depth the nodes of each tree may go on outside.
    shared_to = [-1] * len(trees)
    if trees and not whole:
        shared_to[0], shared_to[-1] = trees[0].depth, trees[-1].depth

    def find(i: int) -> int:
        while owner[i] != i:
            owner[i] = owner[owner[i]]
            i = owner[i]
        return i

    shared = [shared_turns(a.path, b.path) for a, b in zip(trees, trees[1:])]
    for edge in sorted(range(len(shared)), key=lambda i: -shared[i]):
        left, right, depth = find(edge), edge + 1, shared[edge]
        one, other = trees[left], trees[right]
        if max(shared_to[left], shared_to[right]) > depth:
            # What hangs on an open path is open itself, down to here.
            shared_to[left], shared_to[right] = max(shared_to[left], depth), max(shared_to[right], depth)
            continue
        _rise(one, depth, out)
        _rise(other, depth, out)
        one.least, one.count = min(one.least, other.least), one.count + other.count
        one.children, one.leaves, one.saved = one.children + other.children, one.leaves + other.leaves, one.saved + other.saved
        one.ends, one.waiting = one.ends or other.ends, one.waiting or other.waiting
        one.heads, less = (one.heads, other.heads) if len(one.heads) > len(other.heads) else (other.heads, one.heads)
        one.heads += less
        owner[right], shared_to[left] = left, max(shared_to[left], shared_to[right])
    left = [i for i in range(len(trees)) if owner[i] == i]
    for i in left:
        _rise(trees[i], max(shared_to[i], 0), out)
        if whole:
            _finish(trees[i], out)
        elif trees[i].heads:
            trees[i].waiting = True
            for head in trees[i].heads:
                out[head][9] = _node_key(trees[i].path)
            trees[i].heads = []
    return [] if whole else [trees[i] for i in left]


def _table(nodes: list[list], part: int = 0, trees: list[Tree] = ()) -> pa.Table:
    """Finished nodes and open trees as rows of one table."""
    opened = [[part, i, t.path, t.sizes[: t.depth], t.least, t.count, t.children, t.leaves, t.saved, t.ends, t.waiting] for i, t in enumerate(trees)]
    names, held = {**_fields(_NODE), **_fields(_ROOT)}, len(_fields(_NODE))
    rows = [*([*x, *[None] * (len(names) - held)] for x in nodes), *([*[None] * held, *x] for x in opened)]
    return pa.table({n: pa.array([x[i] for x in rows], kind) for i, (n, kind) in enumerate(names.items())})


def _join_partition(block: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join a partition's conversations, sorted by path and id, block by block."""
        held, out, ids = [], [], hashlib.sha256()
        for batch in batches:
            for path, sizes, conv_id in zip(*(batch.column(c).to_pylist() for c in ("path", "sizes", "conv_id"))):
                if held and held[-1].ends is None and held[-1].path == path:
                    held[-1].count += 1
                    ids.update(b",%d" % conv_id)
                    continue
                if held and held[-1].ends is None:
                    held[-1].ends = ids.hexdigest()
                if len(held) >= block:
                    held = join_neighbours(held, out, whole=False)
                    yield from _table(out).to_batches()
                    out = []
                held.append(Tree(path, sizes, conv_id, 1))
                ids = hashlib.sha256(b"%d" % conv_id)
        if held:
            held[-1].ends = held[-1].ends or ids.hexdigest()
            held = join_neighbours(held, out, whole=False)
            yield from _table(out, TaskContext.get().partitionId(), held).to_batches()

    return join


def _merge(ranges: int, whole: bool):
    def merge(trees: pa.Table) -> pa.Table:
        """Join the open trees of neighbouring partitions."""
        names = ["path", "sizes", "least", "count", "children", "leaves", "saved", "ends", "waiting"]
        rows, out = sorted(trees.to_pylist(), key=lambda x: (x["part"], x["place"])), []
        left = join_neighbours([Tree(*(x[n] for n in names)) for x in rows], out, whole)
        return _table(out, rows[0]["part"] // ranges, left)

    return merge


def summarise_turns(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``, with ``turns``: digest (of role and text) and size (of the text, in bytes) of each turn, in order.

    Null roles and texts count as empty. Turns are ordered by ``turn``, null
    first, ties by digest. Rows without conv_id belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    each = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("x"))
    ordered = F.sort_array(F.collect_list("x"))
    return each.groupBy("conv_id").agg(F.transform(ordered, lambda x: F.struct(x["digest"].alias("digest"), x["size"].alias("size"))).alias("turns"))


def build_trie(conversations: DataFrame, block: int = 20_000, ranges: int = 64) -> DataFrame:
    """All nodes of the trie over the rows of ``summarise_turns``: every distinct sequence of first turns, the empty one included.

    A node is named by ``conv_id``, its smallest member, and ``depth``, its
    number of turns. With it come its parent's conv_id, n_convs (members),
    n_children, n_leaves (childless nodes below, itself included), saved_bytes
    (what sharing saves in the subtree: each node's text for all members but
    one) and ends_sha256 (of the ids of the members that end here, in order).
    A repeated conv_id counts each time. Without conversations there are no nodes.
    A task joins ``block`` different conversations at a time, then the borders of ``ranges`` partitions.
    """
    parts = int(conversations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    path = F.unhex(F.array_join(F.transform("turns", lambda x: x["digest"]), ""))
    rows = conversations.select("conv_id", path.alias("path"), F.transform("turns", lambda x: x["size"]).alias("sizes"))
    schema = f"{_NODE}, {_ROOT}"
    ordered = rows.repartitionByRange(parts, "path").sortWithinPartitions("path", "conv_id")
    rounds = [stored(ordered.mapInArrow(_join_partition(block), schema), "trie")]
    whole = False
    while not whole:
        opened = rounds[-1].where("path IS NOT NULL")
        whole = (opened.agg(F.max("part")).first()[0] or 0) < ranges
        merged = opened.groupBy(F.floor(F.col("part") / ranges).alias("range")).applyInArrow(_merge(ranges, whole), schema)
        rounds.append(stored(merged, "trie"))
    nodes = reduce(DataFrame.union, rounds).where("depth IS NOT NULL").select(*_fields(_NODE))
    parents = nodes.where("node IS NOT NULL").select(F.col("node").alias("parent"), F.col("conv_id").alias("crossing"))
    crossing = nodes.where("parent IS NOT NULL").join(parents, "parent").withColumn("parent_conv_id", F.col("crossing"))
    columns = list(_fields(_NODE))[:-2]
    return nodes.where("parent IS NULL").select(*columns).union(crossing.select(*columns))

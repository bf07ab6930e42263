"""Join documents whose sets of word shingles are nearly equal.

The join is exact. Of two sets that are similar enough, the rarest shingles
must meet: a prefix of each set, rarest first, shares at least one shingle, and
a prefix longer by k shares at least k + 1. Shingles of one set alone can't meet
anything, so they only use up the prefix; most documents end there.

1. Equal sets become one node; its shingles go, packed by the thousand, to
   tasks by a hash. These count each shingle's sets and send back the shared ones.
2. Nodes whose prefixes meet form candidate groups.
3. In each group, prefixes grow with the number of candidates that they would
   bring, more shared shingles are asked for, and what passes is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import returning_memory, use_short_batches
from tessera.llm.components import connected_components
from tessera.llm.storage import stored
from tessera.llm.words import mix, shingle_hashes, word_hashes

_PACKED = "part int, kind int, owners binary, sizes binary, values binary, weights binary"
_NAMES = ["part", "kind", "owners", "sizes", "values", "weights"]
_DOCUMENT, _SHINGLE = 0, 1
_NO_ID = -(1 << 63)
_BLOCK = 4096
#: Documents packed at a time, bytes of text for a range of shingles, and shingles of a range compared at a time.
#: They bound what a worker holds, however large the corpus is.
_PACK, _RANGE, _SLICE = 250, 64 << 20, 1 << 18


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct shingles of a text, ASCII letters in lower case."""
    return np.unique(shingle_hashes(word_hashes(text.lower()), words))


def _table(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
    columns = zip(*rows) if rows else [[]] * 6
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], names=_NAMES)


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values begin, and their lengths."""
    begin = np.flatnonzero(np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))) if len(sorted_values) else np.zeros(0, np.int64)
    return begin, np.diff(np.append(begin, len(sorted_values)))


def _pack_sets(parts: int, words: int):
    """Documents to packed shingles by hash, each with the node that stands for its set."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in returning_memory(batches):
            for at in range(0, batch.num_rows, _PACK):
                part = batch.slice(at, _PACK)
                sets = [shingle_set(text, words) for text in part.column("text").to_pylist()]
                sizes = np.array([len(x) for x in sets], np.uint32)
                nodes = np.array([int(mix(x[:1] + x.sum(keepdims=True) * np.uint64(3))[0] >> np.uint64(1)) if len(x) else 0 for x in sets], np.int64)
                ids = part.column("id").fill_null(_NO_ID).to_numpy()
                home = nodes % parts
                order = np.argsort(home, kind="stable")
                rows = [(int(home[order[a]]), _DOCUMENT, nodes[w].tobytes(), sizes[w].tobytes(), ids[w].tobytes(), b"")
                        for a, n in zip(*_runs(home[order])) for w in [order[a : a + n]]]
                first = np.unique(nodes, return_index=True)[1]
                shingles = np.concatenate([sets[i] for i in first])
                owner = np.repeat(nodes[first], sizes[first])
                home = ((shingles >> np.uint64(48)) % np.uint64(parts)).astype(np.uint16 if parts < 1 << 16 else np.int64)
                order = np.argsort(home, kind="stable")
                shingles, owner, home = shingles[order], owner[order], home[order]
                for a, n in zip(*_runs(home)):
                    begin, run = _runs(owner[a : a + n])
                    held = shingles[a : a + n]
                    low, high = held.astype(np.uint32), (held >> np.uint64(32)).astype(np.uint8)
                    rows.append((int(home[a]), _SHINGLE, owner[a : a + n][begin].tobytes(), run.astype(np.uint32).tobytes(), low.tobytes(), high.tobytes()))
                yield from _table(rows).to_batches()

    return pack


def _read(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _shared(owner: np.ndarray, shingle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, shingle and number of sets of each shingle that two sets or more have."""
    order = np.argsort(shingle)
    _, run = _runs(shingle[order])
    order = order[np.repeat(run > 1, run)]
    order = order[np.lexsort((owner[order], shingle[order]))]
    shingle, owner = shingle[order], owner[order]
    new = np.concatenate(([True], (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1]))) if len(order) else np.zeros(0, bool)
    shingle, owner = shingle[new], owner[new]
    _, run = _runs(shingle)
    sets = np.repeat(run, run).astype(np.uint32)
    return owner[sets > 1], shingle[sets > 1], sets[sets > 1]


def _share(parts: int):
    """In the task of a range of shingles: send those in two sets or more back to the sets' own tasks."""

    def share(table: pa.Table) -> pa.Table:
        kind = table.column("kind").to_numpy()
        documents, packed = table.filter(pa.array(kind == _DOCUMENT)), table.filter(pa.array(kind == _SHINGLE))
        if not packed.num_rows:
            return documents
        owners, ends = _read(packed, "owners", np.int64), np.cumsum(_read(packed, "sizes", np.uint32), dtype=np.int64)
        low, high = _read(packed, "values", np.uint32), _read(packed, "weights", np.uint8)
        # Equal shingles have equal high bytes, so each slice of these can be compared by itself.
        slices = min(256, -(-len(low) // _SLICE))
        found = []
        for i in range(slices):
            at = np.flatnonzero((high >= -(-256 * i // slices)) & (high < -(-256 * (i + 1) // slices)))
            found.append(_shared(owners[np.searchsorted(ends, at, "right")], low[at].astype(np.int64) | high[at].astype(np.int64) << 32))
        owner, shingle, sets = (np.concatenate(x) for x in zip(*found))
        del found, low, high
        shingle |= int(table.column("part")[0].as_py()) << 40
        order = np.lexsort((owner, owner % parts))
        shingle, owner, sets = shingle[order], owner[order], sets[order]
        rows = []
        for a, n in zip(*_runs(owner % parts)):
            begin, run = _runs(owner[a : a + n])
            rows.append((int(owner[a] % parts), _SHINGLE, owner[a : a + n][begin].tobytes(), run.astype(np.uint32).tobytes(), shingle[a : a + n].tobytes(), sets[a : a + n].tobytes()))
        return pa.concat_tables([documents, _table(rows)])

    return share


def prefix_length(size: int, percent: int) -> int:
    """How many of a set's shingles may miss every similar set, plus one."""
    return size - -(-percent * size // 100) + 1


def _choose(percent: int):
    """In a set's own task: one row per document, and one per node with shared shingles in its prefix."""

    def choose(table: pa.Table) -> pa.Table:
        kind = table.column("kind").to_numpy()
        documents, packed = table.filter(pa.array(kind == _DOCUMENT)), table.filter(pa.array(kind == _SHINGLE))
        node, size, ids = _read(documents, "owners", np.int64), _read(documents, "sizes", np.uint32).astype(np.int64), _read(documents, "values", np.int64)
        known, first = np.unique(node, return_index=True)
        owner = np.repeat(_read(packed, "owners", np.int64), _read(packed, "sizes", np.uint32))
        shingle, sets = _read(packed, "values", np.int64), _read(packed, "weights", np.uint32)
        order = np.lexsort((shingle, sets, owner))
        owner, shingle = owner[order], shingle[order]
        nodes, sizes, shared, prefixes = [], [], [], []
        for a, n in zip(*_runs(owner)):
            of = int(size[first[np.searchsorted(known, owner[a])]])
            meets = prefix_length(of, percent) - (of - int(n))
            if meets > 0:
                nodes.append(int(owner[a]))
                sizes.append(of)
                shared.append(shingle[a : a + n].tobytes())
                prefixes.append(shingle[a : a + meets].tolist())
        empty = [None] * len(node)
        return pa.table({
            "id": pa.array(np.concatenate((ids, np.zeros(len(nodes), np.int64))), mask=np.concatenate((ids == _NO_ID, np.ones(len(nodes), bool)))),
            "node": pa.array(np.concatenate((node, np.array(nodes, np.int64)))),
            "size": pa.array(np.concatenate((size, np.array(sizes, np.int64)))),
            "shared": pa.array(empty + shared, pa.binary()),
            "prefix": pa.array(empty + prefixes, pa.list_(pa.int64())),
        })

    return choose


def link_sets(sizes: np.ndarray, shared: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> np.ndarray:
    """The component of each set, as the position of its first member, by exact comparison.

    ``shared`` holds each set's shingles that other sets have too, rarest first;
    ``sizes`` counts all of them. With ``side``, only sets of different sides are compared.
    """
    count = len(sizes)
    held = np.array([len(x) for x in shared])
    ends = np.cumsum(held)
    _, place = np.unique(np.concatenate(shared), return_inverse=True)
    own = [place[a - n : a] for a, n in zip(ends, held)]
    plain = np.array([prefix_length(int(n), percent) for n in sizes]) - (sizes - held)
    often = np.bincount(np.concatenate([x[: max(p, 0)] for x, p in zip(own, plain)]), minlength=int(place.max()) + 1)
    # A small set may share fewer shingles than that with a similar one.
    overlap = [-(-percent * int(n) // 100) for n in sizes]
    wanted = np.array([min(8, o, 1 + int(often[x[: max(p, 0)]].sum()).bit_length() // 2) for x, p, o in zip(own, plain, overlap)])
    prefix = [x[: max(p + w - 1, 0)] for x, p, w in zip(own, plain, wanted)]
    member = np.repeat(np.arange(count), [len(x) for x in prefix])
    flat = np.concatenate(prefix)
    order = np.argsort(flat, kind="stable")
    member = member[order]
    begin = np.searchsorted(flat[order], np.arange(int(place.max()) + 2))
    component, mark = np.arange(count), np.zeros(int(place.max()) + 1, bool)
    for i in range(count):
        if not len(prefix[i]):
            continue
        meets = np.bincount(np.concatenate([member[begin[s] : begin[s + 1]] for s in prefix[i].tolist()]), minlength=count)[:i]
        fits = (meets >= np.minimum(wanted[:i], wanted[i])) & (100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i]))
        if side is not None:
            fits &= side[:i] != side[i]
        mark[own[i]] = True
        others = np.flatnonzero(fits & (component[:i] != component[i]))
        while len(others):
            now, others = others[:64], others[64:]
            both = np.add.reduceat(mark[np.concatenate([own[j] for j in now])].astype(np.int64), np.cumsum(held[now]) - held[now])
            for j in now[100 * both >= percent * (sizes[now] + sizes[i] - both)]:
                a, b = sorted((component[i], component[j]))
                component[component == b] = a
            others = others[component[others] != component[i]]
        mark[own[i]] = False
    return component


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        group, left, right = (table.column(c).to_numpy() for c in ("group", "left", "right"))
        block, node, size = (table.column(c).to_numpy() for c in ("block", "node", "size"))
        shared = [np.frombuffer(x, np.int64) for x in table.column("shared").to_pylist()]
        order = np.lexsort((node, right, left, group))
        cuts = np.flatnonzero(np.diff(group[order]) | np.diff(left[order]) | np.diff(right[order])) + 1
        found = []
        for rows in np.split(order, cuts):
            if len(rows) > 1:
                apart = left[rows[0]] != right[rows[0]]
                component = link_sets(size[rows], [shared[i] for i in rows], percent, block[rows] if apart else None)
                found += [(node[rows[i]], node[rows[c]]) for i, c in enumerate(component.tolist()) if i != c]
        return pa.table({"a": pa.array([int(x) for x, _ in found], pa.int64()), "b": pa.array([int(x) for _, x in found], pa.int64())})

    return compare


def join_similar(docs: DataFrame, percent: int = 85, words: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's ``id_column`` (long), n_shingles and component_id, the least id that links lead to.

    Two documents link when their distinct ``words``-word shingles have an
    intersection of at least ``percent`` hundredths of their union. A text with
    fewer words is one shingle; null and empty texts have none and stand
    alone. A row without an id takes part but lends no id to its component. Groups of candidates are compared in blocks of bounded size.
    """
    use_short_batches(docs.sparkSession)
    # Each range of shingles names every set it meets, so fewer ranges than partitions send less; a large corpus needs more of them.
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2, -(-size // _RANGE))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    packed = rows.mapInArrow(_pack_sets(parts, words), _PACKED)
    shared = packed.groupBy("part").applyInArrow(_share(parts), _PACKED)
    chosen = shared.groupBy("part").applyInArrow(_choose(percent), "id long, node long, size long, shared binary, prefix array<long>")
    chosen = stored(chosen, "shingle-sets")

    nodes = chosen.where("prefix IS NOT NULL")
    meets = nodes.select("node", F.explode("prefix").alias("shingle"))
    least = meets.groupBy("shingle").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(meets.join(least, "shingle").select("node", "least").where("node <> least").distinct())

    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    pairs = F.expr("transform(sequence(0, blocks - 1), other -> struct(least(block, other) AS left, greatest(block, other) AS right))")
    dealt = (
        nodes.join(groups, "node").join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .select(F.col("component").alias("group"), "block", "node", "size", "shared", F.explode(pairs).alias("pair"))
        .select("group", "pair.left", "pair.right", "block", "node", "size", "shared")
        .withColumn("deal", F.pmod(F.xxhash64("group", "left", "right"), F.lit(4 * parts)))
    )
    links = dealt.groupBy("deal").applyInArrow(_compare(percent), "a long, b long")
    linked = connected_components(links)

    documents = chosen.where("prefix IS NULL").select("id", "node", "size").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = documents.where("size > 0").groupBy("component").agg(F.min("id").alias("component_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return documents.join(named, "component", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("component_id", "id")).otherwise(F.col("id")).alias("component_id"),
    )

"""The prefix trie on small made-up conversations, compared with a dictionary of all prefixes."""

import hashlib
import random

import pytest

from tessera.llm.conversation_trie import build_trie, summarise_turns


def expected(conversations):
    """Every prefix with its figures, from {conv_id: [(role, text), ...]}."""
    members = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    rows = set()
    for prefix, keys in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = {p for p in below if len(p) == len(prefix) + 1}
        leaves = sum(not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below) for p in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(k) for k in sorted(keys) if len(conversations[k]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        rows.add((min(keys), len(prefix), parent, len(keys), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed, size):
    """Conversations that branch at random, some equal, some a prefix of others."""
    pick, out = random.Random(seed), {}
    for key in pick.sample(range(-50, 10 * size), size):
        begin = list(out[pick.choice(list(out))]) if out and pick.random() < 0.8 else []
        out[key] = begin[: pick.randint(0, len(begin))] + [(pick.choice(["user", ""]), pick.choice("aéb")) for _ in range(pick.choice([0, 0, 1, 3]))]
    return out


def turn_rows(conversations):
    return [(k, i, role, text) for k, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def found(frame):
    rows = [tuple(r) for r in frame.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize("block, ranges", [(2, 2), (7, 3), (20_000, 64)])
def test_nodes_match_all_prefixes(spark, block, ranges):
    for seed in range(3):
        conversations = {k: t for k, t in made_up(seed, 120).items() if t}
        rows = turn_rows(conversations)
        random.Random(seed).shuffle(rows)
        assert found(build_trie(summarise_turns(spark.createDataFrame(rows, SCHEMA)), block, ranges)) == expected(conversations)


def test_conversations_without_turns_end_at_the_root(spark):
    given = spark.createDataFrame([(3, []), (5, [("0" * 32, 7)]), (1, [])], "conv_id long, turns array<struct<digest:string,size:long>>")
    root, child = sorted(found(build_trie(given)), key=lambda r: r[1])
    assert root == (1, 0, None, 3, 1, 1, 0, hashlib.sha256(b"1,3").hexdigest())
    assert child == (5, 1, 1, 1, 0, 1, 0, hashlib.sha256(b"5").hexdigest())


def test_odd_turns(spark):
    long = "word " * 100_000
    rows = [(1, None, None, None), (1, 0, "user", long), (2, None, "", ""), (2, 4, "user", long), (None, 0, "user", "lost"), (3, 0, "u", "serx"), (4, 0, "us", "erx")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", path string, count long")
    assert found(build_trie(summarise_turns(frame))) == expected({1: [("", ""), ("user", long)], 2: [("", ""), ("user", long)], 3: [("u", "serx")], 4: [("us", "erx")]})
    assert build_trie(summarise_turns(spark.createDataFrame([], SCHEMA))).count() == 0

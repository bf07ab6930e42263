"""Equal texts on small made-up tables, compared with a grouping in plain Python."""

import hashlib
import random

import numpy as np
import pytest

from tessera.llm import jobs
from tessera.llm.exact_dedup import find_copies, golomb_decode, golomb_encode

BLANKS = dict.fromkeys(map(ord, " \t\n\v\f\r"))


def expected(rows):
    """id, keep_id, group_size, kept and digest of each row, and how many of each are kept."""
    groups = {}
    for key, text in rows:
        groups.setdefault((text or "").translate(BLANKS), []).append((-len(text or ""), key is None, key or 0))
    out = []
    for plain, members in groups.items():
        _, missing, keep = min(members)
        left = 1
        for length, no_id, key in sorted(members):
            best = left and (length, no_id, key) == min(members)
            left -= bool(best)
            out.append((None if no_id else key, None if missing else keep, len(members), bool(best), hashlib.sha256(plain.encode()).hexdigest()))
    return sorted(out, key=str)


def found(frame):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in frame.collect()), key=str)


@pytest.mark.parametrize("spare_bits", [-5, 8])
def test_copies_match_a_direct_grouping(spark, spare_bits):
    pick = random.Random(4)
    texts = [None, "", " \r\n", "a b", "ab", "a\tb ", "a b", "é\U0001F600", "x" * 200_000, "x " * 200_000, *("same text " * 3 for _ in range(300)), *(f"text {i}" for i in range(200))]
    rows = [(i - 20, t) for i, t in enumerate(texts)]
    rows += [(None, "a b"), (None, "only without id"), (None, "only without id"), (7, "twice"), (7, "twice"), (-(1 << 63), "twice"), ((1 << 63) - 1, "a  b")]
    pick.shuffle(rows)
    frame = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in rows], "doc_id long, text string, chars long, row long, digest string").repartition(7)
    assert found(find_copies(frame, spare_bits=spare_bits)) == expected(rows)


def test_an_empty_table_has_no_copies(spark):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_gaps_survive_coding():
    gaps = np.random.default_rng(1).integers(0, 1 << 20, 5000) * (np.arange(5000) % 3 > 0)
    for shift in (12, 19, 25):
        assert (golomb_decode(golomb_encode(gaps, shift), len(gaps), shift) == gaps).all()


def test_documents_name_the_row_that_stays(spark, sf0001):
    rows = jobs.table(spark, sf0001, "documents").select("doc_id", "text").collect()
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in jobs.equal_documents(spark, sf0001).collect()]
    assert sorted(got, key=str) == expected([tuple(r) for r in rows])

"""Phrases of small made-up texts, compared with a direct count of all runs of words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import phrases
from tessera.llm.phrases import Permutation, mine_phrases, pack_filter, read_filter


def expected(rows, least, longest, top, cover):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    candidates = {k[1:]: n for k, n in counts.items()}, {k: n for k, n in counts.items() if len(k) > 2 and n >= least}
    longer = Counter()
    for (lang, *words), n in candidates[1].items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                part = (lang, *words[i : i + size])
                longer[part] = max(longer[part], n)
    out = []
    for key, a in candidates[1].items():
        lang, *words = key
        cuts = [(2_000_000 * a // (counts[(lang, *words[:k])] + counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        if 100 * longer[key] < cover * a:
            out.append((lang, -score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    ranked, place = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return ranked


def made_up(size):
    pick = random.Random(3)
    words = ["the", "The", "a", "new", "york", "city", "é", "EÉ", "\x1cx", "\xa0", "中文", "rare%d", "of", "to", ".", ",", "\n", "\t", "!"]
    weights = [9, 3, 9, 5, 5, 4, 2, 1, 1, 1, 2, 2, 9, 9, 3, 3, 1, 1, 1]
    texts = [" ".join(pick.choices(words, weights, k=pick.randint(0, 60))).replace("%d", str(pick.randint(0, 99))) for _ in range(size)]
    return [*((pick.choice(["en", "de", None]), t) for t in texts), ("en", None), ("fr", ""), ("xx", "new york " * 50_000), ("und", "new york")]


@pytest.mark.parametrize("top, cover", [(2000, 80), (7, 100)])
def test_phrases_match_a_direct_count(spark, top, cover):
    rows = made_up(600)
    frame = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "lang string, text string, n long, word string, key long").repartition(5)
    got = mine_phrases(frame, least=5, top=top, cover=cover)
    assert sorted(map(tuple, got.collect())) == expected(rows, 5, 4, top, cover)


def test_words_with_one_key_get_others(spark, monkeypatch):
    rows, asked = made_up(80), []
    monkeypatch.setattr(phrases, "_clash", lambda words, least: asked.append(1) or len(asked) == 1)
    assert sorted(map(tuple, mine_phrases(spark.createDataFrame(rows, "lang string, text string"), least=3).collect())) == expected(rows, 3, 4, 2000, 80)
    assert len(asked) == 2


def test_an_empty_table_has_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert mine_phrases(spark.createDataFrame([("en", "few words here")], "lang string, text string")).count() == 0


@pytest.mark.parametrize("width", [1, 2, 9, 40, 63, 64])
def test_filters_lose_nothing(width):
    values = np.random.default_rng(2).integers(0, 1 << width, 3000, np.uint64, endpoint=False) if width < 64 else np.random.default_rng(2).integers(0, np.iinfo(np.uint64).max, 3000, np.uint64)
    keys, counts = np.unique(values, return_counts=True)
    counts = counts * np.where(np.arange(len(counts)) % 7, 1, 1000)
    spread = Permutation(width).apply(keys)
    assert len(np.unique(spread)) == len(keys) and (Permutation(width).undo(spread) == keys).all()
    read = read_filter(len(keys), *pack_filter(keys, counts, width), width)
    assert (read[0] == keys).all() and (read[1] == counts).all()


def test_large_tables_are_split_into_ranges(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_OWNED", 8)
    rows = made_up(200)
    assert sorted(map(tuple, mine_phrases(spark.createDataFrame(rows, "lang string, text string"), least=4).collect())) == expected(rows, 4, 4, 2000, 80)

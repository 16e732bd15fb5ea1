"""Benchmark overlap against a search for every window of every item."""

from __future__ import annotations

import random
import re

from helpers import lower_ascii

from valora.llm.decontamination import benchmark_overlap


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))


def brute_force(docs, items, window):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for j in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[j : j + window]), set()).add(item)
    result = []
    for i, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(words) - size + 1):
                if own := windows.get(tuple(words[j : j + size])):
                    hit |= set(range(j, j + size))
                    found |= own
        result.append((i, len(words), len(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(result, key=str)


def test_hits_equal_a_search_for_every_window(spark):
    rng = random.Random(7)
    text = lambda n, of: [f"{rng.choice('abcé')}{rng.randrange(of)}" for _ in range(n)]
    items = [(i, text(n, 30)) for i, n in enumerate([0, 1, 2, 4, 5, 6, 9, 10, 11, 30, 80, 80])] + [(None, text(40, 30)), (12, ["Same"] * 25)]
    docs = []
    for i in range(150):
        words = text(rng.choice((0, 3, 40, 200)), 30)
        for _ in range(rng.randrange(4)):
            own = rng.choice(items)[1]
            a = rng.randrange(len(own) + 1)
            at = rng.randrange(len(words) + 1)
            words[at:at] = own[a : a + rng.choice((3, 9, 10, 11, 25, 60))]
        docs.append((i, rng.choice((" ", ", ", "\n")).join(words).upper()))
    docs += [(900, None), (901, ""), (902, "same " * 12), (None, "same " * 12), (902, "same " * 9)]
    items = [(i, " ".join(w)) for i, w in items] + [(77, None), (12, "Same " * 25)]
    got = benchmark_overlap(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, seed int").repartition(4),
                            spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(((r.id, r.n_words, r.n_hit, r["items"]) for r in got.collect()), key=str) == brute_force(docs, items, 10)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in benchmark_overlap(docs, items).collect()] == [(2, 0)]
    assert benchmark_overlap(docs.limit(0), items).count() == 0

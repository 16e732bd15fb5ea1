"""Repeated passages against a search for every window of 50 words."""

from __future__ import annotations

import random
from collections import defaultdict

from valora.llm.repeats import repeated_passages


def brute_force(docs, least):
    seen = defaultdict(set)
    for i, words in docs.items():
        for j in range(len(words) - least + 1):
            seen[tuple(words[j : j + least])].add(i)
    spans = {}
    for i, words in docs.items():
        marks = [set(), set()]
        for j in range(len(words) - least + 1):
            owners = seen[tuple(words[j : j + least])]
            if len(owners) > 1:
                marks[0] |= set(range(j, j + least))
                if min(owners) < i:
                    marks[1] |= set(range(j, j + least))
        if marks[0]:
            spans[i] = marks
    return spans


def covered(spans):
    return {p for s in spans for p in range(s["start"], s["end"])}


def test_passages_equal_those_of_a_search_for_all_windows(spark):
    rng, words = random.Random(4), lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passages, docs = [words(n) for n in (49, 50, 51, 60, 120, 300)], {}
    for i in range(200):
        docs[i] = words(rng.randrange(150))
        for p in rng.sample(passages, rng.randrange(3)):
            docs[i] += p + words(rng.randrange(1, 40))
    docs[300] = passages[3] + words(9) + passages[3]  # twice in one text
    docs[301] = ["same"] * 400
    docs[302] = words(200)
    docs[302] += docs[302]  # repeats itself only
    docs[303], docs[304] = [], words(80)
    rows = [(i, " ".join(w).upper(), "x") for i, w in docs.items()] + [(305, None, "x"), (None, " ".join(docs[7]), "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lead string").repartition(6)
    got = {r.id: [covered(r.spans), covered(r.later_spans)] for r in repeated_passages(frame).collect()}
    assert got == brute_force(docs, 50)


def test_longer_passages_around_a_frequent_phrase_are_found(spark):
    rng, docs = random.Random(5), {}
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    phrases = [words(n) for n in (33, 40, 48)]
    longer = [words(a) + p + words(b) for p in phrases for a, b in ((10, 10), (17, 3), (0, 18), (25, 40))]
    for i in range(150):
        docs[i] = words(20)
        for p in rng.sample(phrases, 2) + rng.sample(longer, rng.randrange(3)):
            docs[i] += p + words(rng.randrange(1, 30))
    alone = words(40)  # twice in two texts, with the same surroundings only once
    around = words(10) + alone + words(10)
    docs[200], docs[201] = alone + words(30) + around, words(5) + alone + words(40) + around
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string").repartition(6)
    got = {r.id: [covered(r.spans), covered(r.later_spans)] for r in repeated_passages(frame).collect()}
    assert got == brute_force(docs, 50)


def test_all_copies_of_a_frequent_passage_are_found(spark):
    rng = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(70))
    rows = [(i, f"{' '.join(str(rng.random()) for _ in range(30))} {passage if i % 3 == 0 else ''}") for i in range(3000)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(9)).collect()
    assert {r.id: r.repeated_words for r in got} == {i: 70 for i in range(0, 3000, 3)}
    assert [r.id for r in got if not r.later_spans] == [0]
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_phrase_repeated_very_often(spark):
    # Made-up texts: the same phrase 40,000 times, and twice in another document.
    phrase = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"{phrase} " * 40_000), (2, f"start {phrase} {phrase} end")], "doc_id long, text string")
    assert {r.id: r.repeated_words for r in repeated_passages(docs).collect()}[2] == 80

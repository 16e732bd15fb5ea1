"""Near-duplicate grouping against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
from helpers import components, lower_ascii

from valora.llm.near_duplicates import _other_pivots, near_duplicates
from valora.llm.signatures import super_minhash
from valora.llm.words import mix


def brute_force(rows, shingle, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
        sets[i] = {tuple(words[j : j + shingle]) for j in range(max(1, len(words) - shingle + 1))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    least = components(sets, links)
    return {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}


def edited(rng, words, share):
    return [rng.choice("uvwxyz") + str(rng.randrange(99)) if rng.random() < share else w for w in words]


def test_components_equal_those_of_all_pairs(spark):
    rng, rows = random.Random(3), []
    for _ in range(25):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice((12, 60, 300)))]
        rows += [" ".join(edited(rng, base, rng.choice((0, 0.01, 0.03, 0.06, 0.1)))) for _ in range(12)]
    rows += ["", None, " \n", "one", "One", "two words", "word " * 3000, "word " * 20, "é è", "É è"]
    rows = list(enumerate(rows, 100))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string").repartition(5)
    for shingle in (2, 5):
        got = {r[0]: tuple(r[1:]) for r in near_duplicates(docs, shingle=shingle).collect()}
        assert got == brute_force(rows, shingle, 80)


def test_cut_copies_meet_copies_with_another_ending(spark):
    rows = []
    for f in range(40):
        base = [f"b{f}.{i}" for i in range(1001)]
        rows += [base, *(base[:-1] + [f"end{i}"] for i in range(3)), base[:816], base[:881] + [f"n{f}.{i}" for i in range(120)]]
    rows = [(i, " ".join(words)) for i, words in enumerate(rows)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), shingle=2).collect()
    assert {r.id: r.component_id for r in got} == {i: i - i % 6 for i, _ in rows}


def test_nodes_meet_all_pivots_in_other_components(spark):
    near = spark.createDataFrame([(1, [(3, 5), (4, 6), (9, 7)]), (2, [(3, 5)])], "a long, pivots array<struct<apart:long,b:long>>")
    found = spark.createDataFrame([(1, 1), (5, 1), (7, 1)], "id long, component long")
    assert [tuple(r) for r in _other_pivots(near, found).collect()] == [(1, 6)]


def test_empty_table_and_rows_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f")], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=str)
    assert got == [(4, 2, 4, True), (4, 2, 4, True), (9, 2, 4, False), (None, 2, None, True)]


def test_signatures_estimate_similarity_without_bias():
    rng, errors = np.random.default_rng(1), []
    for size in (5, 40, 400):
        for _ in range(40):
            items = mix(rng.integers(0, 2**63, size).astype(np.uint64))
            a, b = items[: int(size * 0.9)], items[int(size * 0.1) :]
            s = super_minhash(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), 211)
            errors.append((s[0] == s[1]).mean() - len(np.intersect1d(a, b)) / size)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.03

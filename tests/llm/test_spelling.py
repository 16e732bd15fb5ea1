"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from valora.llm.spelling import letter_runs, spelling_variants

from helpers import lower_ascii


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(words, letters, least, times):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= letters and n >= least}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= times * counts[w] else None
    result = []
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        result.append((w, n, len(near[w]), forms[w], counts.get(forms[w]), root))
    return sorted(result)


@pytest.mark.parametrize("most", [1000, 3])
@pytest.mark.parametrize("letters", [1, 4, 7])
def test_variants_equal_those_of_all_pairs(spark, letters, most):
    rng = random.Random(8)
    # Made-up words: few letters, so that many are near, with repeated letters and a long shared beginning.
    words = [None, "", "a", "b", "é" * 300, "é" * 301, "é" * 299 + "e"]
    for _ in range(350):
        base = rng.choice(("", "", "aaaa", "common")) + "".join(rng.choice("abé") for _ in range(rng.randrange(1, 9)))
        words += [base] * rng.choice((1, 1, 2, 4, 40))
    words += ["aabbaab"] * 900 + words[:100]
    table = spark.createDataFrame([(w, 1, 2) for w in words], "word string, count int, size int").repartition(4)
    found = spelling_variants(table, least_letters=letters, times=3, most_in_group=most).select("word", "count", "n_near", "form", "form_count", "root")
    assert sorted(map(tuple, found.collect())) == brute_force(words, letters, 2, 3)


def test_empty_tables_and_letter_runs(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    texts = [None, "", "short", "Straße-ABCDEFG ÀBCDEFGH 1234567 abcdefg9hijklmnop", "ÿ" * 7 + "Ā" + "x" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = [(i, lower_ascii(w)) for i, t in enumerate(texts) for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7]
    assert sorted(map(tuple, letter_runs(docs).collect())) == sorted(expected)

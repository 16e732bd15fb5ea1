"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from valora.llm import collocations as module
from valora.llm.collocations import collocations

from helpers import lower_ascii


def brute_force(rows, least, top):
    counts, words = Counter(), Counter()
    for language, text in rows:
        language = "und" if language is None else language
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower_ascii(text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[language] += len(found)
            counts.update((language, *found[i : i + n]) for n in range(1, 5) for i in range(len(found) - n + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    covered = {(p[0], *p[1:][i : i + n]) for p, b in frequent.items() for n in range(2, len(p) - 1) for i in range(len(p) - n) if 100 * b >= 80 * counts[(p[0], *p[1:][i : i + n])]}
    scored = []
    for p, a in frequent.items():
        if p not in covered:
            cuts = [(2000000 * a // (counts[p[: k + 1]] + counts[(p[0], *p[k + 1 :])]), k) for k in range(1, len(p) - 1)]
            score, k = min(cuts)
            scored.append((p[0], -score, -a, " ".join(p[1:]).encode(), counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]))
    ranks, result = Counter(), []
    for language, score, a, phrase, left, right in sorted(scored):
        ranks[language] += 1
        if ranks[language] <= top:
            result.append((language, ranks[language], phrase.decode(), -a, left, right, words[language], -score))
    return result


def made_up_rows():
    rng = random.Random(4)
    word = lambda few: rng.choice(("A", "the", "é", "ß", "x|y", " ")) + str(rng.randrange(few))
    rows = [(None, None), ("en", ""), ("en", " .,"), ("", "a b"), ("und", "Of the. Of the"), ("fr", "a b c d " * 5000)]
    rows += [(rng.choice(("en", "en", "fr", None)), "".join(word(rng.choice((1, 3, 9))) + rng.choice((" ", " ", " ", "\t ", ", ", "\n")) for _ in range(rng.randrange(90)))) for _ in range(400)]
    return rows + rows[:50]


@pytest.mark.parametrize("least, top", [(1, 10_000), (5, 7)])
def test_phrases_equal_those_of_a_plain_count(spark, least, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, count int, phrase string").repartition(5)
    assert sorted(map(tuple, collocations(docs, least=least, top=top).collect())) == brute_force(rows, least, top)


def test_a_full_filter_and_equal_fingerprints_change_nothing(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    assert sorted(map(tuple, collocations(docs, least=5, filter_bits=15).collect())) == brute_force(rows, 5, 2000)

    languages, texts = zip(*rows, strict=True)
    batch = module.pa.record_batch({"language": [x or "und" for x in languages], "text": list(texts)})

    class Full:
        value = np.full(2**12, 255, np.uint8)

    def counted():
        found = Counter()
        for part in module._phrases(3, Full)([batch]):
            for r in part.to_pylist():
                found[r["language"], r["phrase"]] += r["count"]
        return found

    exact = counted()
    monkeypatch.setattr(module, "mix", lambda h: h % np.uint64(50))  # nearly all fingerprints collide
    assert counted() == exact


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0

"""Line cleaning against a plain count of its statistics, and its rules line by line."""

from __future__ import annotations

import random
import re
from collections import Counter

from valora.llm.line_cleaning import clean_lines

_WORD = r"[^\x20\x09-\x0D]+"


def brute_force(text):
    text = text or ""
    words = re.findall(_WORD, text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(_WORD, line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "a a a a", " x y é😀", "x\x0by\x0cz", "one\r\ntwo\r\none\r\n", "of the " * 30_000]
    for _ in range(300):
        few = rng.choice((2, 5, 40, 3000))
        texts.append("".join(rng.choice(("w", "é", "W#", "😀")) + str(rng.randrange(few)) + rng.choice((" ", " ", "  ", "\n", "\t", "\n\n")) for _ in range(rng.randrange(150))))
    rows = [(i % 7 if i % 5 else None, t, 1, "x") for i, t in enumerate(texts)] * 2  # ids and rows that repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, lines int, found string").repartition(5)
    found = clean_lines(docs)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in clean_lines(spark.createDataFrame(rows, docs.schema))._jdf.queryExecution().executedPlan().toString()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter((r.id, *(r[n] for n in names)) for r in found.collect()) == Counter((r[0], *brute_force(r[1])) for r in rows)
    assert clean_lines(docs.limit(0)).count() == 0


def test_lines_that_fail_a_rule_go_and_the_others_stay_as_they_are(spark):
    prose = " ".join(f"Number{i} comes before number{i + 1}." for i in range(20))
    menu, notice, marks = "Home | News | Sport | About us", "Read our Privacy Policy.", "$$$ *** buy!!! now!!! ###"
    endless = " ".join(f"word{i}" for i in range(30))
    text = "\n".join(["A heading", "", menu, f"  {prose}", notice, marks, endless, "«Fin.»"])
    docs = spark.createDataFrame([(1, text), (2, f"{prose[:300]}\n" + f"{menu}\n" * 30), (3, prose)], "doc_id long, text string")
    mixed, mostly_menu, clean = sorted(clean_lines(docs).collect())
    assert mixed.text == "\n".join(["A heading", "", f"  {prose}", "«Fin.»"]) and mixed.kept
    assert mixed.lost_chars == {"navigation": len(menu), "boilerplate": len(notice), "punctuation": len(marks) + len(endless)}
    assert not mostly_menu.kept and clean.kept and clean.text == prose
    assert sum(clean_lines(docs, boilerplate=[]).where("id = 1").first().lost_chars.values()) == len(menu + marks + endless)

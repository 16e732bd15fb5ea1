"""Exact duplicate groups against a dictionary of texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from valora.llm.exact_duplicates import exact_duplicates


def brute_force(rows, best):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    return sorted((i, best(groups[t or ""]), len(groups[t or ""]), i == best(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("batch", ["3", "10000"])
def test_groups_equal_those_of_a_dictionary(spark, keep, best, batch):
    rng = random.Random(5)
    texts = ["", None, "a", "A", "a ", "é", "x" * 100_000, "x" * 100_000 + "y"] + [f"some longer text that begins alike {i}" for i in range(40)]
    rows = [(i, "hot" if rng.random() < 0.4 else rng.choice(texts)) for i in range(1, 900)]  # one text has a third of all rows
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, lead int").repartition(7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        assert sorted(map(tuple, exact_duplicates(docs, keep=keep).collect())) == brute_force(rows, best)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_empty_table_normalised_text_and_rows_without_id(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a"), (3, "A"), (None, "b"), (5, None), (5, None)], "doc_id long, text string")
    got = sorted((tuple(r)[:4] for r in exact_duplicates(docs, normalised=F.lower("text")).collect()), key=str)
    assert got == [(3, 3, 2, True), (5, 5, 2, True), (5, 5, 2, True), (None, 3, 2, False), (None, None, 1, True)]

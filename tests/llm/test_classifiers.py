"""Held-out accuracy of the toxicity and quality classifiers on invented texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from valora.llm.labelled import labelled_sample
from valora.llm.quality import train_quality, with_statistics


def tables(spark, spoil):
    """Texts of invented words; every fourth is spoilt and has label 1."""
    rng, rows = random.Random(1), []
    for i in range(600):
        words = ["".join(rng.choice(("ka", "lo", "mi", "ter", "an", "sche")) for _ in range(rng.randrange(1, 4))) for _ in range(rng.randrange(5, 120))]
        rows.append((i, " ".join(spoil(rng, words) if i % 4 == 0 else words), int(i % 4 == 0)))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(1000, None, 0.5), (1001, "", 0.5), (None, "x", 0.5)], "doc_id long, text string, score double")
    return docs.repartition(4), spark.createDataFrame([(i, y) for i, _, y in rows] + [(3000, None), (None, 1)], "doc_id long, bad int")


def accuracy(scored, labels):
    held = scored.join(labels, "doc_id").where("doc_id % 5 = 0")
    return held.agg(F.avg(((F.col("score") >= 0.5) == (F.col("bad") == 1)).cast("int"))).first()[0]


def test_quality_rules_find_noisy_texts(spark):
    docs, labels = tables(spark, lambda rng, words: [w + rng.choice(("###", "$$")) for w in words] if rng.random() < 0.5 else [words[0]] * 40)
    model = train_quality(*labelled_sample(docs, labels, "bad", F.expr("doc_id % 5 <> 0"), 300))
    scored = with_statistics(docs, name="s").withColumn("score", model.score("s"))
    assert scored.columns == ["doc_id", "text", "score", "s"] and scored.count() == 603
    assert accuracy(scored, labels) > 0.95
    assert train_quality(*labelled_sample(docs, labels.limit(0), "bad", F.lit(True), 300)).rules == []

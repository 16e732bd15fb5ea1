"""Mixing order: complete, and less than one block from the target at every point of a period."""

from __future__ import annotations

import random
from collections import Counter

from valora.llm.mixing import mix_sources, schedule, tempered_shares


def test_every_prefix_of_a_period_is_within_one_block_of_the_target(spark):
    rng = random.Random(2)
    for shares in ([1], [1, 1], [50, *[1] * 19], [rng.randrange(1, 40) for _ in range(12)]):
        blocks = spark.createDataFrame([(f"s{i}", rng.randrange(1, 200)) for i in range(len(shares))], "source string, blocks long")
        given = spark.createDataFrame([(f"s{i}", s) for i, s in enumerate(shares)], "source string, share int")
        rows = schedule(blocks, given).collect()
        for phase in {r.phase for r in rows}:
            own = sorted((r for r in rows if r.phase == phase), key=lambda r: r.slot)
            total, done = Counter(r.source for r in own), Counter()
            assert [r.slot for r in own] == list(range(own[0].length))
            for t, r in enumerate(own, 1):
                assert r.turn == done[r.source]
                done[r.source] += 1
                assert all(abs(done[s] - t * n / len(own)) < 1 for s, n in total.items())


def test_all_documents_are_kept_and_sources_follow_their_shares(spark):
    rows = [(i, "big" if i % 3 else ("small" if i % 2 else None), i) for i in range(3000)] + [(5, "big", 0), (None, "tiny", 0), (None, "tiny", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, rank int").repartition(6)
    shares = spark.createDataFrame([("big", 2), ("small", 1), ("absent", 9), (None, 1)], "source string, share int")
    mixed = mix_sources(docs, shares, block=4).orderBy("mix_position").collect()
    assert Counter(map(lambda r: tuple(r)[:3], mixed)) == Counter(rows)
    assert len({r.mix_position for r in mixed}) == len(mixed)
    first = [r.source for r in mixed[:1600]]
    for t in range(40, 1600, 4):
        assert abs(first[:t].count("big") - t / 2) <= 8 and abs(first[:t].count("small") - t / 4) <= 8


def test_empty_table_and_tempered_shares(spark):
    docs = spark.createDataFrame([(i, "a" if i < 100 else "b") for i in range(101)], "doc_id long, source string")
    assert {r.source: r.share for r in tempered_shares(docs).collect()} == {"a": 50, "b": 5}
    assert mix_sources(docs.limit(0), tempered_shares(docs)).count() == 0
    assert mix_sources(docs, tempered_shares(docs).limit(0)).count() == 101

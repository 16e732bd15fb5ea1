"""Each stage of the corpus pipeline against a plain version, on tables with missing and repeated ids, and the whole run."""

from __future__ import annotations

import os
import random
import re
import tempfile
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from helpers import components, lower_ascii

# `id`, `kept`, `key` and `n_hit` clash with columns that the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, kept boolean, key int, n_hit int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(30, 60))) for _ in range(25)]
    texts += [t + " one more" for t in texts[:8]] + [texts[3].upper(), "", None, " ", "three short words", "x " * 50_000]
    ids = [None, *range(12)]
    own = [(rng.choice(ids), t, rng.choice(["en", None]), rng.choice(["a", "b", None]), n, "i", False, n, 0) for n, t in enumerate(texts * 2)]
    return own + own[:4]  # repeated rows


def _table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _folder(spark, items):
    folder = tempfile.mkdtemp(prefix="valora-corpus-")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _survivors(got, rows, groups):
    """One row of each group stays, and it has the group's smallest id."""
    first = lambda r: (r[0] is None, r[0] or 0)
    assert not Counter(got) - Counter(rows)
    assert Counter(groups[r[1]] for r in got) == Counter(set(groups.values()))
    for r in got:
        assert first(r) == min(first(o) for o in rows if groups[o[1]] == groups[r[1]])


def test_one_of_equal_texts_stays(spark, rows):
    got = pipeline.drop_exact_copies(spark, _table(spark, rows), "")
    assert got.columns == _table(spark, rows).columns
    _survivors(list(map(tuple, got.collect())), rows, {r[1]: r[1] or "" for r in rows})


def test_one_of_similar_texts_stays(spark, rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    some = [r for r in rows if shingles(r[1])]
    sets = {r[1]: shingles(r[1]) for r in some}
    groups = components(sets, [(a, b) for a in sets for b in sets if a < b and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])])
    got = list(map(tuple, pipeline.drop_near_copies(spark, _table(spark, rows), "").collect()))
    _survivors([r for r in got if r[1] in sets], some, groups)
    assert Counter(r for r in got if r[1] not in sets) == Counter(r for r in rows if r[1] not in sets)  # texts without words


def test_rows_with_benchmark_text_go_and_others_with_their_id_stay(spark, rows):
    item = " ".join(rows[5][1].split()[4:16])
    got = pipeline.drop_benchmark_text(spark, _table(spark, rows), _folder(spark, [("q", item.upper()), (None, None)]))
    assert Counter(map(tuple, got.collect())) == Counter(r for r in rows if item not in lower_ascii(r[1] or ""))


def test_quality_stage_follows_its_labels(spark):
    # Made-up texts for the test: plain sentences are good, rows of marks are not.
    good, bad = "The river runs past a quiet town and its mill. ", "#### $$ %% 0000 || ## "
    rows = [(i, (good if i % 2 else bad) * (3 + i % 5), "en", "a", i, "i", True, i, 1) for i in range(200)] + [(None, good * 4, None, None, 0, None, None, 0, 0)]
    folder = tempfile.mkdtemp(prefix="valora-corpus-")
    spark.createDataFrame([(i, i % 2) for i in range(0, 120)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    got = pipeline.keep_good_quality(spark, _table(spark, rows), folder)
    assert Counter(map(tuple, got.collect())) == Counter(r for r in rows if r[1].startswith(good))


def test_stages_keep_an_empty_table(spark, rows):
    docs, folder = _table(spark, rows).limit(0), _folder(spark, [("q", "a few words")])
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_whole_run_keeps_clean_documents_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = pipeline.run(spark, folder).collect()
    assert 0 < len(got) <= len(docs) and len({r.doc_id for r in got}) == len({r.text for r in got}) == len(got)
    assert all(docs[r.doc_id] == r.text for r in got)

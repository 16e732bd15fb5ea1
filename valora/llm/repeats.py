"""Passages that several documents share, by a sparse suffix array.

Only suffixes at positions that the text itself selects (minimisers) enter the array: of each run of `_WINDOW` starts
the one whose first `_LEAD` words have the least hash. Any passage of `least_words` words has such a position within it,
the same one in every copy. The suffixes are sorted by their leading words, neighbours are compared, and matches are
extended to the left and right as far as the two documents agree.

Where more than two suffixes begin alike and their surroundings differ, the neighbour need not be the one that agrees
the most. There, all windows of `least_words` words around the position are sorted and compared in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valora.llm.stages import equal_first, settle
from valora.llm.words import Words, around, gram_hashes, mix, winnow, word_blocks

_LEAD = 32
_SUFFIX = "lead long, id long, at int, more array<int>, wide long"
_PAIR = ", ".join(f"{c} {t}" for s in ("", "other_") for c, t in ((f"{s}id", "long"), (f"{s}at", "int"), (f"{s}more", "array<int>")))


def repeated_passages(docs: DataFrame, least_words: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the passages of `least_words` words or more (at least 33) that also stand in another document.

    Words are runs of visible characters with A-Z in lower case. Returns one row for each document with such a passage:
    id, repeated_words, spans and later_spans. Spans are sorted arrays of the first word of a passage and the one after
    its last, with those that touch joined; `later_spans` are the ones that a document with a smaller id has too, so
    removing them leaves one copy of every passage. Ids are whole numbers; rows that repeat an id count as one document,
    and rows without an id are left out, as are null and empty texts. Other columns of `docs` are ignored."""
    reach = least_words - _LEAD
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    pairs = _pairs(texts.mapInArrow(_suffixes(least_words), _SUFFIX))

    matches = settle(_runs(pairs, reach + 1).withColumn("match", F.monotonically_increasing_id()))
    ends = matches.select("match", F.lit(False).alias("other"), "id", F.col("first").alias("start"), F.col("last").alias("end")).union(
        matches.select("match", F.lit(True), "other_id", F.col("first") - F.col("shift"), F.col("last") - F.col("shift")))
    asked = ends.groupBy("id").agg(F.collect_list(F.struct("match", "other", "start", "end")).alias("asked"))
    near = texts.join(asked, "id").mapInArrow(
        _surroundings(reach), "id long, match long, other boolean, start int, end int, before array<long>, after array<long>")
    one, two = near.where("not other"), near.where("other").select("match", *(F.col(c).alias(f"other_{c}") for c in ("id", "start", "end", "before", "after")))
    both = one.join(two, "match").withColumns({"left": equal_first("before", "other_before"), "right": equal_first("after", "other_after")})
    both = both.where(F.col("end") - F.col("start") + F.col("left") + F.col("right") >= least_words)
    span = lambda s: F.struct((F.col(f"{s}start") - F.col("left")).alias("start"), (F.col(f"{s}end") + F.col("right")).alias("end"))
    side = lambda s, other: F.struct(F.col(f"{s}id").alias("id"), span(s).alias("span"), (F.col(f"{s}id") > F.col(f"{other}id")).alias("later"))
    found = both.select(F.inline(F.array(side("", "other_"), side("other_", "")))).union(_shared_windows(texts, pairs, least_words))
    found = found.groupBy("id").agg(_joined(F.collect_set("span")).alias("spans"), _joined(F.collect_set(F.when(F.col("later"), F.col("span")))).alias("later_spans"))
    words = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("id", words.alias("repeated_words"), "spans", "later_spans")


def _pairs(suffixes: DataFrame) -> DataFrame:
    """Neighbours among the sorted suffixes that begin alike in different documents. `crowded` tells where a third suffix
    may agree with one of them in more words."""
    order = ["lead", "id", "at"]
    compared = settle(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, f"border boolean, crowded boolean, lead long, {_PAIR}"))
    # The first and last suffix of each range meet their neighbours here: two rows a range.
    along = Window.orderBy("lead", "id", "at")
    borders = compared.where("border").select("crowded", "lead", "id", "at", "more", *(F.lag(c).over(along).alias(f"other_{c}") for c in ("lead", "id", "at", "more")))
    borders = borders.where("lead = other_lead and id <> other_id").drop("other_lead")
    return compared.where("not border").drop("border").unionByName(borders).drop("lead")


def _shared_windows(texts: DataFrame, pairs: DataFrame, least_words: int) -> DataFrame:
    """(id, span, later) for each window of `least_words` words around a crowded place that another document has too."""
    sides = lambda at, more: F.array(*(F.struct(F.col(f"{s}id").alias("id"), at(s).alias("at"), more(s)) for s in ("", "other_")))
    places = lambda s: F.concat(F.array(f"{s}at"), f"{s}more")
    crowded = pairs.where("crowded").select(F.inline(sides(places, lambda s: F.lit(0).alias("none"))))
    crowded = crowded.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("places"))
    same = _pairs(texts.join(crowded, "id").select("id", "text", "places").mapInArrow(_windows(least_words), _SUFFIX))
    later = lambda s: (F.col(f"{s}id") > F.least("id", "other_id")).alias("later")
    found = same.select(F.inline(sides(places, later))).select("id", F.explode("at").alias("at"), "later")
    return found.select("id", F.struct(F.col("at").alias("start"), (F.col("at") + least_words).alias("end")).alias("span"), "later").distinct()


def _suffixes(least_words: int):
    """The selected suffixes of each text. `wide` is a hash of all words that a passage of `least_words` words around the
    leading ones can reach, or 0 where the text ends before."""
    reach = least_words - _LEAD

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in word_blocks(batch["text"]):
                at, lead = winnow(words, _LEAD, reach + 1)
                text = np.searchsorted(words.first, at, "right") - 1
                grams, wide = gram_hashes(words.hashes, least_words), np.zeros(len(at), np.uint64)
                inside = (at - reach >= words.first[text]) & (at + least_words <= words.first[text + 1])
                wide[inside] = mix(mix(grams[at[inside] - reach]) + grams[at[inside]])
                yield _by_lead(batch["id"].slice(first), words, at, lead, wide)

    return suffixes


def _windows(least_words: int):
    """All windows of `least_words` words that contain the leading words at one of the `places`."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in word_blocks(batch["text"]):
                lists = batch["places"].slice(first, len(words.counts))
                text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                at = (words.first[text] + lists.flatten().to_numpy())[:, None] - np.arange(least_words - _LEAD + 1)
                at = np.unique(at[(at >= words.first[text][:, None]) & (at + least_words <= words.first[text + 1][:, None])])
                yield _by_lead(batch["id"].slice(first), words, at, gram_hashes(words.hashes, least_words)[at], np.zeros(len(at), np.uint64))

    return windows


def _by_lead(ids: pa.Array, words: Words, at: np.ndarray, lead: np.ndarray, wide: np.ndarray) -> pa.RecordBatch:
    """Suffixes of a text with the same leading words as one row with all their places."""
    text = np.searchsorted(words.first, at, "right") - 1
    order = np.lexsort((at, lead, text))
    at, lead, text, wide = at[order], lead[order], text[order], wide[order]
    new = np.ones(len(at), bool)
    new[1:] = (lead[1:] != lead[:-1]) | (text[1:] != text[:-1])
    place, starts = (at - words.first[text]).astype(np.int32), np.flatnonzero(new)
    before = np.append(starts - np.arange(len(starts)), len(at) - len(starts))
    return pa.record_batch({
        "lead": pa.array(lead[new].view(np.int64)), "id": ids.take(pa.array(text[new])), "at": pa.array(place[new]),
        "more": pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(place[~new])), "wide": pa.array(wide[new].view(np.int64))})


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbours in a sorted range that begin alike in different documents, and the range's first and last
    suffix."""
    names = ["id", "at", "more"]
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is None:
            yield _border(batch.slice(0, 1))
        else:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        lead, ids = batch["lead"].to_numpy(), batch["id"].to_numpy()
        alike = lead[1:] == lead[:-1]
        at = np.flatnonzero(alike & (ids[1:] != ids[:-1]))
        # What lies beyond the batch isn't known here and counts as a third suffix.
        third = np.append(True, alike[:-1]) | np.append(alike[1:], True) if len(alike) else alike
        wide, several = batch["wide"].to_numpy(), batch["more"].value_lengths().to_numpy() > 0
        differ = (wide[1:] == 0) | (wide[1:] != wide[:-1]) | several[1:] | several[:-1]
        crowded = third & differ | several[1:] & several[:-1]
        own, other = batch.take(pa.array(at + 1)), batch.take(pa.array(at))
        yield pa.record_batch([pa.array(np.zeros(len(at), bool)), pa.array(crowded[at]), own["lead"], *(own[c] for c in names), *(other[c] for c in names)],
                              ["border", "crowded", "lead", *names, *(f"other_{c}" for c in names)])
        last = batch.slice(batch.num_rows - 1)
    if last is not None:
        yield _border(last)


def _border(row: pa.RecordBatch) -> pa.RecordBatch:
    own = {c: row[c] for c in ("lead", "id", "at", "more")}
    return pa.record_batch({"border": pa.array([True]), "crowded": pa.array([True]), **own, **{f"other_{c}": pa.nulls(1, own[c].type) for c in ("id", "at", "more")}})


def _runs(pairs: DataFrame, window: int) -> DataFrame:
    """Join matches that follow each other at the same distance between two documents, as (id, other_id, shift, first,
    last). Within a shared passage, selected positions are at most `window` words apart."""
    own = F.concat(F.array("at"), "more")
    places = F.concat(F.transform(own, lambda a: F.struct(a.alias("at"), (a - F.col("other_at")).alias("shift"))),
                      F.transform("other_more", lambda b: F.struct(F.col("at").alias("at"), (F.col("at") - b).alias("shift"))))
    rows = pairs.select("id", "other_id", F.inline(places))
    along = Window.partitionBy("id", "other_id", "shift").orderBy("at")
    rows = rows.withColumn("new", F.coalesce(F.col("at") - F.lag("at").over(along) > window, F.lit(True)).cast("int"))
    rows = rows.withColumn("run", F.sum("new").over(along))
    return rows.groupBy("id", "other_id", "shift", "run").agg(F.min("at").alias("first"), (F.max("at") + _LEAD).alias("last")).drop("run")


def _surroundings(reach: int):
    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in word_blocks(batch["text"]):
                n = len(words.counts)
                lists = batch["asked"].slice(first, n)
                asked = lists.flatten()
                text = np.repeat(np.arange(n), lists.value_lengths().to_numpy())
                start, end = (asked.field(c).to_numpy() for c in ("start", "end"))
                inside = end <= words.counts[text]  # not so only where rows repeat an id with other texts
                asked, text, start, end = asked.filter(pa.array(inside)), text[inside], start[inside], end[inside]
                outside = asked.field("other").to_numpy(zero_copy_only=False)  # the ends of two texts aren't equal words
                before, after = around(words, words.first[text] + start, end - start, reach, outside)
                yield pa.record_batch({"id": batch["id"].take(pa.array(first + text)), **{c: asked.field(c) for c in ("match", "other", "start", "end")},
                                       "before": before, "after": after})

    return surroundings


def _joined(spans: Column) -> Column:
    """Sorted spans with those that overlap or touch joined."""
    def add(done: Column, s: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        return F.when(last["end"] >= s["start"], F.concat(
            F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))))).otherwise(F.array_append(done, s))

    return F.aggregate(F.sort_array(spans), F.array().cast("array<struct<start:int,end:int>>"), add)

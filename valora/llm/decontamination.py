"""Benchmark decontamination by winnowing: shared word windows between documents and test items.

Of the grams of a few words, winnowing keeps the least hash in each sliding window. A document and an item that share
`window` words in a row therefore share a kept gram inside them. Kept grams are joined, and each hit is extended word
by word to both sides; it counts if the shared span reaches a whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.llm.stages import equal_first, settle
from valora.llm.words import ALNUM, around, gram_hashes, whole_grams, winnow, word_blocks

_GRAM = 5
_PLACES = 1 << 20


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_column: str = "doc_id", text_column: str = "text",
                      item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Find the words of each document that lie in a window of a benchmark item.

    Words are runs of letters, digits and characters outside ASCII, with A-Z in lower case. A window is `window`
    consecutive words of an item (at least 6); an item of fewer words, but not none, is one window. Returns, for each
    input row: id, n_words, n_hit, spans (array of the first word of a hit and the one after its last; spans may
    overlap) and items (sorted ids, as strings, of the items with a window in the document). A null or empty text has
    no words. Items without an id mark words but aren't listed; repeated items count once. Other columns are
    ignored."""
    items = benchmark.select(F.col(item_id_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    seeds = settle(items.mapInArrow(_item_seeds(window), "item string, seed long, words int, before array<long>, after array<long>"))
    # What the tasks need to know of the benchmark has a fixed greatest size: a bit table and fewer than `window` lengths.
    known = np.zeros(_PLACES, bool)
    known[seeds.select(F.col("seed").bitwiseAND(_PLACES - 1).alias("place")).distinct().toPandas()["place"].to_numpy(np.int64)] = True
    lengths = sorted(r[0] for r in seeds.select("words").distinct().collect())

    texts = docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = settle(texts.mapInArrow(
        _document_seeds(window, lengths, np.packbits(known)),
        f"id {kind}, row long, n_words long, seeds array<struct<seed:long,words:int,at:int,before:array<long>,after:array<long>>>"))

    ours = found.select("row", F.inline("seeds"))
    theirs = seeds.withColumnsRenamed({"before": "item_before", "after": "item_after"})
    whole = F.col("words") == window
    hits = ours.join(theirs, ["seed", "words"]).select(
        "row", "item", "at", whole.alias("extended"), F.when(whole, _GRAM).otherwise(F.col("words")).alias("size"),
        F.when(whole, equal_first("before", "item_before")).otherwise(0).alias("left"),
        F.when(whole, equal_first("after", "item_after")).otherwise(0).alias("right"))
    hits = hits.where(~F.col("extended") | (F.col("left") + F.col("size") + F.col("right") >= window))
    span = F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("size") + F.col("right")).alias("end"))
    hits = hits.groupBy("row").agg(F.sort_array(F.collect_set(span)).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
    return found.join(hits, "row", "left").select(
        "id", "n_words", _covered("spans").alias("n_hit"), F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _covered(spans: str) -> Column:
    """Positions that lie in any of the spans, which are sorted by start."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("to"))
    total = F.aggregate(spans, start, lambda s, x: F.struct(
        (s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["to"]), F.lit(0))).alias("n"), F.greatest(s["to"], x["end"]).alias("to")))
    return F.coalesce(total["n"], F.lit(0))


def _item_seeds(window: int):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in word_blocks(batch["text"], ALNUM):
                long_enough = words.counts >= window
                at, grams = winnow(words, _GRAM, window - _GRAM + 1)
                text = np.searchsorted(words.first, at, "right") - 1
                at, grams, text = at[long_enough[text]], grams[long_enough[text]], text[long_enough[text]]
                short = np.flatnonzero((words.counts > 0) & ~long_enough)
                own = [gram_hashes(words.hashes[words.first[i] : words.first[i + 1]], int(words.counts[i]))[0] for i in short]
                before, after = around(words, np.concatenate([at, words.first[short]]), _GRAM, window - _GRAM, 1)
                yield pa.record_batch({
                    "item": batch["item"].take(pa.array(first + np.concatenate([text, short]))),
                    "seed": pa.array(np.concatenate([grams, np.array(own, np.uint64)]).view(np.int64)),
                    "words": pa.array(np.concatenate([np.full(len(at), window), words.counts[short]]), pa.int32()),
                    "before": before, "after": after})

    return seeds


def _document_seeds(window: int, lengths: list[int], table: np.ndarray):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(table).view(bool)
        for batch in batches:
            for first, words in word_blocks(batch["text"], ALNUM):
                found = []
                for length in lengths:
                    if length == window:
                        at, grams = winnow(words, _GRAM, window - _GRAM + 1)
                    else:
                        at = np.flatnonzero(whole_grams(words, length))
                        grams = gram_hashes(words.hashes, length)[at]
                    hit = known[(grams & np.uint64(_PLACES - 1)).astype(np.int64)]
                    found.append((at[hit], grams[hit], np.full(np.count_nonzero(hit), length)))
                at, grams, length = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(3))
                order = np.argsort(at, kind="stable")
                at, grams, length = at[order], grams[order], length[order]
                before, after = around(words, at, _GRAM, window - _GRAM, 0)
                texts = len(words.counts)
                place = at - words.first[np.searchsorted(words.first, at, "right") - 1]
                fields = {"seed": pa.array(grams.astype(np.uint64).view(np.int64)), "words": pa.array(length, pa.int32()),
                          "at": pa.array(place, pa.int32()), "before": before, "after": after}
                yield pa.record_batch({
                    "id": batch["id"].slice(first, texts), "row": batch["row"].slice(first, texts), "n_words": pa.array(words.counts, pa.int64()),
                    "seeds": pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.first), pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields)))})

    return seeds

"""Collocations: phrases whose words stand together far more often than apart.

Every run of words gets a Rabin-Karp fingerprint from prefix polynomials. Counts of fingerprints, not of texts, are
shuffled to find which may be frequent. Only those are then looked up in the texts again: in each block of texts, all
places with one fingerprint are compared word by word with the first, and what is equal leaves as a phrase with its count.
So neither a collision of fingerprints nor one in the filter changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valora.llm.stages import settle
from valora.llm.words import Words, mix, word_blocks

_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_WORD_BYTES = ~(_BREAKS | np.isin(np.arange(256), list(b" \t")))
_BASE = 0x9E3779B97F4A7C15
_HELD = 500_000
_BLOCK_BYTES = 2 << 20
_SPREAD = 32
#: The bits of a fingerprint that are shuffled to be counted. Phrases that agree in them may pass as frequent together, and
#: are told apart in the texts; the zeros behind take no room once compressed.
_LEADING = ~np.uint64(2**24 - 1)


def collocations(docs: DataFrame, least: int = 30, most_words: int = 4, top: int = 2000, text_column: str = "text", language_column: str = "lang",
                 filter_bits: int = 27) -> DataFrame:
    """The `top` phrases of each language, of two to `most_words` words and `least` occurrences or more.

    Phrases don't cross the marks `.,;:!?` or line ends. Words are what white space leaves of the pieces between, with A-Z
    in lower case. A phrase is cut in two where its parts are bound the least; its score is 2,000,000 times its count by
    the sum of the counts of both parts, rounded down. A phrase goes if a longer frequent one around it has 80% of its
    count or more.

    Returns language, rank (from 1), phrase, count, first_count and rest_count (of the parts), words (all of the
    language) and score. A null language counts as `und`, a null text as empty. Repeated rows count each; other columns
    are ignored.

    `filter_bits` sets the size of the one table that each task gets, 2**filter_bits bits. A corpus that fills it costs
    more shuffling, and gives the same result."""
    texts = docs.select(F.coalesce(F.col(language_column).cast("string"), F.lit("und")).alias("language"), F.col(text_column).alias("text"))
    known = _frequent(texts, (1, 2), least, None, filter_bits)
    for size in range(3, most_words + 1):
        known |= _frequent(texts, (size,), least, known, filter_bits)
    sent = docs.sparkSession.sparkContext.broadcast(known)
    phrases = texts.mapInArrow(_phrases(most_words, sent), "language string, phrase string, count long").groupBy("language", "phrase").agg(F.sum("count").alias("count"))
    phrases = settle(phrases.where((F.col("count") >= least) | (F.col("phrase") == "")))
    ranked = _ranked(_scored(_outermost(phrases.where("phrase <> ''"), least), phrases), top)
    words = phrases.where("phrase = ''").select("language", F.col("count").alias("words"))
    return ranked.join(words, "language").select("language", "rank", "phrase", "count", "first_count", "rest_count", "words", "score")


def _frequent(texts: DataFrame, sizes: tuple[int, ...], least: int, known: np.ndarray | None, bits: int) -> np.ndarray:
    """A table of bits, set for the fingerprints of all phrases of `sizes` words with `least` occurrences. With `known`,
    only phrases count that are in it without their first and without their last word."""
    sent = None if known is None else texts.sparkSession.sparkContext.broadcast(known)
    counted = texts.mapInArrow(_fingerprints(sizes, sent), "mark long, count long").groupBy("mark").agg(F.sum("count").alias("count"))
    place = F.shiftrightunsigned("mark", 64 - bits) + 1
    blocks = counted.where(F.col("count") >= least).groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros((max(1, 2**bits // 32768), 4096), np.uint8)
    for row in blocks.toLocalIterator():
        table[row["block"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _has(known: np.ndarray, marks: np.ndarray) -> np.ndarray:
    place = marks >> np.uint64(64 - (len(known).bit_length() + 2))
    return known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


class _Grams:
    """Fingerprints of the word runs of a block of texts. A run lies within one piece of one text."""

    def __init__(self, words: Words, languages: pa.Array):
        texts = words.text_of_word()
        names = languages.dictionary_encode()
        self.language = names.indices.to_numpy()[texts]
        self.languages = names.dictionary
        seeds = np.array([hash_text(n) for n in names.dictionary.to_pylist()], np.uint64)
        self.piece = np.cumsum(_BREAKS[words.data])[words.starts] + texts if len(texts) else texts
        powers = np.cumprod(np.full(len(texts), _BASE, np.uint64))
        self.inverse = np.cumprod(np.full(len(texts), pow(_BASE, -1, 2**64), np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes + seeds[self.language]) * powers)])

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each run of `size` words begins, and its fingerprint."""
        n = len(self.piece) - size + 1
        at = np.flatnonzero(self.piece[: max(n, 0)] == self.piece[size - 1 :])
        return at, mix((self.sums[at + size] - self.sums[at]) * self.inverse[at] ^ np.uint64(size))


def hash_text(text: str) -> int:
    """A 64-bit number for a short text, the same in every process."""
    value = 0
    for byte in text.encode():
        value = (value + byte + 1) * _BASE % 2**64
    return value


def _fingerprints(sizes: tuple[int, ...], sent):
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, counts, held = [], [], 0
        for batch in batches:
            for first, words in word_blocks(batch["text"], _WORD_BYTES, _BLOCK_BYTES):
                grams = _Grams(words, batch["language"].slice(first, len(words.counts)))
                for size in sizes:
                    at, found = grams.of(size)
                    if sent is not None:
                        inner, shorter = grams.of(size - 1)
                        frequent = np.zeros(len(words.hashes) + 1, bool)
                        frequent[inner] = _has(sent.value, shorter)
                        found = found[frequent[at] & frequent[at + 1]]
                    found, count = np.unique(found & _LEADING, return_counts=True)
                    marks.append(found)
                    counts.append(count)
                    held += len(found)
                if held > _HELD:
                    marks, counts = map(lambda x: [x], _summed(marks, counts))
                    held = len(marks[0])
                    if 2 * held > _HELD:
                        yield _counted(marks[0], counts[0])
                        marks, counts, held = [], [], 0
        if marks:
            yield _counted(*_summed(marks, counts))

    return fingerprints


def _summed(marks: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint once, with the sum of its counts."""
    marks, counts = np.concatenate(marks), np.concatenate(counts)
    order = np.argsort(marks)
    marks, counts = marks[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]])[: len(marks)])
    return marks[new], np.add.reduceat(counts, new) if len(new) else counts


def _counted(marks: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"mark": pa.array(marks.view(np.int64)), "count": pa.array(counts, pa.int64())})


def _phrases(most_words: int, sent):
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in word_blocks(batch["text"], _WORD_BYTES, _BLOCK_BYTES):
                grams = _Grams(words, batch["language"].slice(first, len(words.counts)))
                names, number = _spelled(words)
                total = np.bincount(grams.language, minlength=len(grams.languages))
                yield pa.record_batch({"language": grams.languages, "phrase": pa.array([""] * len(total), pa.string()), "count": pa.array(total, pa.int64())})
                for size in range(1, most_words + 1):
                    at, found = grams.of(size)
                    inside = _has(sent.value, found)
                    at, found = at[inside], found[inside]
                    while len(at):
                        _, pointer, own, count = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
                        pointer = at[pointer]
                        here = pointer[own]
                        same = np.logical_and.reduce([grams.language[at] == grams.language[here], *(number[at + i] == number[here + i] for i in range(size))])
                        if not same.all():  # two phrases with one fingerprint: the others take another turn
                            count = np.bincount(own[same], minlength=len(pointer))
                        parts = [names.take(pa.array(number[pointer + i])) for i in range(size)]
                        yield pa.record_batch({
                            "language": grams.languages.take(pa.array(grams.language[pointer])),
                            "phrase": pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())).cast(pa.string()), "count": pa.array(count, pa.int64())})
                        at, found = at[~same], found[~same]

    return phrases


def _spelled(words: Words) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of a block, and for each word its place among them."""
    letters = np.ascontiguousarray(words.data[_WORD_BYTES[words.data]])
    ends = np.concatenate([[0], np.cumsum(words.ends - words.starts)]).astype(np.int64)
    found = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(letters)).dictionary_encode()
    return found.dictionary, found.indices.to_numpy()


def _outermost(phrases: DataFrame, least: int) -> DataFrame:
    """Phrases of two words or more, without those that mostly stand in a longer one."""
    split = phrases.where(F.col("count") >= least).withColumn("parts", F.split("phrase", " ")).where(F.size("parts") > 1)
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("parts") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.size("parts") - n + 1), lambda at: F.array_join(F.slice("parts", at, n), " "))))
    around = split.where(F.size("parts") > 2).select("language", F.explode(inner).alias("phrase"), F.lit(None).cast("long").alias("own"), F.col("count").alias("longer"))
    found = split.select("language", "phrase", F.col("count").alias("own"), F.lit(None).cast("long").alias("longer")).union(around)
    found = found.groupBy("language", "phrase").agg(F.max("own").alias("count"), F.max("longer").alias("longer"))
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    return found.where(F.col("longer").isNull() | (100 * wide("longer") < 80 * wide("count"))).drop("longer")


def _scored(found: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add the score and the counts of both parts at the weakest cut."""
    cut = lambda k: F.struct(k.alias("k"), F.array_join(F.slice("parts", F.lit(1), k), " ").alias("first"), F.array_join(F.slice("parts", k + 1, F.size("parts")), " ").alias("rest"))
    cuts = found.withColumn("parts", F.split("phrase", " ")).select("language", "phrase", "count", F.inline(F.transform(F.sequence(F.lit(1), F.size("parts") - 1), cut)))
    part = lambda name: phrases.select("language", F.col("phrase").alias(name), F.col("count").alias(f"{name}_count"))
    cuts = cuts.join(part("first"), ["language", "first"]).join(part("rest"), ["language", "rest"])
    score = F.expr("(cast(count AS decimal(20,0)) * 2000000) div (cast(first_count AS decimal(20,0)) + rest_count)")
    weakest = cuts.groupBy("language", "phrase", "count").agg(F.min(F.struct(score.alias("score"), "k", "first_count", "rest_count")).alias("weakest"))
    return weakest.select("language", "phrase", "count", "weakest.score", "weakest.first_count", "weakest.rest_count")


def _ranked(scored: DataFrame, top: int) -> DataFrame:
    """The first `top` phrases of each language: first of equal shares of its phrases, then of what these leave."""
    order: list[Column] = [F.desc("score"), F.desc("count"), F.asc("phrase")]
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    shares = scored.withColumn("share", F.pmod(F.hash("phrase"), F.lit(_SPREAD)))
    first = shares.withColumn("rank", rank("language", "share")).where(F.col("rank") <= top)
    return first.withColumn("rank", rank("language").cast("long")).where(F.col("rank") <= top)

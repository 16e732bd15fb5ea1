"""Spelling variants: words one edit apart, grouped under the spelling that is far more frequent.

Two words that are one edit apart agree before and after it. Words are therefore grouped by what they share outside a
range of places in which the edit may lie; groups that are too large are split by halving that range. Within a group the
rest of each word is sorted, and the edit matrix is worked out along the sorted list: its rows for a prefix that
neighbours share are computed once, and the whole range below a prefix that is more than one edit away is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.llm.stages import settle
from valora.session import broadcast_if_small

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ROWS = 16_384


def letter_runs(docs: DataFrame, least_letters: int = 7, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, word) for each run of `least_letters` or more letters (A-Z, U+00C0 to U+00FF) of each text, A-Z in lower case.
    Null and empty texts have none."""
    runs = F.regexp_extract_all(F.col(text_column), F.lit(rf"[A-Za-zÀ-ÿ]{{{least_letters},}}"), F.lit(0))
    return docs.select(F.col(id_column).alias("id"), F.explode(runs).alias("word")).withColumn("word", F.translate("word", _CAPITALS, _SMALL))


def spelling_variants(words: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10, word_column: str = "word", most_in_group: int = 1000) -> DataFrame:
    """Group the words of a table with one row for each occurrence.

    Words of `least_letters` or more letters and `least_count` or more occurrences take part. Two are near if one letter
    is inserted, deleted or replaced. A word's `form` is its most frequent near word (of equals the first in code-point
    order) if that occurs `times` times as often or more, else null. `root` is where the forms lead to in the end.

    Returns one row for each word: word, count, n_near, form, form_count and root. Null words and other columns are
    ignored. No task holds more than one group beyond its share, and groups have `most_in_group` words at most, or as many
    as the alphabet allows for two letters."""
    counted = words.select(F.col(word_column).alias("word")).where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("count"))
    counted = settle(counted.where(F.col("count") >= least_count))
    groups = _groups(counted, least_letters, most_in_group)
    middle = F.expr("substring(word, low + 1, length(word) - low - greatest(size - high, 0))")
    near = groups.repartition("shared").withColumn("middle", middle).sortWithinPartitions("shared", "middle")
    near = near.select("shared", "middle", "size", (F.col("high") - F.col("low")).alias("reach"), "word", "count")
    near = near.mapInArrow(_near, "word string, n_near long, form string, form_count long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_count")).alias("less"), "form")))
    base = counted.select("word", "count", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("form"), F.lit(None).cast("long").alias("form_count"))
    found = base.unionByName(near, allowMissingColumns=True).groupBy("word").agg(F.max("count").alias("count"), F.sum("n_near").alias("n_near"), best.alias("best"))
    often = -F.col("best.less") >= F.col("count").cast("decimal(20,0)") * times
    found = settle(found.select("word", "count", "n_near", F.when(often, F.col("best.form")).alias("form"), F.when(often, -F.col("best.less")).alias("form_count")))
    return found.join(_roots(found), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _groups(counted: DataFrame, least_letters: int, most: int) -> DataFrame:
    """Rows (word, count, size, low, high, shared): words of `size` letters, or one more, that may differ by an edit at a
    place from `low` to below `high`, and are equal elsewhere."""
    sizes = F.filter(F.array(F.length("word"), F.length("word") - 1), lambda n: n >= least_letters)
    rows = counted.withColumn("size", F.explode(sizes))
    ready, rows = None, _halved(rows.withColumns({"low": F.lit(0), "high": F.col("size") + 1}))
    while True:
        large = settle(rows.where("high - low > 1").groupBy("shared").count().where(F.col("count") > most).select("shared"))
        if large.isEmpty():
            return rows if ready is None else ready.union(rows)
        large = broadcast_if_small(large)
        small = rows.join(large, "shared", "left_anti").select(rows.columns)
        ready = small if ready is None else ready.union(small)
        rows = _halved(rows.join(large, "shared", "left_semi"))


def _halved(rows: DataFrame) -> DataFrame:
    """Each row for both halves of its range of places, with what its word has outside of it."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    half = lambda low, high: F.struct(low.alias("low"), high.alias("high"))
    halves = rows.select("word", "count", "size", F.inline(F.array(half(F.col("low"), middle), half(middle, F.col("high")))))
    after: Column = F.expr("right(word, greatest(size - high, 0))")
    return halves.withColumn("shared", F.concat_ws(" ", "size", "low", "high", F.concat(F.expr("left(word, low)"), after)))


def _roots(found: DataFrame) -> DataFrame:
    """(word, root) for the words with a form. Counts grow from form to form, so chains are short and never close."""
    links = settle(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumped = settle(links.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return links


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each group: how many others are near, and the most frequent of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            held.append(batch.slice(at, _ROWS))
            rows = pa.Table.from_batches(held).combine_chunks()
            same = pc.equal(rows["shared"], rows["shared"][-1]).to_numpy()
            whole = int(np.argmax(same))  # the last group may go on
            if whole:
                yield from _scan(rows.slice(0, whole))
            held = rows.slice(whole).to_batches()
    if held:
        yield from _scan(pa.Table.from_batches(held))


def _scan(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    rows = rows.combine_chunks()
    column = lambda name: rows[name].combine_chunks() if isinstance(rows[name], pa.ChunkedArray) else rows[name]
    shared, middle, word = column("shared"), column("middle"), column("word")
    new = np.ones(len(shared) + 1, bool)
    new[1:-1] = pc.not_equal(shared[1:], shared[:-1]).to_numpy(zero_copy_only=False)
    if new.all():
        return
    letters = np.frombuffer("".join(middle.to_pylist()).encode("utf-32-le"), np.uint32)
    length = pc.utf8_length(middle).to_numpy().astype(np.int64)
    one, other = _one_edit(letters, length, np.flatnonzero(new), column("reach").to_numpy())
    longer = pc.utf8_length(word).to_numpy() > column("size").to_numpy()
    apart = ~(longer[one] & longer[other])  # those pairs belong to the groups of the next size
    one, other = one[apart], other[apart]
    if not len(one):
        return
    count, rank = column("count").to_numpy(), np.empty(len(word), np.int64)
    rank[pc.sort_indices(word).to_numpy()] = np.arange(len(word))
    order = np.lexsort((rank[other], -count[other], one))
    one, other = one[order], other[order]
    first = np.flatnonzero(np.concatenate([[True], one[1:] != one[:-1]]))
    best = other[first]
    yield pa.record_batch({"word": word.take(pa.array(one[first])), "n_near": pa.array(np.diff(np.append(first, len(one))), pa.int64()),
                           "form": word.take(pa.array(best)), "form_count": pa.array(count[best], pa.int64())})


def _one_edit(letters: np.ndarray, length: np.ndarray, groups: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of entries of the same group that are one edit apart and agree in fewer than `reach` leading letters.

    Entries are sorted within their group; `groups` are the first entries of the groups, and the end. All words move along
    the list together, one letter a step. What a word has to do with a range of entries that share their first `depth`
    letters is three cells of the edit matrix: the distance of that prefix from the word's first `depth - 1`, `depth` and
    `depth + 1` letters, with 2 for all that is more than one."""
    n = len(length)
    start = np.concatenate([[0], np.cumsum(length)])[:-1]
    letters = np.append(letters, np.uint32(0))

    def letter(entry: np.ndarray, at: int | np.ndarray, none: int) -> np.ndarray:
        inside = (at >= 0) & (at < length[entry])
        return np.where(inside, letters[np.where(inside, start[entry] + at, -1)], np.uint32(none))

    shares = np.ones(n, bool)  # whether an entry begins like the one before it, so far
    shares[groups[:-1]] = False
    sizes = np.diff(groups)
    word = np.flatnonzero(np.repeat(sizes > 1, sizes))
    low, high = np.repeat(groups[:-1], sizes)[word], np.repeat(groups[1:], sizes)[word]
    less, even, more = (np.full(len(word), v, np.uint8) for v in (2, 0, 1))
    pairs, depth = [], 0
    while len(word):
        # The ranges below each range, by their next letter; 0 is the end of an entry.
        here = np.flatnonzero(shares)
        shares[here] = letter(here, depth, 0) == letter(here - 1, depth, 0)
        number = np.cumsum(~shares) - 1
        first = np.flatnonzero(~shares)
        below = number[high - 1] - number[low] + 1
        own = np.repeat(np.arange(len(word)), below)
        child = np.arange(len(own)) - np.repeat(np.cumsum(below) - below, below) + number[low][own]
        low, high = first[child], np.minimum(np.append(first, n)[child + 1], high[own])
        word, less, even, more = word[own], less[own], even[own], more[own]

        ended = length[low] == depth
        left = length[word] - depth
        distance = np.select([left == -1, left == 0, left == 1], [less, even, more], 2)
        found = ended & (distance == 1)
        pairs.append((word[found], low[found]))

        going = np.flatnonzero(~ended & (left >= -1))
        word, low, high, less, even, more = (x[going] for x in (word, low, high, less, even, more))
        new = letter(low, depth, 0)
        differs = lambda at: (letter(word, at, 1) != new).astype(np.uint8)
        less, even, more = _row(less, even, more, differs(depth - 1), differs(depth), differs(depth + 1))
        depth += 1
        near = (np.minimum(np.minimum(less, even), more) <= 1) & ((even > 0) | (depth < reach[word]))
        word, low, high, less, even, more = (x[near] for x in (word, low, high, less, even, more))
    return tuple(np.concatenate(side) for side in zip(*pairs, strict=True)) if pairs else (np.zeros(0, np.int64),) * 2


def _row(less: np.ndarray, even: np.ndarray, more: np.ndarray, *differs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The next row of the band."""
    first = np.minimum(less + differs[0], even + 1)
    second = np.minimum(np.minimum(even + differs[1], more + 1), first + 1)
    return tuple(np.minimum(x, 2).astype(np.uint8) for x in (first, second, np.minimum(more + differs[2], second + 1)))

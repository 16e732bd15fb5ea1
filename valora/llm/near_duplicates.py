"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification and union-find grouping.

1. One pass over the texts gives each document a digest of its shingle set, band keys and a short sketch of its
   signature. Documents with equal sets collapse to one representative before anything is compared.
2. Representatives that share a band key are candidates. Each is first compared with the closest of its buckets'
   pivots, which joins nearly all members of a group of copies at the cost of one comparison each.
3. Nodes that are still apart from another pivot of their buckets are compared with it too. What is apart within a
   bucket of three or more is described by its difference from the pivot. Two sets of which one isn't
   similar to the pivot can only be similar to each other if they share additions to it, or if one lacks much of it
   (see `_candidates`), so a group of copies with outliers doesn't have to be compared pair by pair.

Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.llm.components import connected_components
from valora.llm.signatures import super_minhash
from valora.llm.stages import settle
from valora.llm.words import Words, gram_hashes, mix, whole_grams, word_blocks

PLACES = 211
BANDS = 42
ROWS = 5
_SKETCHED = 128


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 5,
                    percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of `percent` hundredths or more.

    Words are runs of visible characters with A-Z in lower case. A text of fewer words than `shingle` is one shingle;
    a null text or one without words has an empty set and is linked with nothing. Returns, for each input row: id,
    n_shingles, component_id (least id reachable over links; its own if there is none) and kept (whether the row is
    that document). Ids are whole numbers; rows that repeat an id count as one document, and a row without an id is
    kept alone. Other columns of `docs` are ignored.

    With the default bands, a linked pair misses every bucket with a probability below 1e-7. For a corpus in which
    unrelated texts are often similar, more rows a band make fewer candidates."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    profiles = settle(texts.mapInArrow(_profile(shingle), "id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"))
    some = profiles.where("n_shingles > 0 and id is not null")
    nodes = some.groupBy("digest").agg(F.min("id").alias("node"), F.min_by(F.struct("bands", "sketch"), "id").alias("s"))
    members = _members(nodes)
    sketches = nodes.select("node", "s.sketch").join(members.select("node").distinct(), "node")
    sets = settle(texts.join(sketches, texts.id == sketches.node).select("node", "sketch", "text")
                  .mapInArrow(_sets(shingle), "node long, sketch array<long>, shingles binary"))

    near = settle(_near_pivots(members, sets, percent))
    links = settle(_confirmed(near.select("a", F.col("pivots")[0]["b"].alias("b")), sets, percent))
    found = connected_components(links)
    stars = settle(_differences(_open_stars(members, found), sets, percent))
    more = stars.where((F.col("excess") <= 0) & (F.col("node") != F.col("pivot"))).select("node", "pivot")
    more = more.union(_confirmed(_candidates(stars, percent).union(_other_pivots(near, found)), sets, percent))
    found = connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))

    classes = nodes.select("digest", "node").join(found, F.col("node") == F.col("id"), "left")
    classes = classes.select("digest", F.coalesce("component", "node").alias("component"))
    return (profiles.join(classes, "digest", "left")
            .withColumn("component_id", F.coalesce(F.when(F.col("id").isNotNull(), F.col("component")), "id"))
            .select("id", "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _members(nodes: DataFrame) -> DataFrame:
    """(bucket, node, pivot) for every bucket of two nodes or more. Its pivot is the node that shares the most buckets
    with others: in a group of edited copies, the one nearest to the original."""
    keys = nodes.select("node", F.explode("s.bands").alias("bucket"))
    members = settle(keys.join(keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket"))
    central = members.join(members.groupBy("node").agg(F.sum("n").alias("met")), "node")
    return settle(members.drop("n").join(central.groupBy("bucket").agg(F.max_by("node", F.struct("met", -F.col("node"))).alias("pivot")), "bucket"))


def _near_pivots(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each node `a` with those `pivots` (apart, b) of its buckets that its sketch allows to be similar, closest first."""
    a, b = sets.select(F.col("node").alias("a"), F.col("sketch").alias("sa")), sets.select(F.col("node").alias("b"), F.col("sketch").alias("sb"))
    pairs = members.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    pairs = pairs.join(a, "a").join(b, "b").withColumn("apart", _apart("sa", "sb"))
    return pairs.where(F.col("apart") <= _most_apart(percent)).groupBy("a").agg(F.sort_array(F.collect_list(F.struct("apart", "b"))).alias("pivots"))


def _other_pivots(near: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs of a node and a pivot other than its closest that are in different components."""
    pairs = near.where(F.size("pivots") > 1).select("a", F.explode(F.slice("pivots", 2, BANDS)["b"]).alias("b"))
    for side in ("a", "b"):
        pairs = pairs.join(found.select(F.col("id").alias(side), F.col("component").alias(f"component_{side}")), side, "left")
    return pairs.where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select("a", "b")


def _open_stars(members: DataFrame, found: DataFrame) -> DataFrame:
    """(pivot, node, component, main) for buckets of three nodes or more that are in different components; `main` is
    the component with the most nodes around that pivot."""
    rows = members.join(found, F.col("node") == F.col("id"), "left").select("bucket", "pivot", "node", F.coalesce("component", "node").alias("component"))
    mixed = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most"))
    rows = settle(rows.join(mixed.where("n > 2 and least < most").select("bucket"), "bucket").select("pivot", "node", "component").distinct())
    sizes = rows.groupBy("pivot", "component").agg(F.count("*").alias("n"))
    return rows.join(sizes.groupBy("pivot").agg(F.max_by("component", F.struct("n", "component")).alias("main")), "pivot")


def _differences(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How each node's set differs from its pivot's: the numbers of shingles `removed` and `added`, and `excess`, which
    is over 0 if the two aren't similar. `additions` are the least hashes among those added, as many as are needed for
    any two similar sets that share an addition to share one of these."""
    rows = stars.join(sets.select("node", "sketch", F.col("shingles").alias("own")), "node")
    rows = rows.join(sets.select(F.col("node").alias("pivot"), F.col("shingles").alias("center")), "pivot")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, added, excess, additions = [], [], [], []
            for own, center in zip(batch["own"], batch["center"], strict=True):
                own, center = np.frombuffer(own.as_buffer(), np.uint64), np.frombuffer(center.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(center, own), len(center) - 1)
                new = own[center[at] != own]
                lost = len(center) - (len(own) - len(new))
                shared = max(1, len(new) - (100 - percent) * len(own) // 100)
                removed.append(lost)
                added.append(len(new))
                excess.append(100 * lost + percent * len(new) - (100 - percent) * len(center))
                additions.append(new[: max(0, len(new) - shared + 1)].view(np.int64))
            yield pa.record_batch({
                **{c: batch[c] for c in ("pivot", "node", "component", "main", "sketch")}, "removed": pa.array(removed, pa.int64()),
                "added": pa.array(added, pa.int64()), "excess": pa.array(excess, pa.int64()), "additions": pa.array(additions, pa.list_(pa.int64()))})

    return rows.select("pivot", "node", "component", "main", "sketch", "own", "center").mapInArrow(
        compare, "pivot long, node long, component long, main long, sketch array<long>, removed long, added long, excess long, additions array<long>")


def _candidates(stars: DataFrame, percent: int) -> DataFrame:
    """Pairs around one pivot that are in different components and may be similar to each other.

    Let x not be similar to the pivot c. If x and y share no shingle outside c, then y can only be similar to x by
    lacking what x lacks of c: with t the least similarity, r shingles removed from c and a added to it, similarity
    needs (1 + t) * min(r_x, r_y) >= excess_x + r_y + t * a_y, and so excess_x / t <= r_y - a_y <= (1 + t) * r_x -
    excess_x. All other similar pairs share an addition."""
    node = lambda s: [F.col(c).alias(f"{c}_{s}") for c in ("node", "component", "sketch", "removed", "added", "excess")]
    apart = (F.col("component_x") != F.col("component_y")) & (_apart("sketch_x", "sketch_y") <= _most_apart(percent))

    # A pair meets at each addition it shares. If one of them is among the first of both nodes, only that one counts.
    first = lambda s: F.slice("additions", 1, 4).alias(f"first_{s}")
    x = stars.where("component <> main").select("pivot", *node("x"), first("x"), F.explode("additions").alias("addition"))
    y = stars.select("pivot", *node("y"), "main", first("y"), F.explode("additions").alias("addition"))
    once = F.col("addition") == F.coalesce(F.array_min(F.array_intersect("first_x", "first_y")), "addition")
    sharing = x.join(y, ["pivot", "addition"]).where(apart & once & ((F.col("component_y") == F.col("main")) | (F.col("node_x") < F.col("node_y"))))

    # Matched by powers of two of r_y - a_y, so that only nodes that lack enough meet.
    power = lambda c: F.floor(F.log2(F.greatest(c, F.lit(1)))).cast("int")
    least, most = F.ceil(F.col("excess") / percent), F.floor(((100 + percent) * F.col("removed") - F.col("excess")) / 100)
    x = stars.where("excess > 0").withColumns({"least": least, "most": most}).where("least <= removed").select(
        "pivot", *node("x"), F.explode(F.sequence(power(F.col("least")), power(F.col("most")))).alias("power"))
    y = stars.where("removed > added").select("pivot", *node("y"), power(F.col("removed") - F.col("added")).alias("power"))
    lacking = x.join(y, ["pivot", "power"]).where(apart & (
        (100 + percent) * F.least("removed_x", "removed_y") >= F.col("excess_x") + 100 * F.col("removed_y") + percent * F.col("added_y")))
    pairs = sharing.select("node_x", "node_y").union(lacking.select("node_x", "node_y"))
    return pairs.select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct()


def _apart(a: str, b: str) -> Column:
    """Bits in which two sketches differ."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(1, 2 * _SKETCHED // 64)),
               F.bit_count(F.col(a)[0].bitwiseXOR(F.col(b)[0])))


def _most_apart(percent: int) -> int:
    """Bits that sketches of sets of this similarity differ in at most: six standard deviations over the mean."""
    share = 1 - percent / 100
    return math.ceil(_SKETCHED * share + 6 * math.sqrt(_SKETCHED * (1.5 * share - share * share)))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    rows = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
    rows = rows.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b").select("a", "b", "x", "y")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = 0
                if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                    merged = np.sort(np.concatenate([x, y]), kind="stable")
                    both = int(np.count_nonzero(merged[1:] == merged[:-1]))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows.mapInArrow(similar, "a long, b long")


def _shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of a block of texts and where each text's begin; a shorter text is one shingle."""
    whole = whole_grams(words, k)
    before = np.concatenate([[0], np.cumsum(whole)])
    grams, first = gram_hashes(words.hashes, k)[whole], before[np.minimum(words.first, len(whole))]
    short = np.flatnonzero((words.counts > 0) & (words.counts < k))
    if len(short):
        own = [gram_hashes(words.hashes[words.first[i] : words.first[i + 1]], int(words.counts[i]))[0] for i in short]
        grams = np.insert(grams, first[short], np.array(own, np.uint64))
        first = first + np.searchsorted(short, np.arange(len(first)))
    return grams, first


def _unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def _profile(k: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_blocks(batch["text"]):
                grams, first = _shingles(words, k)
                sets = [_unique(grams[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
                signature = super_minhash(grams, first, PLACES)
                bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for row in range(ROWS):
                    bands = mix(bands * np.uint64(PLACES) + signature[:, row : BANDS * ROWS : ROWS])
                bits = np.stack([signature[:, :_SKETCHED] & 1, signature[:, :_SKETCHED] >> 1 & 1], 2).astype(np.uint8)
                sketch = np.packbits(bits.reshape(len(sets), -1), axis=1).view(np.int64)
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.record_batch({
                    "id": batch["id"].slice(at, len(sets)), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "digest": pa.array(digests, pa.binary()), "bands": _lists(bands.view(np.int64)), "sketch": _lists(sketch)})

    return profile


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1]), pa.int32()), pa.array(rows.ravel()))


def _sets(k: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_blocks(batch["text"]):
                grams, first = _shingles(words, k)
                found = [_unique(grams[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.record_batch({"node": batch["node"].slice(at, len(found)), "sketch": batch["sketch"].slice(at, len(found)),
                                       "shingles": pa.array(found, pa.binary())})

    return sets

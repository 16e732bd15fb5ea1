"""Exact duplicates by content sort: equal texts become neighbours, and neighbours are compared in full."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.llm.stages import settle

_LEAD_BYTES = 32


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest",
                     normalised: Column | None = None) -> DataFrame:
    """Group documents with identical texts and choose the one of each group that stays.

    Sampled splitters cut the order (leading bytes, digest, id) into ranges, each range is sorted, and texts next to
    each other are compared byte by byte. As the id belongs to the order, a text with very many copies is spread over
    several ranges; the one group that two ranges share is put together from its digest and length at their border.

    `normalised` is the text to compare, by default the text as it is; null counts as empty. `keep` is "smallest" or
    "largest" id. Returns, for each input row: id, keep_id, group_size, kept and text_sha256. Rows that repeat both id
    and text count in group_size and are all marked as kept. A row without an id stays only if no row of its group has
    one. Other columns of `docs` are ignored."""
    last = keep == "largest"
    nobody = -(2**63) if last else 2**63 - 1
    text = F.coalesce(F.col(text_column) if normalised is None else normalised, F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(nobody)).alias("id"), text.alias("text"))
    rows = rows.withColumns({"text_sha256": F.sha2("text", 256), "lead": F.substring(F.col("text").cast("binary"), 1, _LEAD_BYTES)})
    order = ["lead", "text_sha256", "id"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text", "text_sha256")
    runs = settle(rows.mapInArrow(_runs(last), "id long, text_sha256 string, keep_id long, group_size long, at_border boolean"))

    # At most two groups of a range touch its borders, so this table has two rows a partition at most.
    borders = runs.where("at_border").groupBy("text_sha256").agg(
        (F.max if last else F.min)("id").alias("all_keep_id"), F.count("*").alias("all_size"))
    found = runs.join(F.broadcast(borders), "text_sha256", "left").select(
        F.nullif("id", F.lit(nobody)).alias("id"), F.nullif(F.coalesce("all_keep_id", "keep_id"), F.lit(nobody)).alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"), "text_sha256")
    return found.select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _runs(last: bool):
    """Groups of equal neighbours within one sorted range. Only the ids of the group that is still open are held."""
    best = np.maximum if last else np.minimum

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digest, text, first = [], None, None, True

        def close(at_border: bool) -> pa.RecordBatch:
            own = np.concatenate(ids)
            return _rows(own, pa.array([digest] * len(own), pa.string()), np.array([0]), best, at_border)

        for batch in batches:
            if not batch.num_rows:
                continue
            texts, numbers = batch["text"], batch["id"].to_numpy()
            new = np.ones(len(texts), bool)
            new[0] = text is None or texts[0].as_py() != text
            new[1:] = ~pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(new)
            if not len(starts):
                ids.append(numbers)
                continue
            if ids:
                ids.append(numbers[: starts[0]])
                yield close(first)
                first = False
            whole = slice(starts[0], starts[-1])  # the last group may go on in the next batch
            if len(starts) > 1:
                if first:  # the range's first group
                    yield _rows(numbers[: starts[1]], batch["text_sha256"][: starts[1]], np.array([0]), best, True)
                    first, whole, starts = False, slice(starts[1], starts[-1]), starts[1:]
                if len(starts) > 1:
                    yield _rows(numbers[whole], batch["text_sha256"][whole.start : whole.stop], starts[:-1] - starts[0], best, False)
            ids, text, digest = [numbers[starts[-1] :].copy()], texts[int(starts[-1])].as_py(), batch["text_sha256"][int(starts[-1])].as_py()
        if ids:
            yield close(True)

    return runs


def _rows(ids: np.ndarray, digests: pa.Array, starts: np.ndarray, best: np.ufunc, at_border: bool) -> pa.RecordBatch:
    sizes = np.diff(np.append(starts, len(ids)))
    return pa.record_batch({
        "id": pa.array(ids), "text_sha256": digests, "keep_id": pa.array(np.repeat(best.reduceat(ids, starts), sizes)),
        "group_size": pa.array(np.repeat(sizes, sizes), pa.int64()), "at_border": pa.array(np.full(len(ids), at_border))})

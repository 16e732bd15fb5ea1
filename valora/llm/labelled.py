"""Labelled documents for fitting a classifier: all of them, or a bounded, repeatable sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every labelled text as (id, label, text); `usable` says which rows of `labels` may be learned from."""
    rows = labels.where(usable & F.col(label).isin(0, 1)).select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # Ids and labels are small beside the texts, which need no shuffle this way.
    return texts.join(F.broadcast(rows), "id").select("id", "label", "text")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_class: int, id_column: str = "doc_id",
                    text_column: str = "text") -> tuple[DataFrame, dict[int, float]]:
    """Up to `per_class` labelled texts of either class, as (id, label, text), and how many labelled rows each sampled
    row of a class stands for.

    `usable` says which rows of `labels` may be learned from. Rows are taken in the order of a hash of their id, so
    the sample doesn't depend on how the tables are stored. Null labels and ids are left out."""
    rows = labels.where(usable & F.col(label).isin(0, 1) & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(label).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    order = (F.xxhash64("id"), F.col("id"))
    chosen = rows.where("label = 0").orderBy(*order).limit(per_class).union(rows.where("label = 1").orderBy(*order).limit(per_class))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The sample has 2 * per_class rows at most.
    return texts.join(F.broadcast(chosen), "id"), {k: max(1.0, n / per_class) for k, n in sizes.items()}

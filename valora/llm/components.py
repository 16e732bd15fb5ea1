"""Connected components of a large graph: distributed union-find by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.llm.stages import settle


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph with the links (a, b), as (id, component): the least id each linked id can reach.

    Each pass hooks every label to its least neighbour, shortens the chains, and contracts the links to the labels
    that are left, so the table of links shrinks quickly. Ids without a link, and nulls, aren't returned."""
    links = settle(links.select("a", "b").where("a <> b").distinct())
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        hooked = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("old"), F.least("a", "b").alias("new"))
        hooked = settle(_jump(_jump(hooked)))
        labels = hooked.select(F.col("old").alias("id"), F.col("new").alias("component")) if labels is None else settle(
            labels.join(hooked, labels.component == hooked.old, "left")
            .select("id", F.coalesce("new", "component").alias("component")))
        for end in ("a", "b"):
            links = links.join(hooked, F.col(end) == F.col("old")).drop("old", end).withColumnRenamed("new", end)
        links = settle(links.select("a", "b").where("a <> b").distinct())
    return labels if labels is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _jump(hooked: DataFrame) -> DataFrame:
    """Point each label to what its target points to."""
    target = hooked.select(F.col("old").alias("via"), F.col("new").alias("next"))
    return hooked.join(target, hooked.new == target.via, "left").select("old", F.coalesce("next", "new").alias("new"))

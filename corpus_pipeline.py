"""Clean a corpus for training: drop low quality, copies and benchmark text, then mix its sources.

`STAGES` are functions (spark, docs, folder) -> DataFrame. `folder` holds the tables that a stage needs besides the
documents. All stages but the last return the columns of `documents`; the last adds `mix_position`, by which its rows
are sorted. Each stage judges rows, not ids: a row is never dropped because another one with its id is. Null and empty
texts count as empty, an empty table stays one, and columns of any other name are kept as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.llm.decontamination import benchmark_overlap
from valora.llm.exact_duplicates import exact_duplicates
from valora.llm.labelled import labelled_sample
from valora.llm.mixing import mix_sources, tempered_shares
from valora.llm.near_duplicates import near_duplicates
from valora.llm.quality import train_quality, with_statistics
from valora.llm.queries import SAMPLE_PER_CLASS
from valora.session import cut_lineage, new_folder, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules, fitted to the labelled ones, accept."""
    model = train_quality(*labelled_sample(docs, read_table(spark, folder, "labels"), "quality", F.lit(True), SAMPLE_PER_CLASS))
    statistics = _unused_name(docs)
    return with_statistics(docs, name=statistics).where(model.score(statistics) >= 0.5).drop(statistics)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of those with the same text."""
    return _one_of_each_group(docs, exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80% of its five-word shingles."""
    return _one_of_each_group(docs, near_duplicates)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a ten-word window of a benchmark item."""
    # Whether a text is hit depends on nothing else, so its digest stands for the row.
    texts = docs.select(F.sha2("text", 256).alias("doc_id"), "text")
    hit = benchmark_overlap(texts, read_table(spark, folder, "benchmark")).where("n_hit > 0").select(F.col("id").alias("hit_text"))
    return docs.join(hit, F.sha2(docs["text"], 256) == hit["hit_text"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in training order, small sources weighing more than their size."""
    return mix_sources(docs, tempered_shares(docs)).orderBy("mix_position")


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `folder/documents.parquet`. What a stage returns is written to the checkpoint folder and read
    again, so a lost executor costs one stage at most."""
    docs = read_table(spark, folder, "documents")
    base = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs


def _one_of_each_group(docs: DataFrame, find: Callable[..., DataFrame]) -> DataFrame:
    """Drop what `find` doesn't keep. Where ids are missing or repeated, rows are numbered in the order of their ids
    (missing ones last), and the number takes the id's place."""
    columns, key = docs.columns, "doc_id"
    if not docs.groupBy(key).count().where("count > 1 or doc_id is null").isEmpty():
        key = _unused_name(docs)
        docs = cut_lineage(docs.orderBy(F.col("doc_id").asc_nulls_last()).withColumn(key, F.monotonically_increasing_id()))
    dropped = find(docs, id_column=key).where("not kept").select(F.col("id").alias(key))
    return docs.join(dropped, key, "left_anti").select(columns)


def _unused_name(docs: DataFrame) -> str:
    return "_" * (1 + max(map(len, docs.columns)))

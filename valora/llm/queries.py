"""Corpus jobs over a folder of tables: each reads `folder/NAME.parquet` and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.llm.collocations import collocations
from valora.llm.decontamination import benchmark_overlap
from valora.llm.exact_duplicates import exact_duplicates
from valora.llm.labelled import labelled_sample, labelled_texts
from valora.llm.licenses import license_notices
from valora.llm.line_cleaning import clean_lines
from valora.llm.mixing import mix_sources, tempered_shares
from valora.llm.near_duplicates import near_duplicates
from valora.llm.pseudonyms import pseudonymize
from valora.llm.quality import train_quality, with_statistics
from valora.llm.repeats import repeated_passages
from valora.session import read_table

SAMPLE_PER_CLASS = 3000


def _remainder(column: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text, which splits labelled rows for training and testing."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, learning from labelled rows outside the held-out third."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train_quality(*labelled_sample(docs, labels, "quality", _remainder("doc_id", 3) != 1, SAMPLE_PER_CLASS))
    scored = with_statistics(docs, keep=["doc_id"]).select("doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), model.score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def decontamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a ten-word window of a benchmark item, and a digest of the items found."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles; the smallest id of each is kept."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=2).withColumnRenamed("id", "doc_id")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical texts; the largest id of each is kept."""
    return exact_duplicates(read_table(spark, folder, "documents"), keep="largest").withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A training order of all documents in which small sources weigh more than their size."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_shares(docs))


def repeated_passage_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents share, by word position."""
    return repeated_passages(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def pseudonymous_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All texts with personal values replaced by pseudonyms. The session's `spark.valora.pseudonymKey` is the secret key."""
    key = spark.conf.get("spark.valora.pseudonymKey", None)
    if not key:
        raise ValueError("Set spark.valora.pseudonymKey to a secret key; who knows it can restore the texts.")
    return pseudonymize(read_table(spark, folder, "documents"), key).withColumnRenamed("id", "doc_id")


def documents_with_license(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a licence notice, with the licence."""
    return license_notices(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def line_cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents keep enough text once lines of navigation, boilerplate and stray marks are gone, and why."""
    return clean_lines(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id").drop("text")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together the most."""
    found = collocations(read_table(spark, folder, "documents"))
    return found.select(F.col("language").alias("lang"), "rank", "phrase", F.col("count").alias("a"), F.col("first_count").alias("l"),
                        F.col("rest_count").alias("r"), F.col("words").alias("n"), "score")

"""Incremental auction loads: deliveries are appended to one table of raw rows, readers take each row's latest version.

The table is a plain Parquet folder. A delivery never changes what is stored, so a merge costs as much as its own
rows. Each (source_file, row_no) counts in its version with the latest ``loaded_at``, which makes a repeated delivery
harmless: a micro-batch that is written again after a failure adds equal rows and changes no result. A file whose
header has not arrived yet has no purchases; its rows wait in the table.

Superseded versions stay on disk until :func:`copy_latest` writes the current rows to a new folder, from which
loading can go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from valora.config import DEFAULT, Preset
from valora.plans import pricing as pr
from valora.session import cut_lineage
from valora.sources import raw

RAW_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("loaded_at", T.TimestampNTZType()),
])


def append_delivery(batch: DataFrame, table: str) -> None:
    """Add one delivery of raw auction rows to the table, which is created if it is not there."""
    batch.select(*[batch[f.name].cast(f.dataType).alias(f.name) for f in RAW_SCHEMA]).write.mode("append").parquet(table)


def current_purchases(spark: SparkSession, table: str, preset: Preset = DEFAULT) -> DataFrame:
    """The purchases of all deliveries so far: the 9-column record and ``row_no``."""
    return raw.purchases_with_order(spark.read.schema(RAW_SCHEMA).parquet(table), preset, await_headers=True)


def current_price_points(spark: SparkSession, table: str, season_index: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """The weighted price points of all deliveries so far."""
    purchases = cut_lineage(current_purchases(spark, table, preset))  # price points read them twice
    return pr.price_points(purchases, season_index, preset)


def copy_latest(spark: SparkSession, table: str, new_table: str) -> None:
    """Write the current version of every row to a new folder, leaving superseded versions behind."""
    raw.latest_rows(spark.read.schema(RAW_SCHEMA).parquet(table)).write.parquet(new_table)


def start_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                 files_per_batch: int = 1, available_now: bool = True):
    """Stream raw auction row files from ``landing`` into the table.

    Files are taken oldest first, ``files_per_batch`` per micro-batch; the
    checkpoint records which files are done, so a restart loses no rows, and
    those that it delivers twice count once.  Returns the StreamingQuery.
    """
    append_delivery(spark.createDataFrame([], RAW_SCHEMA), table)  # readers find a table before the first file lands
    stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    writer = stream.writeStream.foreachBatch(lambda batch, _: append_delivery(batch, table)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()

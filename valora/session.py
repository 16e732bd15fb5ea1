"""Session helpers: reading a table folder, sized broadcasts, lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest row count a parameter table may have to be broadcast without a shuffle.
BROADCAST_ROW_LIMIT = 100_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a folder, ``root/name.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def read_csv_table(spark: SparkSession, paths, schema) -> DataFrame:
    """Headed CSV files with a declared schema; a UTF-8 byte-order mark before the header is tolerated.

    ``schema`` is a StructType or DDL string. Columns are taken by their name
    in the header, in any order; one that is missing is null, and so are cells
    that do not fit their type.
    """
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    df = spark.read.option("header", True).option("encoding", "UTF-8").csv(paths)
    df = df.toDF(*[c.lstrip("\ufeff") for c in df.columns])
    return df.select(*[(F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
                       for f in fields])


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a side table only after counting it; larger tables are shuffled.

    The count is one cheap job over a parameter table.  Above the limit the
    table is returned as it is and Spark plans a shuffle join (adaptive
    execution may still broadcast it when its runtime size allows).
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables, which all executors must reach.

    It is the one that ``spark.checkpoint.dir`` or the context names.  Only a
    session that runs on one machine gets a temporary folder instead; on a
    cluster a missing setting is an error.
    """
    context = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not d:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="valora-"))
        d = context.getCheckpointDir()
    return d


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new sub-folder of :func:`checkpoint_dir`, for one run's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write a stage output that many later steps read, and start later plans from the copy.

    The rows go to a new sub-folder of :func:`checkpoint_dir` as a Parquet
    table.  The copy survives executor loss, later plans stay small, and the
    planner sees the table's real size.
    """
    path = new_folder(df.sparkSession, "valora-stage")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def settle_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Work out a table of models or reports now, so that later plans hold its rows and not its history.

    Up to ``limit`` rows pass through the driver; a larger table is written
    instead.
    """
    rows = df.limit(limit + 1).toArrow()
    return df.sparkSession.createDataFrame(rows, df.schema) if rows.num_rows <= limit else cut_lineage(df)

"""Helpers shared by the corpus operators: intermediate tables that survive lost executors, array comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.session import checkpoint_dir


def settle(df: DataFrame) -> DataFrame:
    """Write the rows to the checkpoint folder and go on from that copy.

    The folder is the one that `valora.session.checkpoint_dir` finds, which all executors share."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def equal_first(a: str, b: str) -> Column:
    """How many leading elements two arrays of the same length share."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x == y), False)
    return F.when(differs == 0, F.size(a)).otherwise(differs - 1).cast("int")

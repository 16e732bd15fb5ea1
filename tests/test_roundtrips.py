"""Exact round trips: wide and long history, nested and exploded prices, CSV with a byte-order mark."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from compare import diff, spark_rows
from valora.plans import profile as pf
from valora.plans import rating as rt
from valora.plans.pipeline import Pipeline
from valora.session import read_csv_table


def test_wide_history_pivots_back_to_the_panel(spark, data_root):
    p = Pipeline(spark, os.path.join(data_root, "odd"))
    seasons = rt.history_seasons(p.preset)
    back = rt.history_to_long(p.history_wide, seasons)
    cols, got = spark_rows(back.select("id", "season", "pg", "mv", "mf", "fvm"))
    all_null = F.col("pg").isNull() & F.col("mv").isNull() & F.col("mf").isNull() & F.col("fvm").isNull()
    _, want = spark_rows(p.panel.where(~all_null).select(*cols))
    p.release()
    assert got == want, diff(got, want)


def test_nested_prices_explode_back_to_the_purchases(spark, data_root):
    p = Pipeline(spark, os.path.join(data_root, "odd"))
    nested = pf.price_lists_nested(p.purchases)
    _, got = spark_rows(pf.explode_prices(nested))
    _, want = spark_rows(p.auctions.where(F.col("price").isNotNull()).select("name", "price"))
    p.release()
    assert got == want, diff(got, want)


def test_csv_with_byte_order_mark(spark):
    folder = tempfile.mkdtemp(prefix="valora-csv-")
    with open(os.path.join(folder, "clubs.csv"), "w", encoding="utf-8") as f:
        f.write("\ufeffname,value\nALFA,3\nBETA,n/a\n")
    df = read_csv_table(spark, folder, "name string, value int")
    assert df.columns == ["name", "value"]
    assert sorted((r["name"], r["value"]) for r in df.collect()) == [("ALFA", 3), ("BETA", None)]

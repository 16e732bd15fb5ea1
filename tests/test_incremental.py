"""Incremental auction loads end equal to a full ingest, whatever the split, and repeated deliveries change nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from valora.plans import jobs
from valora.plans.pipeline import Pipeline
from valora.streaming.auctions import append_delivery, copy_latest, current_price_points, current_purchases


@pytest.fixture(scope="module")
def dirty(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture
def table():
    return os.path.join(tempfile.mkdtemp(prefix="valora-upsert-"), "rows")


def _delivery(spark, file, at, *rows):
    frame = spark.createDataFrame([(file, *r, at) for r in rows], "source_file string, row_no bigint, cells array<string>, t string")
    return frame.select("source_file", "row_no", "cells", F.to_timestamp_ntz("t").alias("loaded_at"))


def _prices(spark, table):
    return sorted((r["name"], r["price"]) for r in current_purchases(spark, table).collect())


@pytest.mark.parametrize("share", [1 / 3, 1])
def test_any_cutoff_then_a_repeated_merge_equals_full_ingest(spark, dirty, table, share):
    rows = spark.read.parquet(f"{dirty}/auction_rows.parquet")
    cols, want = spark_rows(jobs.ingest_auctions(spark, dirty))
    times = sorted(r[0] for r in rows.select("loaded_at").distinct().collect())
    late = F.col("loaded_at") >= F.lit(times[int((len(times) - 1) * share)])
    append_delivery(rows.where(~late), table)
    for _ in range(2):
        append_delivery(rows.where(late), table)
        _, got = spark_rows(current_purchases(spark, table).select(*cols))
        assert got == want, diff(got, want)


def test_redelivered_rows_replace_the_old_ones_and_a_copy_leaves_those_out(spark, table):
    # Made-up rows for the test: one auction file delivered three times, with a new price and then without a valid one.
    file, header = "raw/25-26/auction_test_500_25.csv", (0, ["Ruolo", "Calciatore", "Squadra", "Costo"])
    append_delivery(_delivery(spark, file, "2024-08-01 10:00:00", header, (1, ["P", "Keeper *", "Club ", "12.9"])), table)
    assert _prices(spark, table) == [("Keeper ", 12)]
    append_delivery(_delivery(spark, file, "2024-09-01 10:00:00", header, (1, ["P", "Keeper", "Club", "20"])), table)
    assert _prices(spark, table) == [("Keeper", 20)]
    copy_latest(spark, table, f"{table}-copy")
    assert spark.read.parquet(table).count() == 4 and spark.read.parquet(f"{table}-copy").count() == 2
    append_delivery(_delivery(spark, file, "2024-08-15 10:00:00", (1, ["P", "Keeper", "Club", "7"])), f"{table}-copy")
    assert _prices(spark, f"{table}-copy") == [("Keeper", 20)]  # an older version that arrives late doesn't count
    append_delivery(_delivery(spark, file, "2024-10-01 10:00:00", (1, ["P", "Keeper", "Club", "n/a"])), f"{table}-copy")
    assert _prices(spark, f"{table}-copy") == []


def test_rows_wait_for_their_header(spark, table):
    # Made-up rows for the test: the header of the file arrives after its data rows.
    file, at = "raw/25-26/auction_late_500_25.csv", "2024-08-01 10:00:00"
    append_delivery(_delivery(spark, file, at, (1, ["A", "Striker", "Club", "30"]), (2, ["P", "Keeper", "Club", "4"])), table)
    assert _prices(spark, table) == []
    append_delivery(_delivery(spark, file, at, (0, ["Role", "Player", "Team", "Cost"])), table)
    assert _prices(spark, table) == [("Keeper", 4), ("Striker", 30)]


def test_price_points_of_loaded_rows_equal_those_of_a_full_ingest(spark, dirty, table):
    append_delivery(spark.read.parquet(f"{dirty}/auction_rows.parquet"), table)
    cols, want = spark_rows(jobs.price_points(spark, dirty))
    _, got = spark_rows(current_price_points(spark, table, Pipeline(spark, dirty).season_index).select(*cols))
    assert got == want, diff(got, want)


def test_price_points_clean_the_deliveries_once(spark, tmp_path, data_root):
    small, table = os.path.join(data_root, "sf0.001"), str(tmp_path / "rows")
    append_delivery(spark.read.parquet(f"{small}/auction_rows.parquet"), table)
    plan = current_price_points(spark, table, Pipeline(spark, small).season_index)._jdf.queryExecution().optimizedPlan().toString()
    assert "cells" not in plan

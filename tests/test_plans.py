"""Plan checks: the price path stays in the JVM, and scans read only the columns a job needs."""

from __future__ import annotations

import os
import re

import pytest

from valora.plans import jobs
from valora.plans.pricing import price_points
from valora.session import read_table
from valora.sources import raw

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["price_points", "price_mean_model", "price_std_model", "predict_price", "std_bins"])
def test_price_models_run_without_python(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_statistics_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.season_rank(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<source_file:string>" in s for s in scans), scans


def test_fits_do_not_shuffle_rows_by_group(spark):
    from pyspark.sql import functions as F

    from valora.operators.linear import fit_least_squares

    rows = spark.range(100).select((F.col("id") % 4).alias("role"), F.col("id").alias("x"), (F.col("id") * 2).alias("y"))
    plan = fit_least_squares(rows, ["role"], [F.col("x")], F.col("y"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Aggregate [role") == 1


@pytest.mark.parametrize("table, reader", [("auction_rows", raw.ingest_auctions), ("price_list_rows", raw.price_list_records)])
def test_cleaned_rows_are_not_shuffled_to_their_header(spark, data_root, table, reader):
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), table)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # joins as large tables have them
    try:
        nodes = [line for line in _plan(reader(rows)).splitlines() if re.match(r"[ :]*[+:]- ", line)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    below = nodes[next(i for i, node in enumerate(nodes) if "Join [source_file" in node) + 1]
    assert "Sort [" not in below and "Exchange" not in below, below


def test_rows_are_sorted_by_what_tells_them_apart_first(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    purchases = raw.purchases_with_order(read_table(spark, folder, "auction_rows"))
    index = raw.load_season_index(raw.ingest_price_lists(read_table(spark, folder, "price_list_rows")))
    assert "SortAggregate(key=[source_file_block" in _plan(purchases)
    assert "SortAggregate(key=[name_key" in _plan(price_points(purchases, index))


def test_price_list_files_are_found_without_sorting_all_rows(spark, data_root):
    plan = _plan(raw.price_list_files(read_table(spark, os.path.join(data_root, "sf0.001"), "price_list_rows")))
    assert "SortAggregate" not in plan and "HashAggregate(keys=[source_file" in plan


def test_prices_for_models_are_added_up_without_sorting_purchases(spark, data_root):
    plan = _plan(jobs.standardize_features(spark, os.path.join(data_root, "sf0.001")))
    assert "SortAggregate(key=[name_key" not in plan and "HashAggregate(keys=[name_key" in plan


def test_ranges_before_and_after_the_floor_come_from_the_same_points(spark, data_root):
    plan = jobs.price_point_ranges(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan()
    points = [plan.children().apply(i).collectLeaves().head() for i in range(2)]
    assert points[0].cacheBuilder().equals(points[1].cacheBuilder())

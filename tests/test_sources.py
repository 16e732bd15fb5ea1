"""Raw readers on small made-up sheets: drop reasons, header position and failures."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from valora.config import AUCTION_TOKENS, PRICE_LIST_TOKENS
from valora.sources import raw

HEADER = ["Id", "R", "RM", "Nome", "Squadra", "Qt.A", "Qt.I", "Diff.", "FVM"]


def _sheet(spark, rows):
    # Made-up price-list rows for the test.
    return spark.createDataFrame(rows, "source_file string, row_no bigint, cells array<string>")


def test_drop_report_counts_copies_once(spark):
    f = "raw/quotes/price_list_2025_26.xlsx"
    rows = [(f, 0, ["Listone", None, None, None, None, None, None, None, None]), (f, 1, HEADER),
            (f, 2, ["7", "P", "Por", "Keeper", "Club", "3", "1", "2", "12"]),
            (f, 3, ["x", "D", "Dc", "Back", "Club", "2", "1", "1", "5"]),
            (f, 3, ["x", "D", "Dc", "Back", "Club", "2", "1", "1", "5"]),
            (f, 4, ["8", "C", "M", None, "Club", "2", "1", "1", "5"]),
            (f, 5, ["7.0", "P", "Por", "Keeper *", "Club", "3", "1", "2", "12"])]
    report = {(r["reason"]): r["count"] for r in raw.price_list_drop_report(_sheet(spark, rows)).collect()}
    assert report == {"bad_id": 1, "null_name": 1, "repeated_id": 1}
    kept = raw.ingest_price_lists(_sheet(spark, rows)).collect()
    assert [(r["id"], r["name"], r["fvm"]) for r in kept] == [(7, "Keeper", 12)]


def test_header_must_be_among_the_three_lowest_rows(spark):
    f = "raw/quotes/price_list_2024_25.xlsx"
    rows = [(f, i, [f"title {i}"] + [None] * 8) for i in range(3)] + [(f, 3, HEADER)]
    heads = raw.detect_headers(_sheet(spark, rows), PRICE_LIST_TOKENS).collect()
    assert heads[0]["header_row"] is None
    with pytest.raises(Exception, match="no price list header"):
        raw.ingest_price_lists(_sheet(spark, rows)).collect()


def test_header_of_scattered_rows_counts_in_its_latest_version(spark):
    f = "raw/25-26/Rose_test.xlsx"
    old, new = ["Old", "Names", None, None], ["Ruolo", "Calciatore", "Squadra", "Costo"]
    # Made-up rows for the test: numbers with gaps, one of them delivered twice.
    rows = [(f, 5, old, 1), (f, 70, old, 1), (f, 9000, new, 2), (f, 9000, old, 1), (f, 9001, ["P", "Keeper", "Club", "3"], 1)]
    rows = spark.createDataFrame(rows, "source_file string, row_no bigint, cells array<string>, day int").selectExpr(
        "source_file", "row_no", "cells", "make_timestamp_ntz(2024, 8, day, 0, 0, 0) AS loaded_at")
    head = raw.detect_headers(rows, AUCTION_TOKENS).collect()
    assert [(r["header_row"], r["place"]) for r in head] == [(9000, 3)]
    assert [(r["name"], r["price"]) for r in raw.ingest_auctions(rows).collect()] == [("Keeper", 3)]


def test_bad_auction_file_name_fails(spark):
    rows = spark.createDataFrame(
        [("raw/25-26/roster_export.xlsx", 0, ["Ruolo", "Calciatore", "Squadra", "Costo"], "2024-08-01 10:00:00")],
        "source_file string, row_no bigint, cells array<string>, t string",
    ).selectExpr("source_file", "row_no", "cells", "to_timestamp_ntz(t) AS loaded_at")
    with pytest.raises(Exception, match="bad auction file name"):
        raw.ingest_auctions(rows).collect()


def test_auction_gate_counts_failures_and_passes_empty_input(spark):
    from valora.plans import profile as pf

    schema = "role string, name string, price int"
    # Made-up purchases for the test: one bad role, one negative price, one blank name.
    bad = spark.createDataFrame([("P", "Ok", 3), ("X", "Role", 2), ("D", "Neg", -1), ("C", "  ", 4)], schema)
    got = {r["check"]: (r["failures"], r["passed"]) for r in pf.check_auctions(bad).collect()}
    assert got == {"valid_roles": (1, False), "integer_price": (1, False), "named": (1, False)}
    empty = spark.createDataFrame([], schema)
    assert all(r["passed"] for r in pf.check_auctions(empty).collect())


def test_cleaning_strips_each_cell_once(spark):
    # Made-up purchases for the test.
    rows = spark.createDataFrame([("raw/25-26/Rose_a.xlsx", 0, ["Role", "Player", "Team", "Cost"]), ("raw/25-26/Rose_a.xlsx", 1, [" P", "Bo * ", " X ", " 7.9 "])],
                                 "source_file string, row_no long, cells array<string>").withColumn("loaded_at", F.current_timestamp())
    cleaned = raw.purchases_with_order(rows)
    assert [(r["role"], r["name"], r["team"], r["price"]) for r in cleaned.collect()] == [("P", "Bo ", "X", 7)]
    # Once for the cells, and for the few rows that may be headers.
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") <= 4

"""Hand-computed cases of the scoring, pricing and binning rules, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from valora.config import Preset
from valora.plans import pricing as pr
from valora.plans import rating as rt


@pytest.mark.parametrize("mean, price", [(-8.9, 1), (2.5, 2), (3.5, 4), (None, None)])
def test_integer_price_rounds_half_even_with_floor_one(spark, mean, price):
    df = spark.createDataFrame([(mean,)], "m double")
    assert df.select(pr.integer_price(F.col("m")).alias("p")).first()["p"] == price


@pytest.mark.parametrize("std, spread", [(200.0, 150), (0.2, 1), (10.5, 10), (None, None)])
def test_integer_spread_is_clipped(spark, std, spread):
    df = spark.createDataFrame([(std,)], "s double")
    assert df.select(pr.integer_spread(F.col("s")).alias("p")).first()["p"] == spread


@pytest.mark.parametrize("z, rating", [(-5.0, 1.0), (0.0, 3.5), (3.0, 5.0)])
def test_rating_from_z(spark, z, rating):
    df = spark.createDataFrame([(6.0 + z * 0.5, 6.0, 0.5)], "e double, m double, s double")
    assert df.select(rt.rating_expr(F.col("e"), F.col("m"), F.col("s")).alias("r")).first()["r"] == rating


def test_rating_stays_null_without_spread(spark):
    df = spark.createDataFrame([(6.0, 6.0, 0.0), (None, 6.0, 1.0)], "e double, m double, s double")
    assert [r["r"] for r in df.select(rt.rating_expr(F.col("e"), F.col("m"), F.col("s")).alias("r")).collect()] == [None, None]


def test_std_bins_example(spark):
    pts = spark.createDataFrame([("C", 3, 10.0, 1.0), ("C", 12, 20.0, 1.0), ("C", 13, 30.0, 1.0), ("C", 23, 40.0, 1.0)],
                                "role string, fvm int, price double, weight double")
    got = sorted((r["center"], r["count"]) for r in pr.std_bins(pts).collect())
    assert got == [(8.0, 2), (18.0, 2)]


def test_expected_score_example(spark):
    # Line 6 + 0.005 fvm, fvm 100, scale 1.05, w 0.8, mf_last 7, pg_last 20, curve step -0.05, age_mod 0.4 -> 6.86.
    players = spark.createDataFrame([(1, "C", "M", 100, 30)], "id long, role string, role_m string, fvm int, age int")
    panel = spark.createDataFrame([(1, 2024, 20, 7.0)], "id long, season int, pg int, mf double")
    lines = spark.createDataFrame([("cfg", "M", 0.005, 6.0)], "config string, grp string, slope double, intercept double")
    curves = spark.createDataFrame([("M", 5.0, -0.05, 0.0)], "grp string, c0 double, c1 double, c2 double")
    cands = spark.createDataFrame([("cfg", "C", "linear", 0.8, 0.4, 1.05)],
                                  "config string, major string, transform string, w_fvm double, age_mod double, scale double")
    tuning = spark.createDataFrame([("cfg", True)], "config string, selected boolean")
    got = rt.expected_score(players, panel, lines, curves, cands, tuning, Preset()).first()
    assert got["expmf"] == pytest.approx(6.86)


def test_history_falls_back_to_the_curve_below_the_games_threshold(spark):
    players = spark.createDataFrame([(1, "C", "M", None, 30)], "id long, role string, role_m string, fvm int, age int")
    panel = spark.createDataFrame([(1, 2024, 10, 7.0)], "id long, season int, pg int, mf double")
    lines = spark.createDataFrame([], "config string, grp string, slope double, intercept double")
    curves = spark.createDataFrame([("M", 5.0, 0.0, 0.0)], "grp string, c0 double, c1 double, c2 double")
    cands = spark.createDataFrame([("cfg", "C", "linear", 0.8, 0.4, 1.05)],
                                  "config string, major string, transform string, w_fvm double, age_mod double, scale double")
    tuning = spark.createDataFrame([("cfg", True)], "config string, selected boolean")
    got = rt.expected_score(players, panel, lines, curves, cands, tuning, Preset()).first()
    # No line and no fvm: index prediction 5.0 unscaled; history = p(age) = 5.0.
    assert got["expmf"] == pytest.approx(5.0)


def test_history_covers_the_seasons_from_2018_to_the_last(spark):
    players = spark.createDataFrame([(1,)], "id long")
    stats = spark.createDataFrame([(1, s, 20, 6.0, 6.5) for s in (2017, 2018, 2024, 2025)], "id long, season int, pg int, mv double, mf double")
    lists = spark.createDataFrame([(1, s, 9) for s in (2016, 2023, 2025)], "id long, season int, fvm int")
    assert sorted(r.season for r in rt.build_panel(players, stats, lists).collect()) == [2018, 2023, 2024]

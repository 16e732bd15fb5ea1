"""Column expressions on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from valora.functions import (
    age_at, band, band_deviation, clean_name, clip, name_key, prev_season, round_even, safe_date, strip,
    truncated_int, truncated_long,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text, expected", [
    ("12.9", 12), ("-3.7", -3), (" 7 ", 7), ("n/a", None), (None, None), ("", None), ("1e20", None), ("NaN", None),
    ("007", 7), ("2147483646", 2147483646), ("2147483647", None), ("0000000000012", 12), ("12\x01", None), ("٣", None),
])
def test_truncated_int(spark, text, expected):
    assert one(spark, truncated_int, text) == expected


def test_truncated_long_reads_float_ids(spark):
    assert one(spark, truncated_long, "123.0") == 123


@pytest.mark.parametrize("text, expected", [
    ("  Ash *", "Ash "), (" Bo ", "Bo"), ("\tX*Y*\n", "XY"), (None, None),
])
def test_clean_name_strips_unicode_space_before_removing_stars(spark, text, expected):
    assert one(spark, clean_name, text) == expected


def test_name_key_lowercases_and_keeps_accents(spark):
    assert one(spark, name_key, " Oričardi R. ") == "oričardi r."
    assert one(spark, strip, "　x ") == "x"


@pytest.mark.parametrize("dob, age", [("2000-08-31", 25), ("2000-09-01", 24), ("1992-09-01", 32)])
def test_age_cutoff_is_31_august(spark, dob, age):
    assert one(spark, lambda c: age_at(safe_date(c), 2025), dob) == age


@pytest.mark.parametrize("text", ["06/05/1992", "unknown", None, "2001-02-30"])
def test_safe_date_rejects_other_spellings(spark, text):
    assert one(spark, safe_date, text) is None


@pytest.mark.parametrize("x, d, expected", [(2.5, 0, 2.0), (3.5, 0, 4.0), (-8.9, 0, -9.0), (0.125, 2, 0.12), (6.865, 2, 6.86)])
def test_round_half_even(spark, x, d, expected):
    assert one(spark, lambda c: round_even(c, d), x, "v double") == pytest.approx(expected)


def test_clip_keeps_null(spark):
    assert one(spark, lambda c: clip(c, 1.0, 5.0), None, "v double") is None
    assert one(spark, lambda c: clip(c, 1.0, 5.0), 7.0, "v double") == 5.0




def test_prev_season_values(spark):
    assert one(spark, prev_season, "25-26") == "24-25"
    assert one(spark, prev_season, "10-11") == "09-10"


@pytest.mark.parametrize("x, label", [(0, None), (1, "low"), (50, "low"), (51, "mid"), (200, "high"), (201, "top"), (None, None)])
def test_band_is_right_closed(spark, x, label):
    def expr(c):
        return band(c, (0, 50, 100, 200, 1_000_000), ("low", "mid", "high", "top"))

    assert one(spark, expr, x, "v int") == label


@pytest.mark.parametrize("price, dev", [(30, -5.0), (25, 0.0), (15, 0.0), (10, 5.0)])
def test_band_deviation_example(spark, price, dev):
    df = spark.createDataFrame([(price, 20.0, 5.0)], "p int, m double, s double")
    assert df.select(band_deviation("p", "m", "s").alias("r")).first()["r"] == dev


def test_dates_are_dates(spark):
    assert one(spark, safe_date, "1999-12-02") == datetime.date(1999, 12, 2)


@pytest.mark.parametrize("text", ["", " ", "~", "a", "a b", "a\u3000", "\x85a", "é ", " é", "~a\t", "\u200b a", "\x7f", "a\x7f ", "\u2003é\u2003", "x\n"])
def test_strip_removes_the_spaces_that_python_removes(spark, text):
    assert one(spark, strip, text) == text.strip()

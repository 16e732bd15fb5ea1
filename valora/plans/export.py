"""The 14-column player export, its contract check, and the observed-price study."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valora.config import MEDIAN_BAND_EDGES, MEDIAN_BAND_LABELS
from valora.functions.columns import band, clip, name_key

EXPORT_COLUMNS = (
    "id", "role", "role_m", "name", "squad", "price", "age", "myrating", "mate", "regularness",
    "fvm", "expmf", "expprice", "expstd",
)


def price_players(rated: DataFrame, prices: DataFrame) -> DataFrame:
    """Rated players with expected price and spread, in export column order."""
    return rated.join(prices, "id", "left").select(*EXPORT_COLUMNS)


def check_export(export: DataFrame) -> DataFrame:
    """One row per contract check; a null value fails its check."""
    cols_ok = list(export.columns) == list(EXPORT_COLUMNS)
    agg = export.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.count_if(F.col("id").isNull()).alias("null_ids"),
        F.count_if(~F.coalesce(F.col("expprice") > 0, F.lit(False))).alias("bad_price"),
        F.count_if(~F.coalesce(F.col("expstd") > 0, F.lit(False))).alias("bad_std"),
        F.count_if(~F.coalesce(F.col("myrating").between(1, 5), F.lit(False))).alias("bad_rating"),
    )
    checks = F.array(
        F.struct(F.lit("columns").alias("check"), F.lit(0 if cols_ok else 1).cast("long").alias("failures")),
        F.struct(F.lit("unique_id").alias("check"),
                 (F.col("rows") - F.col("ids")).cast("long").alias("failures")),
        F.struct(F.lit("positive_price").alias("check"), F.col("bad_price").cast("long").alias("failures")),
        F.struct(F.lit("positive_std").alias("check"), F.col("bad_std").cast("long").alias("failures")),
        F.struct(F.lit("rating_range").alias("check"), F.col("bad_rating").cast("long").alias("failures")),
    )
    return agg.select(F.inline(checks)).withColumn("passed", F.col("failures") == 0)


def match_observed(export: DataFrame, means: DataFrame) -> DataFrame:
    """Priced players joined to the mean price paid in the newest auction."""
    newest = means.agg(F.max("auction_season")).scalar()
    obs = means.where(F.col("auction_season") == newest).select("role", "name_key", F.col("price").alias("obs_price"))
    rows = export.withColumn("name_key", name_key(F.col("name")))
    return rows.join(obs, ["role", "name_key"]).select("id", "role", "fvm", "expmf", "expprice", "obs_price")


def band_median(matched: DataFrame) -> DataFrame:
    """Median expected score per (role, index band) of matched players."""
    lab = band(F.col("fvm"), MEDIAN_BAND_EDGES, MEDIAN_BAND_LABELS)
    return matched.where(lab.isNotNull()).groupBy("role", lab.alias("band")).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.median("expmf").alias("median_expmf"),
    )


def compare_corrections(matched: DataFrame, medians: DataFrame, weight: float = 0.1) -> DataFrame:
    """MAE and RMSE of four score-based price corrections against observed prices."""
    lab = band(F.col("fvm"), MEDIAN_BAND_EDGES, MEDIAN_BAND_LABELS)
    rows = matched.withColumn("band", lab).join(
        F.broadcast(medians.select("role", "band", F.col("median_expmf").alias("m"))), ["role", "band"]
    ).where(F.col("m").isNotNull())
    b = F.col("expprice").cast("double")
    d = F.col("expmf") - F.col("m")
    r = F.lit(weight)
    variants = F.array(
        F.struct(F.lit("v0_none").alias("variant"), b.alias("pred")),
        F.struct(F.lit("v1_additive").alias("variant"), (b + 10 * r * d).alias("pred")),
        F.struct(F.lit("v2_multiplicative").alias("variant"), (b * (1 + r * (F.col("expmf") / F.col("m") - 1))).alias("pred")),
        F.struct(F.lit("v3_capped_additive").alias("variant"), (b + clip(10 * r * d, -5.0, 5.0)).alias("pred")),
    )
    long = rows.select("obs_price", F.inline(variants))
    e = F.col("pred") - F.col("obs_price")
    return long.groupBy("variant").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.round(F.avg(F.abs(e)), 2).alias("mae"),
        F.round(F.sqrt(F.avg(e * e)), 2).alias("rmse"),
    )


def top_fvm_players(export: DataFrame, k: int = 10) -> DataFrame:
    """The k exported players with the highest index, ties to the smaller id."""
    top = export.where(F.col("fvm").isNotNull()).orderBy(F.col("fvm").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("fvm").desc(), F.col("id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "id", "name", "role", "fvm", "expmf", "expprice", "expstd",
    )

"""Auction profiles and name-level price statistics.

All reports are grouped aggregations with partial (map-side) aggregation, so
the largest league is reduced inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.config import DEFAULT, Preset
from valora.functions.columns import band_deviation, name_key, strip


def check_auctions(purchases: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Fatal-gate checks of the purchase table: roles, prices, names."""
    agg = purchases.agg(
        F.count_if(~F.coalesce(F.col("role").isin(*preset.valid_roles), F.lit(False))).alias("roles"),
        F.count_if(~F.coalesce(F.col("price") >= 0, F.lit(False))).alias("prices"),
        F.count_if(~F.coalesce(strip(F.col("name")) != "", F.lit(False))).alias("names"),
    )
    checks = F.array(
        F.struct(F.lit("valid_roles").alias("check"), F.col("roles").cast("long").alias("failures")),
        F.struct(F.lit("integer_price").alias("check"), F.col("prices").cast("long").alias("failures")),
        F.struct(F.lit("named").alias("check"), F.col("names").cast("long").alias("failures")),
    )
    return agg.select(F.inline(checks)).withColumn("passed", F.col("failures") == 0)


def source_summary(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("auction_season", "source_file").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("team").cast("long").alias("teams"),
        F.count_distinct("name").cast("long").alias("players"),
        F.min("price").cast("int").alias("min_price"),
        F.max("price").cast("int").alias("max_price"),
        F.avg("price").alias("mean_price"),
    )


def value_counts(df: DataFrame, columns) -> DataFrame:
    """Count of rows per (column, value) for each listed column, in one pass."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(pairs)).groupBy("column", "value").agg(F.count(F.lit(1)).cast("long").alias("count"))


def appearance_counts(purchases: DataFrame) -> DataFrame:
    per_key = purchases.groupBy("auction_season", "role", name_key(F.col("name")).alias("k")).agg(
        F.count(F.lit(1)).alias("times"))
    return per_key.groupBy("auction_season", F.col("times").cast("long").alias("times")).agg(
        F.count(F.lit(1)).cast("long").alias("players"))


def distinct_leagues(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("league", "format_tag", "source").agg(
        F.array_sort(F.collect_set(F.col("auction_season").cast("int"))).alias("seasons"),
        F.count_distinct("source_file").cast("long").alias("files"),
    )


def approx_source_summary(purchases: DataFrame, rsd: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """Per (season, league): exact rows and mean, sketched distinct players and median.

    HyperLogLog++ at 1% standard error and a quantile sketch with rank error
    1/accuracy keep every task's state fixed-size however large a league grows.
    """
    return purchases.groupBy("auction_season", "league").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.avg("price").alias("mean_price"),
        F.approx_count_distinct(name_key(F.col("name")), rsd).cast("long").alias("players"),
        F.percentile_approx("price", 0.5, accuracy).cast("int").alias("median_price"),
    )


def display_names(purchases: DataFrame) -> DataFrame:
    """One display spelling per (role, name key): the first in file order."""
    return purchases.groupBy("role", name_key(F.col("name")).alias("name_key")).agg(
        F.min_by("name", F.struct("source_file", "row_no")).alias("name"),
        F.count_distinct("name").cast("long").alias("spellings"),
    )


def _name_stats(purchases: DataFrame) -> DataFrame:
    out = purchases.groupBy("name").agg(
        F.avg("price").alias("mean"), F.stddev_samp("price").alias("sd"), F.count(F.lit(1)).alias("count"))
    return out.select(
        "name", F.col("mean").cast("double"),
        F.when(F.col("count") == 1, F.lit(1.0)).otherwise(F.col("sd")).alias("std"),
        F.col("count").cast("long"),
    )


def price_stats_by_name(purchases: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Mean, sample std (1 for a single purchase) and count per exact name, plus unsold roster names."""
    stats = _name_stats(purchases)
    unsold = roster_df.select("name").where(F.col("name").isNotNull()).distinct().join(stats, "name", "left_anti")
    filler = unsold.select("name", F.lit(1.0).alias("mean"), F.lit(1.0).alias("std"), F.lit(0).cast("long").alias("count"))
    return stats.unionByName(filler)


def price_lists_nested(purchases: DataFrame) -> DataFrame:
    """All prices of each name in file order; ``explode(prices)`` gives the rows back."""
    nested = purchases.where(F.col("price").isNotNull()).groupBy("name").agg(
        F.array_sort(F.collect_list(F.struct("source_file", "row_no", "price"))).alias("p"))
    return nested.select("name", F.transform("p", lambda s: s["price"]).alias("prices"))


def explode_prices(nested: DataFrame) -> DataFrame:
    return nested.select("name", F.explode("prices").alias("price"))


def price_band_deviation(purchases: DataFrame, league: str = "open_arena") -> DataFrame:
    """Distance of each purchase in one league from the name's usual band elsewhere."""
    stats = _name_stats(purchases.where(F.col("league") != league))
    rows = purchases.where(F.col("league") == league).join(stats, "name")
    return rows.select("source_file", "name", "price",
                       band_deviation(F.col("price"), F.col("mean"), F.col("std")).alias("deviation"))


def club_strength_lookup(roster_df: DataFrame, clubs: DataFrame) -> DataFrame:
    """Each current player's club strength (1 when the club is unknown)."""
    c = clubs.select(F.col("name").alias("club"), "value")
    rows = roster_df.select("id", "squad", F.upper(strip(F.col("squad"))).alias("club"))
    return rows.join(c, "club", "left").select(
        "id", "squad", F.coalesce(F.col("value"), F.lit(1)).cast("int").alias("squad_value"))


def histogram(values: DataFrame, bins: int, by: str = "measure") -> DataFrame:
    """Equal-width histogram per ``by`` value of column ``x``; empty bins count 0.

    The last bin is closed; with max = min every value falls in bin 0.
    """
    v = values.where(F.col("x").isNotNull())
    st = v.groupBy(by).agg(F.min("x").alias("lo"), F.max("x").alias("hi"), F.avg("x").alias("mean"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - F.col("lo")) / width), F.lit(bins - 1))).cast("int")
    counts = v.join(F.broadcast(st), by).groupBy(by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = st.select(by, "lo", "hi", "mean", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, [by, "bin"], "left").select(
        by, F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * width).cast("double").alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * width).cast("double").alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.col("mean").cast("double"),
    )

"""Auction price points, per-role price models, predictions and their validation.

Purchases are reduced to one weighted mean price per player and auction
(partial aggregation before the shuffle, so a hot league never lands whole in
one task), paired with the market index by an equi-join, and fitted with the
moments-based ridge of :mod:`valora.operators.linear`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valora.config import DEFAULT, ERROR_BAND_EDGES, ERROR_BAND_LABELS, Preset
from valora.functions.columns import band, clip, hash_fraction, lookup, name_key, round_even
from valora.operators.linear import fit_least_squares, fit_line, solve_symmetric
from valora.session import broadcast_if_small, cut_lineage, settle_small

POINT_KEYS = ["role", "name_key", "auction_season", "fvm"]


def with_name_key(purchases: DataFrame) -> DataFrame:
    return purchases.withColumn("name_key", name_key(F.col("name")))


def pair_index(purchases: DataFrame, season_index: DataFrame) -> DataFrame:
    """Each purchase with the index rows of its own season, role and name key.

    The season index holds one row per distinct (season, role, name_key,
    fvm) with ``players``, the number of ids behind it; a purchase stands for
    one pairing per such id, so that count travels along as ``pairs``.
    """
    idx = season_index.select(F.col("season").alias("auction_season"), "role", "name_key", "fvm",
                              F.col("players").alias("pairs"))
    return with_name_key(purchases).join(idx, ["auction_season", "role", "name_key"])


def pairing_report(purchases: DataFrame, season_index: DataFrame) -> DataFrame:
    """Share of purchases that find a same-season index value, per auction season and league.

    Purchases are first counted per (season, league, role, name key), so the
    semi-join with the index keys sees each key once per league.
    """
    keys = season_index.select(F.col("season").alias("auction_season"), "role", "name_key").distinct() \
        .withColumn("matched", F.lit(True))
    counts = with_name_key(purchases).groupBy("auction_season", "league", "role", "name_key").agg(
        F.count(F.lit(1)).alias("n"))
    rows = counts.join(keys, ["auction_season", "role", "name_key"], "left")
    out = rows.groupBy("auction_season", "league").agg(
        F.sum("n").cast("long").alias("purchases"),
        F.sum(F.when(F.col("matched"), F.col("n")).otherwise(F.lit(0))).cast("long").alias("matched"),
    )
    return out.withColumn("share", F.col("matched") / F.col("purchases"))


def price_points(purchases: DataFrame, season_index: DataFrame, preset: Preset = DEFAULT,
                 apply_floor: bool = True) -> DataFrame:
    """One weighted mean price per (role, name_key, auction_season, fvm).

    ``records`` counts pairings: a purchase whose name key matches several
    players of the same index value counts once per player.  ``purchases``
    must carry source_file and row_no (file order for the display name).
    Keeps points with at least ``min_count`` pairings and, with
    ``apply_floor``, an index at or above the role floor.

    Purchases are first reduced to one row per (auction_season, role,
    name_key) (price sum, count, first purchase) with partial aggregation,
    so the join with the index sees each key once, however many leagues
    bought that player.  The name leads the key: rows are sorted for this, and
    names differ sooner than seasons and roles.
    """
    newest = purchases.agg(F.max("auction_season")).scalar()
    keys = with_name_key(purchases).groupBy("name_key", "role", "auction_season").agg(
        F.sum("price").cast("double").alias("price_sum"),
        F.count(F.lit(1)).alias("purchases"),
        F.min(F.struct("source_file", "row_no", "name")).alias("first"),
    )
    idx = season_index.select(F.col("season").alias("auction_season"), "role", "name_key", "fvm",
                              F.col("players").alias("pairs"))
    pts = keys.join(idx, ["name_key", "role", "auction_season"]).select(
        *POINT_KEYS,
        (F.col("price_sum") / F.col("purchases")).alias("price"),
        (F.col("purchases") * F.col("pairs")).alias("records"),
        F.col("first.name").alias("name"),
    )
    pts = pts.where(F.col("records") >= preset.min_count)
    if apply_floor:
        pts = above_floor(pts, preset)
    weight = F.when(F.col("auction_season") == newest, F.lit(1.0)).otherwise(F.lit(preset.recency_weight))
    return pts.select(
        "role", "name_key", F.col("auction_season").cast("int"), F.col("fvm").cast("int"),
        F.col("price").cast("double"), F.col("records").cast("long"), weight.alias("weight"), "name",
    )


def above_floor(points: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Points with an index at or above their role's floor."""
    return points.where(F.col("fvm") >= lookup(preset.fvm_floor, F.col("role")))


def mean_prices(purchases: DataFrame) -> DataFrame:
    """Mean paid price per (auction_season, role, name_key), no threshold."""
    return with_name_key(purchases).groupBy("auction_season", "role", "name_key").agg(
        F.avg("price").cast("double").alias("price"), F.count(F.lit(1)).cast("long").alias("records"),
    )


def price_point_ranges(before: DataFrame, after: DataFrame) -> DataFrame:
    def rng(df, stage):
        return df.groupBy("role").agg(
            F.count(F.lit(1)).cast("long").alias("n"),
            F.min("fvm").alias("fvm_min"), F.max("fvm").alias("fvm_max"), F.avg("fvm").alias("fvm_mean"),
            F.min("price").alias("price_min"), F.max("price").alias("price_max"), F.avg("price").alias("price_mean"),
        ).select(F.lit(stage).alias("stage"), "*")
    return rng(before, "before_floor").unionByName(rng(after, "after_floor"))


def std_bins(points: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Weighted population std of mean prices per fixed-width index bin and role."""
    width = float(preset.std_bin_width)
    rng = points.groupBy("role").agg(F.min("fvm").alias("lo"), F.max("fvm").alias("hi"))
    nb = F.greatest(F.lit(1), F.ceil((F.col("hi") - F.col("lo")) / width))
    b = F.least(F.floor((F.col("fvm") - F.col("lo")) / width), nb - 1)
    rows = points.join(F.broadcast(rng), "role").select(
        "role", "price", "weight", b.alias("bin"), "lo",
    )
    bins = rows.groupBy("role", "bin", "lo").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("weight").alias("sw"),
        F.sum(F.col("weight") * F.col("price")).alias("swp"),
        F.sum(F.col("weight") * F.col("price") * F.col("price")).alias("swpp"),
    )
    mean = F.col("swp") / F.col("sw")
    var = F.greatest(F.col("swpp") / F.col("sw") - mean * mean, F.lit(0.0))
    per_role = Window.partitionBy("role")
    wide = F.sum((F.col("count") >= preset.std_min_bin_count).cast("int")).over(per_role)
    used = F.when(wide >= preset.std_min_bins, F.col("count") >= preset.std_min_bin_count) \
        .otherwise(F.col("count") >= preset.std_fallback_bin_count)
    return bins.select(
        "role",
        (F.col("lo") + (F.col("bin") + 0.5) * width).cast("double").alias("center"),
        F.greatest(F.sqrt(var), F.lit(1.0)).alias("std"),
        F.col("count").cast("long").alias("count"),
        used.alias("used"),
    )


def _price_features():
    return [F.sqrt(F.col("fvm").cast("double")), F.col("fvm").cast("double")]


def price_mean_model(points: DataFrame, preset: Preset = DEFAULT, weight=None, target="price", by=("role",)) -> DataFrame:
    """Ridge on [sqrt(fvm), fvm] with unweighted scaling, alpha not divided by n; one model for each value of ``by``."""
    w = F.col("weight") if weight is None else weight
    fit = fit_least_squares(points, by, _price_features(), F.col(target), w,
                            penalty="ridge_scaled", alpha=preset.ridge_alpha)
    return fit.select(*by, F.col("n").cast("long"), "intercept",
                      F.col("b0").alias("coef_sqrt"), F.col("b1").alias("coef_lin"))


def price_std_model(bins: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Ridge line of bin spread on bin centre, weighted by bin size."""
    fit = fit_least_squares(bins.where("used"), ["role"], [F.col("center")], F.col("std"),
                            F.col("count").cast("double"), penalty="ridge_scaled", alpha=preset.ridge_alpha)
    return fit.select("role", F.col("n").cast("long").alias("n_bins"), "intercept", F.col("b0").alias("slope"))


def mean_prediction(fvm="fvm"):
    x = F.col(fvm).cast("double")
    return F.col("m_intercept") + F.col("coef_sqrt") * F.sqrt(x) + F.col("coef_lin") * x


def std_prediction(fvm="fvm"):
    return F.col("s_intercept") + F.col("slope") * F.col(fvm).cast("double")


def attach_models(df: DataFrame, mean_m: DataFrame, std_m: DataFrame, how: str = "left") -> DataFrame:
    """Join each row to its role's models (one row per role, broadcast)."""
    m = mean_m.select("role", F.col("intercept").alias("m_intercept"), "coef_sqrt", "coef_lin")
    s = std_m.select("role", F.col("intercept").alias("s_intercept"), "slope")
    return df.join(F.broadcast(m), "role", how).join(F.broadcast(s), "role", how)


def integer_price(mean, preset: Preset = DEFAULT):
    return F.when(mean.isNotNull(), F.greatest(round_even(mean), F.lit(float(preset.price_min)))).cast("int")


def integer_spread(std, preset: Preset = DEFAULT):
    lo, hi = preset.std_range
    return F.when(std.isNotNull(), F.greatest(round_even(clip(std, lo, hi)), F.lit(float(preset.std_min)))).cast("int")


def predict_price(players: DataFrame, mean_m: DataFrame, std_m: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Integer expected price and spread per player; null without fvm or model."""
    rows = attach_models(players.select("id", "role", "fvm"), mean_m, std_m)
    return rows.select(
        "id", integer_price(mean_prediction(), preset).alias("expprice"),
        integer_spread(std_prediction(), preset).alias("expstd"),
    )


def train_price_models(mean_m: DataFrame, std_m: DataFrame) -> DataFrame:
    """Both model kinds as one coefficient table: role, kind, n, intercept, coefs."""
    a = mean_m.select("role", F.lit("mean").alias("kind"), "n", "intercept",
                      F.array("coef_sqrt", "coef_lin").alias("coefs"))
    b = std_m.select("role", F.lit("std").alias("kind"), F.col("n_bins").alias("n"), "intercept",
                     F.array("slope").alias("coefs"))
    return a.unionByName(b)


def models_from_table(models: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a stored coefficient table back into the mean and spread models."""
    mean_m = models.where(F.col("kind") == "mean").select(
        "role", "n", "intercept", F.col("coefs")[0].alias("coef_sqrt"), F.col("coefs")[1].alias("coef_lin"))
    std_m = models.where(F.col("kind") == "std").select(
        "role", F.col("n").alias("n_bins"), "intercept", F.col("coefs")[0].alias("slope"))
    return mean_m, std_m


def compare_to_baseline(points: DataFrame, mean_m: DataFrame) -> DataFrame:
    """In-sample MAE of the ridge model against a weighted straight line, per role."""
    line = fit_line(points, ["role"], F.col("fvm").cast("double"), F.col("price"), F.col("weight"))
    rows = points.join(F.broadcast(mean_m.select("role", F.col("intercept").alias("m_intercept"), "coef_sqrt", "coef_lin")), "role") \
        .join(F.broadcast(line.select("role", F.col("slope").alias("l_slope"), F.col("intercept").alias("l_int"))), "role")
    line_pred = F.col("l_int") + F.col("l_slope") * F.col("fvm")
    out = rows.groupBy("role").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.abs(mean_prediction() - F.col("price"))).alias("mae_model"),
        F.avg(F.abs(line_pred - F.col("price"))).alias("mae_line"),
    )
    return out.withColumn("improved", F.col("mae_model") < F.col("mae_line"))


def holdout_split(points: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Adds ``holdout``: a seeded hash of the point key, independent of partitioning."""
    return points.withColumn("holdout", hash_fraction(POINT_KEYS, preset.holdout_seed) < preset.holdout_fraction)


def holdout_predictions(points: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Points with the prediction of a model refitted on the training share of their role."""
    split = holdout_split(points, preset)
    train = split.where(~F.col("holdout"))
    big = train.groupBy("role").count().where(F.col("count") >= preset.holdout_min_rows).select("role")
    model = price_mean_model(train.join(big, "role", "left_semi"), preset)
    m = model.select("role", F.col("intercept").alias("m_intercept"), "coef_sqrt", "coef_lin")
    return split.join(F.broadcast(m), "role").withColumn("pred", mean_prediction())


def price_holdout_check(points: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Per role: training and hold-out errors and the overfit test.

    Passes when the hold-out MAE (2 decimals) is below ``overfit_ratio`` times
    the training MAE (2 decimals).
    """
    rows = holdout_predictions(points, preset)
    e = F.col("pred") - F.col("price")
    out = rows.groupBy("role").agg(
        F.count_if(~F.col("holdout")).cast("long").alias("n_train"),
        F.count_if(F.col("holdout")).cast("long").alias("n_test"),
        F.avg(F.when(~F.col("holdout"), F.abs(e))).alias("train_mae"),
        F.avg(F.when(F.col("holdout"), F.abs(e))).alias("test_mae"),
        F.sqrt(F.avg(F.when(F.col("holdout"), e * e))).alias("test_rmse"),
    )
    return out.withColumn(
        "passed", F.round("test_mae", 2) < F.lit(preset.overfit_ratio) * F.round("train_mae", 2)
    )


def error_by_band(points: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Hold-out MAE, count and means of actual and predicted price per index band."""
    rows = holdout_predictions(points, preset).where("holdout")
    lab = band(F.col("fvm"), ERROR_BAND_EDGES, ERROR_BAND_LABELS)
    order = F.array_position(F.array(*[F.lit(x) for x in ERROR_BAND_LABELS]), lab)
    return rows.where(lab.isNotNull()).groupBy(lab.alias("band"), order.cast("int").alias("band_order")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.abs(F.col("pred") - F.col("price"))).alias("mae"),
        F.avg("price").alias("mean_actual"),
        F.avg("pred").alias("mean_pred"),
    )


def common_players(means: DataFrame) -> DataFrame:
    """Players bought in both the oldest and the newest auction season."""
    old = means.agg(F.min("auction_season")).scalar()
    new = means.agg(F.max("auction_season")).scalar()
    a = means.where((F.col("auction_season") == old) & (F.lit(old) < F.lit(new))).select(
        "role", "name_key", F.col("price").alias("old_price"))
    b = means.where(F.col("auction_season") == new).select("role", "name_key", F.col("price").alias("new_price"))
    return a.join(b, ["role", "name_key"])


def season_drift(means: DataFrame, price_lists: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Fit old prices on the new season's index per role, score against new prices."""
    new = means.agg(F.max("auction_season")).scalar()
    idx = price_lists.where((F.col("season") == new) & F.col("fvm").isNotNull()).select("role", "name_key", "fvm")
    rows = common_players(means).join(idx, ["role", "name_key"])
    model = price_mean_model(rows, preset, weight=F.lit(1.0), target="old_price")
    m = model.select("role", F.col("intercept").alias("m_intercept"), "coef_sqrt", "coef_lin")
    e = mean_prediction() - F.col("new_price")
    out = rows.join(F.broadcast(m), "role").rollup("role").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.grouping("role").alias("_g"),
    )
    return out.where((F.col("_g") == 1) | F.col("role").isNotNull()).drop("_g")


def std_fit_error(bins: DataFrame, std_m: DataFrame) -> DataFrame:
    rows = bins.join(F.broadcast(std_m), "role")
    return rows.groupBy("role").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(F.abs(F.col("intercept") + F.col("slope") * F.col("center") - F.col("std"))).alias("mae"),
    )


def check_prediction_range(points: DataFrame, mean_m: DataFrame, std_m: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    lo, hi = preset.std_range
    rows = attach_models(points, mean_m, std_m, how="inner")
    s = clip(std_prediction(), lo, hi)
    return rows.groupBy("role").agg(
        F.min(mean_prediction()).alias("mean_min"), F.max(mean_prediction()).alias("mean_max"),
        F.min(s).alias("std_min"), F.max(s).alias("std_max"),
    )


def model_curve(points: DataFrame, mean_m: DataFrame, std_m: DataFrame, preset: Preset = DEFAULT,
                n_points: int = 100) -> DataFrame:
    """Mean and +-1 spread band on an even index grid per role with both models."""
    lo, hi = preset.std_range
    rng = points.groupBy("role").agg(F.min("fvm").alias("lo"), F.max("fvm").alias("hi"))
    count = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(n_points))
    grid = attach_models(rng, mean_m, std_m, how="inner").withColumn(
        "point", F.explode(F.sequence(F.lit(0), count - 1)))
    x = F.when(F.col("hi") == F.col("lo"), F.col("lo").cast("double")).otherwise(
        F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / F.lit(float(n_points - 1)))
    g = grid.withColumn("fvm_x", x)
    mean = mean_prediction("fvm_x")
    std = clip(std_prediction("fvm_x"), lo, hi)
    return g.select(
        "role", F.col("point").cast("int"), F.col("fvm_x").alias("fvm"),
        mean.alias("mean"), std.alias("std"), (mean - std).alias("lower"), (mean + std).alias("upper"),
    )


def standardize_features(points: DataFrame) -> DataFrame:
    """Per-role z-scores of sqrt(fvm) and fvm (unweighted mean, population std, 0 read as 1)."""
    sq = F.sqrt(F.col("fvm").cast("double"))
    st = points.groupBy("role").agg(
        F.avg(sq).alias("ms"), F.stddev_pop(sq).alias("ss"),
        F.avg(F.col("fvm").cast("double")).alias("ml"), F.stddev_pop(F.col("fvm").cast("double")).alias("sl"),
    )

    def one(c):
        return F.when(F.col(c) > 0, F.col(c)).otherwise(F.lit(1.0))

    return points.join(F.broadcast(st), "role").select(
        *POINT_KEYS, ((sq - F.col("ms")) / one("ss")).alias("z_sqrt"),
        ((F.col("fvm") - F.col("ml")) / one("sl")).alias("z_lin"),
    )


def models_by_auction(points: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Price models of the newest auction (``current``), of the one before (``prior``) and of ``both``.

    A point weighs by its season alone, also where one season is fitted on its own.
    """
    newest = preset.current_season - 1
    points = points.withColumn("weight", F.when(F.col("auction_season") == newest, F.lit(1.0)).otherwise(F.lit(preset.recency_weight)))
    out = None
    for choice, seasons in (("current", (newest,)), ("prior", (newest - 1,)), ("both", (newest, newest - 1))):
        own = points.where(F.col("auction_season").isin(*seasons))
        models = train_price_models(price_mean_model(own, preset), price_std_model(std_bins(own, preset), preset))
        models = models.select(F.lit(choice).alias("choice"), "*")
        out = models if out is None else out.unionByName(models)
    return out


def store_price_models(models: DataFrame, season: int, path: str) -> None:
    """Write a coefficient table under its target season, one folder a season and role."""
    models.withColumn("season", F.lit(season)).write.mode("overwrite").partitionBy("season", "role").parquet(path)


def load_price_models(spark: SparkSession, season: int, path: str) -> tuple[DataFrame, DataFrame]:
    """The stored mean and spread models of a season; an error if it has none."""
    stored = spark.read.parquet(path).where(F.col("season") == season).drop("season")
    if stored.isEmpty():
        raise LookupError(f"no price models of season {season} in {path}")
    return models_from_table(stored)


def price_revised_list(revised: DataFrame, own: DataFrame, mean_m: DataFrame, std_m: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Prices of a revised price list, next to the index and price from the season's own list."""
    before = own.select("id", F.col("fvm").alias("fvm_before")).join(
        predict_price(own, mean_m, std_m, preset).select("id", F.col("expprice").alias("expprice_before")), "id")
    return revised.select("id", "role", "name", "fvm").join(predict_price(revised, mean_m, std_m, preset), "id").join(before, "id", "left")


def league_sanity_report(purchases: DataFrame, least_purchases: int = 8) -> DataFrame:
    """How each league's prices follow those that other leagues pay for the same players.

    Prices count as shares of a team's credits.  Purchases are reduced to one
    row per player and league first; ratio and correlation follow from sums.
    """
    player = ["auction_season", "role", "name_key"]
    share = F.try_divide(F.col("price").cast("double"), F.split("format_tag", "_")[0].try_cast("double"))
    shares = with_name_key(purchases).withColumn("share", share)
    usual = shares.agg(F.avg("share")).first()[0] or 0.0  # sums are taken around it, which keeps their precision
    sums = shares.withColumn("share", F.col("share") - usual).groupBy(*player, "league").agg(
        F.count(F.lit(1)).alias("n"), F.sum("share").alias("s"), F.sum(F.col("share") * F.col("share")).alias("ss"),
        F.min("share").alias("low"), F.max("share").alias("high"))
    total = sums.groupBy(*player).agg(F.sum("n").alias("all_n"), F.sum("s").alias("all_s"))
    others = F.col("all_n") - F.col("n")
    rows = sums.join(total, player).withColumn("m", F.when(others >= least_purchases, (F.col("all_s") - F.col("s")) / others))
    known = lambda c: F.sum(F.when(F.col("m").isNotNull(), c))
    n, m = F.col("n"), F.col("m")
    # Equal shares may differ in their last digits.
    varies = lambda high, low: F.max(high) - F.min(low) > 1e-12 * (F.lit(abs(usual)) + F.max(F.abs(high)))
    out = rows.groupBy("auction_season", "league").agg(
        F.sum("n").cast("long").alias("purchases"), F.coalesce(known(n), F.lit(0)).cast("long").alias("compared"),
        known(F.col("s")).alias("x"), known(F.col("ss")).alias("xx"), F.sum(n * m).alias("y"), F.sum(n * m * m).alias("yy"), F.sum(F.col("s") * m).alias("xy"),
        varies(F.when(m.isNotNull(), F.col("high")), F.when(m.isNotNull(), F.col("low"))).alias("x_varies"), varies(m, m).alias("y_varies"))
    k = F.col("compared")
    corr = (k * F.col("xy") - F.col("x") * F.col("y")) / F.sqrt((k * F.col("xx") - F.col("x") * F.col("x")) * (k * F.col("yy") - F.col("y") * F.col("y")))
    ratio = F.try_divide(F.col("x") + k * usual, F.col("y") + k * usual)
    return out.select("auction_season", "league", "purchases", "compared", ratio.alias("spend_ratio"),
                      F.when(F.col("x_varies") & F.col("y_varies"), corr).alias("price_corr"))


def website_training_trial(purchases: DataFrame, season_index: DataFrame, preset: Preset = DEFAULT, credits: int = 800) -> DataFrame:
    """Whether auctions collected from websites improve price predictions for local leagues.

    The last but one auction season trains three price models, on local
    purchases (``rose``), on those of websites (``website``) and on ``both``,
    with prices scaled to the same credits.  Each predicts the local price
    points of the last auction season.  Returns n, mae and rmse by choice and
    role, and with a null role over all roles.  Roles without a model in one
    of the choices are left out, so all choices are held against the same
    points.
    """
    budget = F.split("format_tag", "_")[0].try_cast("double")
    scaled = purchases.withColumn("price", F.try_divide(F.col("price") * float(credits), budget))
    last = preset.current_season - 1
    choices = {"rose": ["rose"], "website": ["website"], "both": ["rose", "website"]}
    points = reduce(DataFrame.unionByName, [
        price_points(scaled.where((F.col("auction_season") == last - 1) & F.col("source").isin(sources)), season_index, preset).withColumn("choice", F.lit(choice))
        for choice, sources in choices.items()])
    models = settle_small(price_mean_model(points, preset, F.lit(1.0), by=("choice", "role")).withColumnRenamed("intercept", "m_intercept").drop("n"))
    complete = models.groupBy("role").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(choices))
    models = models.join(complete.select("role"), "role", "left_semi")
    local = price_points(scaled.where((F.col("auction_season") == last) & (F.col("source") == "rose")), season_index, preset)
    errors = local.join(F.broadcast(models), "role").select("choice", "role", (mean_prediction() - F.col("price")).alias("error"))
    return errors.groupingSets([["choice", "role"], ["choice"]], "choice", "role").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))


def league_holdout(purchases: DataFrame, season_index: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Errors of the price model on each league, trained on the purchases of all other leagues.

    Returns n, mae, rmse and the mean actual and predicted price by league and
    role, and with a null role over the league's roles.  A league's own pairs
    of purchase and index count without threshold or floor.
    """
    key = ["auction_season", "role", "name_key"]
    idx = season_index.select(F.col("season").alias("auction_season"), "role", "name_key", "fvm", F.col("players").alias("pairs"))
    bought = with_name_key(purchases).groupBy("league", *key, "price").agg(F.count(F.lit(1)).alias("n"))
    models = models_without_league(bought, idx, purchases.agg(F.max("auction_season")).scalar(), preset)
    rows = bought.join(idx, key).join(broadcast_if_small(settle_small(models)), ["league", "role"])
    n, e, actual = F.col("n") * F.col("pairs"), F.col("predicted") - F.col("price"), F.col("price")
    mean = lambda value: F.sum(n * value) / F.sum(n)
    return rows.withColumn("predicted", mean_prediction()).groupingSets([["league", "role"], ["league"]], "league", "role").agg(
        F.sum(n).cast("long").alias("n"), mean(F.abs(e)).alias("mae"), F.sqrt(mean(e * e)).alias("rmse"),
        mean(actual).alias("mean_actual"), mean(F.col("predicted")).alias("mean_predicted"))


def models_without_league(bought: DataFrame, idx: DataFrame, newest, preset: Preset = DEFAULT) -> DataFrame:
    """The price mean model of every (league, role) from the price points of all other leagues.

    A fit needs only sums over price points.  Those of all leagues are added up
    once; for each league, the points of players that it bought are then taken
    out and put back without its purchases.  So the work grows with the
    purchases, not with leagues times points.
    """
    key = ["auction_season", "role", "name_key"]
    own = bought.groupBy("league", *key).agg(F.sum(F.col("price") * F.col("n")).cast("double").alias("own_sum"), F.sum("n").alias("own_n"))
    everyone = own.groupBy(*key).agg(F.sum("own_sum").alias("all_sum"), F.sum("own_n").alias("all_n"))

    def point(sign: int, total, count):
        return F.struct(F.lit(sign).alias("sign"), F.try_divide(total, count).alias("price"), (count * F.col("pairs")).alias("records"))

    whole = everyone.join(idx, key).select(F.lit(None).cast("string").alias("league"), "auction_season", "role", "fvm",
                                           F.inline(F.array(point(1, F.col("all_sum"), F.col("all_n")))))
    changed = own.join(everyone, key).join(idx, key).select("league", "auction_season", "role", "fvm", F.inline(F.array(
        point(-1, F.col("all_sum"), F.col("all_n")), point(1, F.col("all_sum") - F.col("own_sum"), F.col("all_n") - F.col("own_n")))))
    points = whole.unionByName(changed)
    counts = (F.col("records") >= preset.min_count) & (F.col("fvm") >= lookup(preset.fvm_floor, F.col("role")))
    weight = F.when(F.col("auction_season") == newest, 1.0).otherwise(preset.recency_weight)
    fvm = F.col("fvm").cast("double")
    points = points.select("league", "role", F.when(counts, F.col("sign")).otherwise(0).alias("sign"), weight.alias("w"),
                           F.col("fvm").cast("long").alias("f"), F.sqrt(F.greatest(fvm, F.lit(0.0))).alias("x0"), fvm.alias("x1"),
                           F.coalesce("price", F.lit(0.0)).alias("y"))

    names, one = ["x0", "x1", "y"], F.lit(1.0)
    products = {"w": one, **{f"w_{a}": F.col(a) for a in names}, **{f"w_{a}_{b}": F.col(a) * F.col(b) for i, a in enumerate(names) for b in names[i:]}}
    plain = {"n": F.lit(1), "f": F.col("f"), "ff": F.col("f") * F.col("f")}
    sums = points.groupBy("league", "role").agg(
        *[F.sum(F.col("sign") * F.col("w") * v).alias(c) for c, v in products.items()],
        *[F.sum(F.col("sign") * v).alias(c) for c, v in plain.items()], F.sum(F.col("sign") * F.col("x0")).alias("u"))
    sums = cut_lineage(sums)  # grows with the leagues, and is read twice
    labels = [*products, *plain, "u"]
    total = sums.where(F.col("league").isNull()).select("role", *[F.col(c).alias(f"all_{c}") for c in labels])
    own_sums = sums.where(F.col("league").isNotNull()).join(F.broadcast(total), "role").select(
        "league", "role", *[(F.col(c) + F.col(f"all_{c}")).alias(c) for c in labels]).where(F.col("n") > 0)

    # Index values are whole numbers, so whether they are all the same shows exactly, whatever was taken out.
    square = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    varies = square("n", "ff") > square("f", "f")
    around = lambda a, b: F.col(f"w_{a}_{b}") - F.col(f"w_{a}") * F.col(f"w_{b}") / F.col("w")
    spread = [F.col("f") / F.col("n") - F.pow(F.col("u") / F.col("n"), F.lit(2.0)), F.col("ff") / F.col("n") - F.pow(F.col("f") / F.col("n"), F.lit(2.0))]
    a = [[around("x0", "x0") + preset.ridge_alpha * spread[0], around("x0", "x1")], [around("x0", "x1"), around("x1", "x1") + preset.ridge_alpha * spread[1]]]
    solved = solve_symmetric(own_sums, a, [around("x0", "y"), around("x1", "y")], ["b0", "b1"])
    slope = [F.when(varies, F.col(b)).otherwise(0.0) for b in ("b0", "b1")]
    return solved.select("league", "role", slope[0].alias("coef_sqrt"), slope[1].alias("coef_lin"),
                         ((F.col("w_y") - slope[0] * F.col("w_x0") - slope[1] * F.col("w_x1")) / F.col("w")).alias("m_intercept"))

"""Player table, history panel, index lines, age curves, expected scores and ratings.

Functions take DataFrames and return lazy DataFrames.  Groups (sub-roles,
candidate configs, ages) are key columns, so every fit covers all groups in
one aggregation and nothing loops over groups on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valora.config import DEFAULT, EXTRA_GROUPS, SUB_ROLE_ALIAS, SUB_ROLE_MAJOR, SUB_ROLES, Preset
from valora.functions.columns import (
    age_at,
    clip,
    decay_weight,
    games_weight,
    lookup,
    pearson,
    poly_value,
    round_even,
    strip,
    sub_role,
    transform_index,
)
from valora.operators.linear import fit_line, fit_polynomial
from valora.operators.robust import fit_theil_sen

MEASURES = ("pg", "mv", "mf", "fvm")
MEASURE_TYPES = {"pg": "int", "mv": "double", "mf": "double", "fvm": "int"}


# ----------------------------------------------------------------------------------------------
# players and history


def roster(price_lists: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """The current season's price list, one row per id."""
    return price_lists.where(F.col("season") == preset.current_season).drop("season")


def prepare_players(roster_df: DataFrame, births: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Roster plus age at the season start and empty hand-entry columns."""
    b = births.select("id", "dob")
    return roster_df.join(b, "id", "left").select(
        "id", "role", "role_m", "name", "squad", "price", "fvm",
        age_at(F.col("dob"), preset.current_season).alias("age"),
        F.lit(None).cast("string").alias("mate"),
        F.lit(None).cast("double").alias("regularness"),
    )


def missing_births(roster_df: DataFrame, births: DataFrame) -> DataFrame:
    """Current players without any valid birth date."""
    valid = births.where(F.col("dob").isNotNull()).select("id")
    return roster_df.join(valid, "id", "left_anti").select("id", "name")


def check_roster(players: DataFrame) -> DataFrame:
    """Size, missing ages and id uniqueness of the player table."""
    return players.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("age").isNull()).alias("missing_age"),
        F.count_distinct("id").alias("distinct_ids"),
    ).select(
        F.col("rows").cast("long"), F.col("missing_age").cast("long"), F.col("distinct_ids").cast("long"),
        (F.col("distinct_ids") == F.col("rows")).alias("ids_unique"),
    )


def build_panel(roster_df: DataFrame, season_stats: DataFrame, price_lists: DataFrame,
                preset: Preset = DEFAULT, first: int = 2018) -> DataFrame:
    """Long (id, season) history of current players from the ``first`` season to the one before the current."""
    ids = roster_df.select("id")
    past = F.col("season").between(first, preset.current_season - 1)
    stats = season_stats.where(past).join(ids, "id", "left_semi")
    index = (
        price_lists.where(past)
        .select("id", "season", "fvm").join(ids, "id", "left_semi")
    )
    return stats.join(index, ["id", "season"], "full_outer").select(
        F.col("id").cast("long"), F.col("season").cast("int"),
        F.col("pg").cast("int"), F.col("mv").cast("double"), F.col("mf").cast("double"),
        F.col("fvm").cast("int"),
    )


def history_seasons(preset: Preset = DEFAULT, first: int = 2018) -> list[int]:
    return list(range(preset.current_season - 1, first - 1, -1))


def history_wide(roster_df: DataFrame, panel: DataFrame, seasons: list[int]) -> DataFrame:
    """One row per current player, one column per measure and season, newest first."""
    aggs = []
    for s in seasons:
        for m in MEASURES:
            aggs.append(F.first(F.when(F.col("season") == s, F.col(m)), ignorenulls=True)
                        .cast(MEASURE_TYPES[m]).alias(f"{m}_{s}"))
    wide = panel.where(F.col("season").isin(seasons)).groupBy("id").agg(*aggs)
    return roster_df.select("id").join(wide, "id", "left")


def history_to_long(wide: DataFrame, seasons: list[int]) -> DataFrame:
    """Inverse of :func:`history_wide`: rows whose four values are not all null."""
    entries = [
        F.struct(F.lit(s).alias("season"), *[F.col(f"{m}_{s}").alias(m) for m in MEASURES])
        for s in seasons
    ]
    long = wide.select("id", F.inline(F.array(*entries)))
    all_null = F.col("pg").isNull() & F.col("mv").isNull() & F.col("mf").isNull() & F.col("fvm").isNull()
    return long.where(~all_null)


def season_rank(season_stats: DataFrame) -> DataFrame:
    """k = position of each statistics season in the newest-first list, from 0.

    The window runs over the distinct seasons only, a handful of rows.
    """
    seasons = season_stats.select("season").distinct()
    w = Window.orderBy(F.col("season").desc())
    return seasons.select(F.col("season").cast("int"), (F.row_number().over(w) - 1).cast("int").alias("k"))


def season_delta(panel: DataFrame, ranks: DataFrame) -> DataFrame:
    """fvm minus the same player's fvm in the previous listed season (k + 1)."""
    ranked = panel.join(F.broadcast(ranks), "season", "left")
    prev = ranked.select("id", (F.col("k") - 1).alias("k"), F.col("fvm").alias("prev_fvm"))
    return ranked.join(prev, ["id", "k"], "left").select(
        "id", "season", "fvm", (F.col("fvm") - F.col("prev_fvm")).cast("int").alias("delta"),
    )


def available_seasons(panel: DataFrame) -> DataFrame:
    """Seasons with market index values; the newest is held out when there are two or more."""
    seasons = panel.groupBy("season").agg(F.bool_or(F.col("fvm") > 0).alias("has")).where("has")
    w = Window.orderBy(F.col("season").desc())
    ranked = seasons.select("season", F.row_number().over(w).alias("r"), F.count(F.lit(1)).over(Window.partitionBy()).alias("m"))
    return ranked.select(F.col("season").cast("int"), ((F.col("r") == 1) & (F.col("m") >= 2)).alias("held_out"))


# ----------------------------------------------------------------------------------------------
# groups


def _known_sub(role_m) -> F.Column:
    s = sub_role(role_m)
    return F.when(s.isin(*SUB_ROLES), s)


def group_members(col) -> F.Column:
    """Training groups of a sub-role: itself, and Dd as well for Ds."""
    expr = None
    for sub, extra in EXTRA_GROUPS.items():
        arr = F.array(F.lit(sub), *[F.lit(e) for e in extra])
        expr = F.when(col == sub, arr) if expr is None else expr.when(col == sub, arr)
    return expr.when(col.isNotNull(), F.array(col))


def scoring_group(role_m) -> F.Column:
    """The group whose models score a player: primary sub-role, Ds read as Dd."""
    s = _known_sub(role_m)
    for a, b in SUB_ROLE_ALIAS.items():
        s = F.when(s == a, F.lit(b)).otherwise(s)
    return s


def major_of(grp) -> F.Column:
    return lookup(SUB_ROLE_MAJOR, grp)


def training_pairs(panel: DataFrame, roster_df: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Same-season (fvm, mf, pg) pairs per sub-role group for the index line."""
    subs = roster_df.select("id", _known_sub(F.col("role_m")).alias("sub")).where(F.col("sub").isNotNull())
    rows = panel.where((F.col("pg") >= preset.fvm_min_games) & (F.col("fvm") > 0) & (F.col("mf") > 0))
    return rows.join(subs, "id").select(
        F.explode(group_members(F.col("sub"))).alias("grp"), "id", "season", "fvm", "mf", "pg",
    )


# ----------------------------------------------------------------------------------------------
# index lines


def _specs(candidates: DataFrame) -> DataFrame:
    """Distinct fitting recipes (major, method, cap, transform); configs sharing one tie exactly."""
    return candidates.select(
        "major", "method", F.coalesce(F.col("cap"), F.lit(-1.0)).alias("cap_key"), "cap", "transform",
    ).distinct()


def fit_spec_lines(pairs: DataFrame, candidates: DataFrame, preset: Preset = DEFAULT,
                   extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One line per (fitting recipe, group): major, method, cap_key, transform, grp, n, slope, intercept.

    ``extra_keys`` are further columns of ``pairs`` that split the fits, such
    as a scope telling all-season fits from hold-out training fits, so both
    are fitted in one pass.
    """
    specs = F.broadcast(_specs(candidates))
    data = pairs.withColumn("major", major_of(F.col("grp"))).join(specs, "major")
    data = data.withColumn("x", transform_index(F.col("fvm"), F.col("transform"), F.col("cap")))
    keys = [*extra_keys, "major", "method", "cap_key", "transform", "grp"]
    lin = fit_line(data.where(F.col("method") == "linear"), keys, F.col("x"), F.col("mf"),
                   games_weight(F.col("pg"), preset.games_cap))
    ts = fit_theil_sen(data.where(F.col("method") == "theilsen"), keys, F.col("x"), F.col("mf"))
    return lin.unionByName(ts)


def lines_for_configs(spec_lines: DataFrame, candidates: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Index line per (config, grp) with at least ``min_line_rows`` pairs."""
    cfg = candidates.select("config", "major", "method",
                            F.coalesce(F.col("cap"), F.lit(-1.0)).alias("cap_key"), "transform")
    return (
        spec_lines.where(F.col("n") >= preset.min_line_rows)
        .join(F.broadcast(cfg), ["major", "method", "cap_key", "transform"])
        .select("config", "grp", F.col("n").cast("long"), "slope", "intercept")
    )


def fit_scoped_lines(pairs: DataFrame, candidates: DataFrame, held_out, preset: Preset = DEFAULT) -> DataFrame:
    """Recipe lines of scope ``all`` (every season) and ``train`` (without the held-out season) in one pass."""
    both = pairs.withColumn("scope", F.lit("all")).unionByName(
        pairs.where(F.col("season") != F.lit(held_out)).withColumn("scope", F.lit("train")))
    return fit_spec_lines(both, candidates, preset, extra_keys=("scope",))


def score_holdout(pairs: DataFrame, lines: DataFrame, candidates: DataFrame, held_out,
                  preset: Preset = DEFAULT) -> DataFrame:
    """Hold-out errors of config lines fitted without the held-out season (see :func:`validate_holdout`)."""
    test = pairs.where(F.col("season") == F.lit(held_out))
    tf = candidates.select("config", "major", "transform")
    scored = (
        test.withColumn("major", major_of(F.col("grp")))
        .join(lines, "grp")
        .join(F.broadcast(tf), ["config", "major"])
        .select("config", "grp", "mf",
                (F.col("slope") * transform_index(F.col("fvm"), F.col("transform")) + F.col("intercept")).alias("pred"))
    )
    enough = scored.groupBy("config", "grp").count().where(F.col("count") >= preset.min_test_rows).drop("count")
    kept = scored.join(enough, ["config", "grp"], "left_semi")
    e = F.col("pred") - F.col("mf")
    out = kept.rollup("config", "grp").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        pearson("pred", "mf").alias("r"),
        F.grouping("config").alias("_g"),
    )
    return out.where(F.col("_g") == 0).select(
        "config", "grp", F.col("n").cast("long"), "mae", "rmse",
        F.when(~F.isnan("r"), F.col("r")).alias("r"),
    )


def fit_index_lines(pairs: DataFrame, candidates: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    return lines_for_configs(fit_spec_lines(pairs, candidates, preset), candidates, preset)


def holdout_season(avail: DataFrame):
    """Scalar subquery: the held-out season, null when there is none."""
    return avail.where(F.col("held_out")).agg(F.max("season")).scalar()


def validate_holdout(pairs: DataFrame, candidates: DataFrame, avail: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Season hold-out error per (config, grp) and pooled per config (grp null)."""
    h = holdout_season(avail)
    lines = fit_index_lines(pairs.where(F.col("season") != F.lit(h)), candidates, preset)
    return score_holdout(pairs, lines, candidates, h, preset)


def tune_index_model(validation: DataFrame, candidates: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Rank configs by pooled hold-out error; flag the automatic and the selected one.

    The ranking window runs over the configs only (one row each).
    """
    configs = candidates.select("config").distinct()
    pooled = validation.where(F.col("grp").isNull()).select("config", "n", "mae", "rmse")
    t = configs.join(pooled, "config", "left")
    order = Window.orderBy(F.round("mae", 10).asc_nulls_last(), F.col("n").desc_nulls_last(), F.col("config").asc())
    everything = Window.partitionBy()
    t = t.withColumn("auto_best", F.row_number().over(order) == 1)
    forced = F.lit(preset.forced_config) if preset.forced_config else F.lit(None).cast("string")
    has_forced = F.max((F.col("config") == forced).cast("int")).over(everything) == 1
    return t.select(
        "config", F.col("n").cast("long"), "mae", "rmse", "auto_best",
        F.when(F.coalesce(has_forced, F.lit(False)), F.col("config") == forced)
        .otherwise(F.col("auto_best")).alias("selected"),
    )


def selected_config(tuning: DataFrame):
    """Scalar subquery: the config used for scoring."""
    return tuning.where(F.col("selected")).agg(F.min("config")).scalar()


# ----------------------------------------------------------------------------------------------
# age curves


def age_points(panel: DataFrame, players: DataFrame, ranks: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Past-age observations with season-decay weights per sub-role group."""
    subs = players.select("id", "age", _known_sub(F.col("role_m")).alias("sub")).where(
        F.col("sub").isNotNull() & F.col("age").isNotNull()
    )
    rows = panel.where(F.col("mf").isNotNull()).join(subs, "id").join(F.broadcast(ranks), "season")
    rows = rows.select("id", "season", "pg", "mf", "age", "k", F.explode(group_members(F.col("sub"))).alias("grp"))
    thr = lookup(preset.age_games, F.col("grp"))
    past = (F.col("age") - 1 - F.col("k")).cast("int")
    return rows.where((F.col("pg") >= thr) & (past <= preset.age_max)).select(
        "grp", "id", "season", past.alias("past_age"), "mf",
        decay_weight(F.col("k"), preset.season_decay).alias("weight"),
    )


def age_weighted_means(points: DataFrame) -> DataFrame:
    return points.groupBy("grp", "past_age").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("weight").alias("weight_sum"),
        (F.sum(F.col("weight") * F.col("mf")) / F.sum("weight")).alias("mean_mf"),
    )


def fit_age_curves(means: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Unweighted quadratic through each group's per-age means (3 ages at least)."""
    fit = fit_polynomial(means, ["grp"], F.col("past_age"), F.col("mean_mf"), 2)
    return fit.where((F.col("n") >= preset.min_curve_ages) & ~F.col("singular")).select(
        "grp", F.col("n").cast("long").alias("n_ages"), "c0", "c1", "c2",
    )


# ----------------------------------------------------------------------------------------------
# scores and ratings


def _score_inputs(players, panel, lines, curves, candidates, config_col):
    """Per player and config: blend parameters, line, curve and last-season history."""
    newest = panel.agg(F.max("season")).scalar()
    last = panel.where(F.col("season") == newest).select("id", F.col("mf").alias("mf_last"), F.col("pg").alias("pg_last"))
    base = players.select("id", "role", "fvm", "age", scoring_group(F.col("role_m")).alias("grp"))
    base = base.withColumn("major", major_of(F.col("grp")))
    return (
        base.join(config_col, "major", "left")
        .join(lines, ["config", "grp"], "left")
        .join(F.broadcast(curves.select("grp", "c0", "c1", "c2")), "grp", "left")
        .join(last, "id", "left")
    )


def _index_pred(preset: Preset):
    line = F.col("slope") * transform_index(F.col("fvm"), F.col("transform")) + F.col("intercept")
    return F.when(F.col("slope").isNotNull() & F.col("fvm").isNotNull(), F.col("scale") * line) \
        .otherwise(F.lit(preset.default_index_pred))


def _curve(x):
    return poly_value([F.col("c0"), F.col("c1"), F.col("c2")], x)


def _history(threshold, preset: Preset):
    has_curve = F.col("c0").isNotNull()
    step = _curve(F.col("age").cast("double")) - _curve(F.col("age").cast("double") - 1)
    recent = (F.col("mf_last").isNotNull() & (F.col("mf_last") != 0) & (F.col("pg_last") >= threshold))
    return (
        F.when(has_curve & recent, F.col("mf_last") + F.col("age_mod") * step)
        .when(has_curve, _curve(F.col("age").cast("double")))
        .otherwise(_index_pred(preset))
    )


def expected_score(players, panel, lines, curves, candidates, tuning, preset: Preset = DEFAULT) -> DataFrame:
    """Production expected score: index prediction blended with history and the age curve."""
    cfg = selected_config(tuning)
    params = candidates.where(F.col("config") == cfg).select("config", "major", "transform", "w_fvm", "age_mod", "scale")
    rows = _score_inputs(players, panel, lines, curves, candidates, F.broadcast(params))
    blend = F.col("w_fvm") * _index_pred(preset) + (1 - F.col("w_fvm")) * _history(F.lit(preset.history_min_games), preset)
    ok = F.col("age").isNotNull() & F.col("grp").isNotNull()
    return rows.select("id", "grp", F.when(ok, round_even(blend, 2)).alias("expmf"))


def expected_score_detail(players, panel, lines, curves, candidates, preset: Preset = DEFAULT) -> DataFrame:
    """Expected score of every config with both components; history needs the group's games threshold."""
    params = candidates.select("config", "major", "transform", "w_fvm", "age_mod", "scale")
    rows = _score_inputs(players, panel, lines, curves, candidates, F.broadcast(params)).where(F.col("config").isNotNull())
    ok = F.col("age").isNotNull() & F.col("grp").isNotNull()
    idx = _index_pred(preset)
    hist = _history(lookup(preset.age_games, F.col("grp")), preset)
    # A player without a known sub-role has no parameters and no score, but a row in every config.
    configs = candidates.agg(F.collect_set("config").alias("configs"))
    unknown = players.where(scoring_group(F.col("role_m")).isNull()).select("id")
    missing = unknown.join(F.broadcast(configs), F.size("configs") > 0).select(F.explode("configs").alias("config"), "id")
    none = F.lit(None).cast("double")
    return missing.select("config", "id", none.alias("index_pred"), none.alias("history"), none.alias("expmf")).unionByName(rows.select(
        "config", "id",
        F.when(ok, idx).alias("index_pred"),
        F.when(ok, hist).alias("history"),
        F.when(ok, round_even(F.col("w_fvm") * idx + (1 - F.col("w_fvm")) * hist, 2)).alias("expmf"),
    ))


def expected_score_additive(players, panel, lines, curves, candidates, tuning, preset: Preset = DEFAULT) -> DataFrame:
    """Index prediction plus 0.2 of the age-curve step, without a history term."""
    cfg = selected_config(tuning)
    params = candidates.where(F.col("config") == cfg).select("config", "major", "transform", "w_fvm", "age_mod", "scale")
    rows = _score_inputs(players, panel, lines, curves, candidates, F.broadcast(params))
    age = F.col("age").cast("double")
    step = F.when(F.col("c0").isNotNull(), _curve(age) - _curve(age - 1)).otherwise(F.lit(0.0))
    ok = F.col("age").isNotNull() & F.col("grp").isNotNull()
    return rows.select("id", F.when(ok, round_even(_index_pred(preset) + 0.2 * step, 2)).alias("expmf"))


def pooled_moments(panel: DataFrame, roster_df: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Per-role mean and sample std of season scores, all seasons pooled."""
    rows = panel.where((F.col("pg") >= preset.rating_min_games) & F.col("mf").isNotNull())
    rows = rows.join(roster_df.select("id", "role").where(F.col("role").isNotNull()), "id")
    return rows.groupBy("role").agg(
        F.count(F.lit(1)).alias("n"), F.avg("mf").alias("mean_mf"), F.stddev_samp("mf").alias("std_mf"),
    ).select("role", F.col("n").cast("long"), "mean_mf",
             F.when(~F.isnan("std_mf"), F.col("std_mf")).alias("std_mf"))


def rating_expr(expmf, mean, std) -> F.Column:
    """1-5 rating of a score from its role's moments; null never clips to 1."""
    z = (expmf - mean) / std
    ok = expmf.isNotNull() & mean.isNotNull() & std.isNotNull() & (std != 0)
    return F.when(ok, round_even(clip(1 + (z + 4) / 6.5 * 4, 1.0, 5.0), 1))


def player_rating(scores: DataFrame, players: DataFrame, moments: DataFrame) -> DataFrame:
    rows = scores.join(players.select("id", "role"), "id").join(F.broadcast(moments), "role", "left")
    return rows.select("id", "role", rating_expr(F.col("expmf"), F.col("mean_mf"), F.col("std_mf")).alias("myrating"))


def rate_players(players: DataFrame, scores: DataFrame, moments: DataFrame) -> DataFrame:
    rows = players.join(scores.select("id", "expmf"), "id", "left").join(F.broadcast(moments), "role", "left")
    return rows.select(
        "id", "role", "role_m", "name", "squad", "price", "fvm", "age", "mate", "regularness", "expmf",
        rating_expr(F.col("expmf"), F.col("mean_mf"), F.col("std_mf")).alias("myrating"),
    )


def check_scores(rated: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Per role and overall: rows, mean score, out-of-bound scores, rating range and nulls."""
    lo = lookup({k: v[0] for k, v in preset.score_bounds.items()}, F.col("role"))
    hi = lookup({k: v[1] for k, v in preset.score_bounds.items()}, F.col("role"))
    oob = F.col("expmf").isNotNull() & lo.isNotNull() & ((F.col("expmf") < lo) | (F.col("expmf") > hi))
    out = rated.rollup("role").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("expmf").alias("mean_expmf"),
        F.count_if(oob).alias("out_of_bounds"),
        F.min("myrating").alias("min_rating"),
        F.max("myrating").alias("max_rating"),
        F.avg("myrating").alias("mean_rating"),
        F.count_if(F.col("myrating").isNull()).alias("null_ratings"),
        F.grouping("role").alias("_g"),
    )
    return out.where((F.col("_g") == 1) | F.col("role").isNotNull()).select(
        "role", F.col("rows").cast("long"), "mean_expmf", F.col("out_of_bounds").cast("long"),
        "min_rating", "max_rating", "mean_rating", F.col("null_ratings").cast("long"),
    )


def score_distribution(rated: DataFrame) -> DataFrame:
    rows = rated.where(F.col("expmf").isNotNull() & F.col("role").isNotNull())
    return rows.groupBy("role").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("expmf").alias("mean"),
        F.stddev_samp("expmf").alias("std"),
        F.percentile("expmf", 0.05).alias("p5"),
        F.percentile("expmf", 0.95).alias("p95"),
    ).withColumn("std", F.when(~F.isnan("std"), F.col("std")))


def fvm_score_correlation(pairs: DataFrame) -> DataFrame:
    out = pairs.groupBy("grp", "season").agg(F.count(F.lit(1)).alias("n"), pearson("fvm", "mf").alias("r"))
    return out.select("grp", "season", F.col("n").cast("long"),
                      F.when(F.col("n") >= 2, F.col("r")).alias("r"))


def mean_profile(df: DataFrame, x: str) -> DataFrame:
    """Unweighted mean mf per (grp, x) with the group mean.

    The group mean comes from the aggregated rows, so no window ever holds a
    whole group's raw rows.
    """
    agg = df.groupBy("grp", x).agg(F.count(F.lit(1)).alias("n"), F.sum("mf").alias("s"))
    g = Window.partitionBy("grp")
    return agg.select(
        "grp", x, F.col("n").cast("long"), (F.col("s") / F.col("n")).alias("mean_mf"),
        (F.sum("s").over(g) / F.sum("n").over(g)).alias("group_mean"),
    )


def lookup_names(targets: DataFrame, rated: DataFrame) -> DataFrame:
    """Each requested name with the smallest-id rated player of that stripped name."""
    best = rated.groupBy(strip(F.col("name")).alias("key")).agg(
        F.min(F.struct("id", "role", "expmf")).alias("m")
    )
    return targets.join(best, strip(targets["name"]) == best["key"], "left").select(
        targets["name"], "target", F.col("m.id").alias("id"), F.col("m.role").alias("role"),
        F.col("m.expmf").alias("expmf"),
    )


def score_model_curve(curves: DataFrame, lines: DataFrame, pairs: DataFrame, candidates: DataFrame,
                      tuning: DataFrame, points: int = 50, ages=(18, 40)) -> DataFrame:
    """Age curves on integer ages and the selected config's index lines on an even grid."""
    age = curves.select("grp", "c0", "c1", "c2", F.posexplode(F.sequence(F.lit(ages[0]), F.lit(ages[1])))).select(
        F.lit("age").alias("kind"), "grp", F.col("pos").cast("int").alias("point"),
        F.col("col").cast("double").alias("x"),
        poly_value([F.col("c0"), F.col("c1"), F.col("c2")], F.col("col").cast("double")).alias("value"),
    )
    cfg = selected_config(tuning)
    rng = pairs.groupBy("grp").agg(F.min("fvm").alias("lo"), F.max("fvm").alias("hi"))
    tf = candidates.where(F.col("config") == cfg).select("major", "transform")
    sel = lines.where(F.col("config") == cfg).withColumn("major", major_of(F.col("grp")))
    grid = sel.join(rng, "grp").join(F.broadcast(tf), "major").select(
        "grp", "slope", "intercept", "transform", "lo", "hi",
        F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))),
    )
    x = F.when(F.col("hi") == F.col("lo"), F.col("lo").cast("double")).otherwise(
        F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("col") / F.lit(float(points - 1)))
    idx = grid.select(
        F.lit("index").alias("kind"), "grp", F.col("col").cast("int").alias("point"), x.alias("x"),
        "slope", "intercept", "transform",
    ).select("kind", "grp", "point", "x",
             (F.col("slope") * transform_index(F.col("x"), F.col("transform")) + F.col("intercept")).alias("value"))
    return age.unionByName(idx)

"""Exploratory and archived models: multi-feature price regressors, cross-validation,
blend calibration and index-fit diagnostics.

The multi-feature fits reuse the grouped moments of
:mod:`valora.operators.linear`; cross-validation derives each fold's training
moments as total minus fold, so one aggregation serves every fold and repeat;
calibration reduces the target players to per-role sums of products, so the
62,500-point grid is evaluated in closed form without touching player rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valora.config import DEFAULT, MAJOR_ROLES, Preset
from valora.functions.columns import games_weight, lookup, pearson, poly_value, round_even, strip
from valora.operators.linear import fit_least_squares, fit_polynomial, solve_symmetric
from valora.operators.sparse import fit_lasso as lasso_fit
from valora.operators.sparse import fit_linear_svr as svr_fit
from valora.operators.sparse import lasso_from_moments
from valora.plans.rating import major_of, scoring_group

LEGACY_FEATURES = ("squad", "price", "myrating", "regularness", "fvm")
SHORT_FEATURES = ("squad", "myrating", "fvm")
LASSO_FEATURES = {"P": LEGACY_FEATURES, "D": LEGACY_FEATURES, "C": SHORT_FEATURES, "A": SHORT_FEATURES}
TARGETS = ("expprice", "expstd")


def legacy_rows(export: DataFrame, clubs: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Export rows with club strength; missing features read as 0; attackers need fvm >= 20."""
    rows = export.join(clubs.select("id", "squad_value"), "id", "left").select(
        "id", "role",
        F.coalesce(F.col("squad_value").cast("double"), F.lit(0.0)).alias("squad"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in LEGACY_FEATURES[1:]],
        F.col("fvm").alias("raw_fvm"), "expprice", "expstd",
    )
    return rows.where(F.col("role").isNull() | (F.col("role") != "A") | (F.col("raw_fvm") >= preset.legacy_attacker_min_fvm))


def legacy_long(rows: DataFrame) -> DataFrame:
    """One row per (legacy row with a role, target) with the target value in ``y``."""
    t = F.array(*[F.struct(F.lit(n).alias("target"), F.col(n).cast("double").alias("y")) for n in TARGETS])
    return rows.select("id", "role", *LEGACY_FEATURES, F.inline(t)).where(F.col("role").isNotNull() & F.col("y").isNotNull())


def _coef_table(fit: DataFrame, p: int) -> DataFrame:
    return fit.select("role", "target", F.col("n").cast("long"), "intercept",
                      F.array(*[F.col(f"b{k}") for k in range(p)]).alias("coefs"))


def fit_multi_ols(long: DataFrame) -> DataFrame:
    """OLS per (role, target) on squad, myrating, fvm; singular systems give no row."""
    fit = fit_least_squares(long, ["role", "target"], [F.col(c) for c in SHORT_FEATURES], F.col("y"))
    return _coef_table(fit.where(~F.col("singular")), len(SHORT_FEATURES))


def fit_ridge_legacy(long: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Ridge with alpha * I on the five raw legacy features per (role, target)."""
    fit = fit_least_squares(long, ["role", "target"], [F.col(c) for c in LEGACY_FEATURES], F.col("y"),
                            penalty="ridge", alpha=preset.legacy_alpha)
    return _coef_table(fit, len(LEGACY_FEATURES))


def fit_lasso(long: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Lasso per (role, target): five features for P and D, three for C and A."""
    parts = []
    for feats in (LEGACY_FEATURES, SHORT_FEATURES):
        roles = [r for r, f in LASSO_FEATURES.items() if f == feats]
        parts.append(lasso_fit(long.where(F.col("role").isin(*roles)), ["role", "target"],
                               [F.col(c) for c in feats], F.col("y"), preset.legacy_alpha))
    return parts[0].unionByName(parts[1])


def fit_linear_svr(long: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    return svr_fit(long, ["role", "target"], [F.col(c) for c in LEGACY_FEATURES], F.col("y"),
                   c=preset.svr_c, epsilon=preset.svr_epsilon)


def predict_multi_feature(rows: DataFrame, lasso: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Price from the role's lasso model of expprice; spread fixed at 1."""
    m = lasso.where(F.col("target") == "expprice").select("role", "intercept", "coefs")
    feats = F.when(F.col("role").isin("P", "D"), F.array(*[F.col(c) for c in LEGACY_FEATURES])) \
        .otherwise(F.array(*[F.col(c) for c in SHORT_FEATURES]))
    pred = F.col("intercept") + F.aggregate(
        F.zip_with(F.col("coefs"), feats, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    out = rows.join(F.broadcast(m), "role", "left")
    return out.select(
        "id",
        F.when(F.col("intercept").isNotNull(), F.greatest(round_even(pred), F.lit(float(preset.price_min)))).cast("int").alias("expprice"),
        F.when(F.col("intercept").isNotNull(), F.lit(1)).cast("int").alias("expstd"),
    )


# ----------------------------------------------------------------------------------------------
# cross-validation


def _raw_sums(df: DataFrame, by, feats):
    p = len(feats)
    aggs = [F.count(F.lit(1)).cast("double").alias("s_n"), F.sum("y").alias("s_y"), F.sum(F.col("y") * F.col("y")).alias("s_yy")]
    for j in range(p):
        aggs.append(F.sum(feats[j]).alias(f"s_x{j}"))
        aggs.append(F.sum(F.col(feats[j]) * F.col("y")).alias(f"s_x{j}y"))
        for k in range(j, p):
            aggs.append(F.sum(F.col(feats[j]) * F.col(feats[k])).alias(f"s_x{j}x{k}"))
    return df.groupBy(*by).agg(*aggs)


def cross_validate(long: DataFrame, folds: int = 10, repeats: int = 8, seed: int = 42,
                   alpha: float = 1.0, metric: str = "mse") -> DataFrame:
    """Repeated k-fold error of the OLS (three features) and ridge (five) legacy regressors.

    Folds come from a hash of the player id, repeat and seed.  Training
    moments are the group total minus the fold, so all folds of all repeats
    are fitted from one aggregation and scored with one join.  Returns per
    (model, role, target): folds, repeats, mean and population std of the
    per-fold error.
    """
    rows = long.select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat"))
    rows = rows.withColumn("fold", F.pmod(F.xxhash64(F.col("id"), F.col("repeat"), F.lit(seed)), F.lit(folds)).cast("int"))
    keys = ["role", "target", "repeat", "fold"]
    out = []
    for model, feats, penalty in (("ols", SHORT_FEATURES, 0.0), ("ridge", LEGACY_FEATURES, alpha)):
        p = len(feats)
        fold_sums = _raw_sums(rows, keys, feats)
        sums = [c for c in fold_sums.columns if c.startswith("s_")]
        tot = Window.partitionBy("role", "target", "repeat")
        train = fold_sums.select(*keys, *[(F.sum(c).over(tot) - F.col(c)).alias(c) for c in sums])
        n = F.col("s_n")
        mean = {j: F.col(f"s_x{j}") / n for j in range(p)}
        a = [[F.col(f"s_x{min(i, j)}x{max(i, j)}") - n * mean[i] * mean[j] + (F.lit(penalty) if i == j else F.lit(0.0))
              for j in range(p)] for i in range(p)]
        b = [F.col(f"s_x{j}y") - n * mean[j] * F.col("s_y") / n for j in range(p)]
        solved = solve_symmetric(train.where(n > p), a, b, [f"b{k}" for k in range(p)])
        icpt = F.col("s_y") / n
        for k in range(p):
            icpt = icpt - F.col(f"b{k}") * mean[k]
        models = solved.where(~F.col("singular")).select(*keys, icpt.alias("intercept"), *[f"b{k}" for k in range(p)])
        scored = rows.join(models, keys)
        pred = F.col("intercept")
        for k, c in enumerate(feats):
            pred = pred + F.col(f"b{k}") * F.col(c)
        e = pred - F.col("y")
        loss = F.abs(e) if metric == "mae" else e * e
        per_fold = scored.groupBy(*keys).agg(F.avg(loss).alias("err"))
        out.append(per_fold.groupBy("role", "target").agg(
            F.count(F.lit(1)).cast("long").alias("folds"),
            F.count_distinct("repeat").cast("long").alias("repeats"),
            F.avg("err").alias("mean_error"), F.stddev_pop("err").alias("std_error"),
        ).select(F.lit(model).alias("model"), F.lit(metric).alias("metric"), "*"))
    return out[0].unionByName(out[1])


def cross_validate_lasso(long: DataFrame, folds: int = 10, repeats: int = 8, preset: Preset = DEFAULT, block_ids: int = 4096) -> DataFrame:
    """Repeated k-fold error of the L1 price model: role, target, n, mse_mean and mse_std over all folds.

    Groups with fewer rows than folds are left out.
    Player i of a group, by id, is in fold (i + r * (i // folds)) % folds of
    repeat r, which depends on i modulo folds**2 only.  Rows are therefore
    reduced once to sums for each such remainder; each fold's training sums
    and error follow from these.  Positions are counted in blocks of ids, so
    no task sorts a whole group.
    """
    by, cells, p = ["role", "target"], folds * folds, len(LEGACY_FEATURES)
    rows = long.withColumn("block", F.floor(F.col("id") / block_ids))
    blocks = rows.groupBy(*by, "block").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy(*by).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*by, "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(*by, "block").orderBy("id")) - 1
    means = long.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(f"m{k}") for k, c in enumerate([*LEGACY_FEATURES, "y"])])
    means = means.where(F.col("rows") >= folds).drop("rows")
    rows = rows.withColumn("place", place).join(blocks, [*by, "block"]).join(F.broadcast(means), by)  # two means a role
    z = [F.col(c) - F.col(f"m{k}") for k, c in enumerate([*LEGACY_FEATURES, "y"])] + [F.lit(1.0)]
    sums = rows.groupBy(*by, ((F.col("place") + F.col("before")) % cells).cast("int").alias("cell")).agg(
        *[F.sum(z[j] * z[k]).alias(f"s{j}_{k}") for j in range(p + 2) for k in range(j, p + 2)])
    alpha = preset.legacy_alpha

    def errors(pdf: pd.DataFrame) -> pd.DataFrame:
        role, target = pdf["role"].iloc[0], pdf["target"].iloc[0]
        used = [LEGACY_FEATURES.index(c) for c in LASSO_FEATURES.get(role, SHORT_FEATURES)]
        moments = np.zeros((cells, p + 2, p + 2))
        for j in range(p + 2):
            for k in range(j, p + 2):
                moments[pdf["cell"], j, k] = moments[pdf["cell"], k, j] = pdf[f"s{j}_{k}"]
        total, found, cell = moments.sum(0), [], np.arange(cells)
        for r in range(repeats):
            for fold in range(folds):
                test = moments[(cell + r * (cell // folds)) % folds == fold].sum(0)
                train = total - test
                n = train[-1, -1]
                mean = train[-1] / n
                centred = train - n * np.outer(mean, mean)
                beta, _ = lasso_from_moments(centred[np.ix_(used, used)], centred[used, p], centred[p, p], int(n), alpha)
                residual = np.zeros(p + 2)  # y - x.beta - intercept, as weights of the columns
                residual[used], residual[p] = -beta, 1.0
                residual[-1] = -(mean[p] - beta @ mean[used])
                found.append(max(residual @ test @ residual, 0.0) / test[-1, -1])
        return pd.DataFrame({"role": [role], "target": [target], "n": [round(total[-1, -1])], "mse_mean": [np.mean(found)], "mse_std": [np.std(found)]})

    # A group has one row for each remainder, whatever its size.
    return sums.groupBy(*by).applyInPandas(errors, "role string, target string, n long, mse_mean double, mse_std double")


# ----------------------------------------------------------------------------------------------
# calibration


def calibration_grid(spark) -> DataFrame:
    """Blend weight and scale candidates per major role and age weight (the search space)."""
    ages = [a / 10 for a in range(0, 5)]
    space = {
        "P": ([0.8], [1.0]),
        "D": ([0.3, 0.4, 0.5, 0.6, 0.7], [1.00, 1.05, 1.10, 1.15]),
        "C": ([0.4, 0.5, 0.6, 0.7, 0.8], [1.00, 1.05, 1.10, 1.15, 1.20]),
        "A": ([0.6, 0.7, 0.8, 0.9, 1.0], [1.00, 1.05, 1.10, 1.15, 1.20]),
    }
    rows = [(m, am, w, s) for m, (ws, ss) in space.items() for am in ages for w in ws for s in ss]
    schema = T.StructType([T.StructField("major", T.StringType()), T.StructField("age_mod", T.DoubleType()),
                           T.StructField("w", T.DoubleType()), T.StructField("scale", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def calibration_components(targets, players, panel, lines, curves, preset: Preset = DEFAULT) -> DataFrame:
    """Per target name: the matched player's index prediction and history parts."""
    newest = panel.agg(F.max("season")).scalar()
    last = panel.where(F.col("season") == newest).select("id", F.col("mf").alias("mf_last"), F.col("pg").alias("pg_last"))
    best = players.groupBy(strip(F.col("name")).alias("key")).agg(F.min(F.struct("id")).alias("m"))
    hit = targets.join(best, strip(targets["name"]) == best["key"], "left").select(
        targets["name"], "target", F.col("m.id").alias("id"))
    p = players.select("id", "fvm", "age", scoring_group(F.col("role_m")).alias("grp"))
    rows = hit.join(p, "id", "left").join(lines, "grp", "left").join(F.broadcast(curves), "grp", "left").join(last, "id", "left")
    age = F.col("age").cast("double")

    def curve(x):
        return poly_value([F.col("c0"), F.col("c1"), F.col("c2")], x)

    tf = F.when(F.col("transform") == "sqrt", F.sqrt(F.col("fvm").cast("double"))).otherwise(F.col("fvm").cast("double"))
    fvm_perf = F.when(F.col("slope").isNotNull() & F.col("fvm").isNotNull(), F.col("slope") * tf + F.col("intercept")) \
        .otherwise(F.lit(preset.default_index_pred))
    recent = (F.col("mf_last").isNotNull() & F.col("pg_last").isNotNull() & (F.col("mf_last") != 0) &
              (F.col("pg_last") >= lookup(preset.age_games, F.col("grp"))) & F.col("c0").isNotNull())
    return rows.select(
        "name", "target", "id", major_of(F.col("grp")).alias("major"),
        fvm_perf.alias("f"),
        F.when(recent, F.col("mf_last")).when(F.col("c0").isNotNull(), curve(age)).otherwise(fvm_perf).alias("hb"),
        F.when(recent, curve(age) - curve(age - 1)).otherwise(F.lit(0.0)).alias("hd"),
    )


def calibrate_blend(components: DataFrame, grid: DataFrame, missing_penalty: float = 10.0) -> DataFrame:
    """Blend weights, scales and age weight with the lowest mean squared error on the targets.

    A target without a matching player costs ``missing_penalty``.  Roles are
    independent given the age weight, so each role's best (weight, scale) is
    chosen per age weight (ties to the first in search order) and the age
    weights are then compared on the summed error.
    """
    matched = components.where(F.col("id").isNotNull() & F.col("major").isNotNull() & F.col("hb").isNotNull())
    sums = matched.groupBy("major").agg(
        *[F.sum(e).alias(n) for n, e in {
            "ff": F.col("f") * F.col("f"), "fb": F.col("f") * F.col("hb"), "fd": F.col("f") * F.col("hd"),
            "ft": F.col("f") * F.col("target"), "bb": F.col("hb") * F.col("hb"), "bd": F.col("hb") * F.col("hd"),
            "dd": F.col("hd") * F.col("hd"), "bt": F.col("hb") * F.col("target"), "dt": F.col("hd") * F.col("target"),
            "tt": F.col("target") * F.col("target"),
        }.items()],
        F.count(F.lit(1)).alias("n"),
    )
    g = grid.join(F.broadcast(sums), "major", "left")
    a = F.col("w") * F.col("scale")
    b = 1 - F.col("w")
    am = F.col("age_mod")
    hh = F.col("bb") + 2 * am * F.col("bd") + am * am * F.col("dd")
    fh = F.col("fb") + am * F.col("fd")
    ht = F.col("bt") + am * F.col("dt")
    se = a * a * F.col("ff") + b * b * hh + F.col("tt") + 2 * a * b * fh - 2 * a * F.col("ft") - 2 * b * ht
    g = g.withColumn("se", F.coalesce(F.greatest(se, F.lit(0.0)), F.lit(0.0)))
    best_role = g.groupBy("major", "age_mod").agg(
        F.min_by(F.struct("w", "scale", "se"), F.struct(F.round("se", 10), F.col("w"), F.col("scale"))).alias("b"))
    n_targets = components.agg(F.count(F.lit(1))).scalar()
    n_missing = components.where(F.col("id").isNull() | F.col("major").isNull() | F.col("hb").isNull()).agg(F.count(F.lit(1))).scalar()
    per_age = best_role.groupBy("age_mod").agg(
        F.sum("b.se").alias("se"),
        *[F.max(F.when(F.col("major") == m, F.col("b.w"))).alias(f"w_{m.lower()}") for m in MAJOR_ROLES],
        *[F.max(F.when(F.col("major") == m, F.col("b.scale"))).alias(f"scale_{m.lower()}") for m in MAJOR_ROLES],
    )
    best = per_age.agg(F.min_by(F.struct(*per_age.columns), F.struct(F.round("se", 10), F.col("age_mod"))).alias("r"))
    mse = (F.col("r.se") + F.lit(missing_penalty) * n_missing) / n_targets
    return best.select(
        F.col("r.age_mod").alias("age_mod"),
        *[F.col(f"r.w_{m.lower()}").alias(f"w_{m.lower()}") for m in MAJOR_ROLES],
        *[F.col(f"r.scale_{m.lower()}").alias(f"scale_{m.lower()}") for m in MAJOR_ROLES],
        mse.alias("mse"), n_targets.cast("long").alias("targets"), n_missing.cast("long").alias("missing"),
    )


# ----------------------------------------------------------------------------------------------
# index-fit diagnostics


def _metrics(df: DataFrame, by, pred, y) -> DataFrame:
    e = pred - y
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("n"), pearson(pred, y).alias("r"),
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
    ).withColumn("r", F.when(~F.isnan("r"), F.col("r")))


def fit_diagnostics(pairs: DataFrame, preset: Preset = DEFAULT, min_games: int = 22) -> DataFrame:
    """In-sample linear, quadratic and weighted quadratic fits of mf on fvm per group."""
    rows = pairs.where((F.col("grp") != "Ds") & (F.col("pg") >= min_games))
    ok = rows.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("fvm").alias("d")) \
        .where((F.col("n") >= 3) & (F.col("d") >= 3)).select("grp")
    rows = rows.join(ok, "grp", "left_semi")
    x = F.col("fvm").cast("double")
    out = []
    for model, deg, w in (("linear", 1, None), ("quadratic", 2, None),
                          ("quadratic_weighted", 2, games_weight(F.col("pg"), preset.games_cap))):
        fit = fit_polynomial(rows, ["grp"], x, F.col("mf"), deg, w).where(~F.col("singular"))
        coefs = [F.col(f"c{k}") for k in range(deg + 1)]
        scored = rows.join(fit.drop("n", "singular"), "grp").withColumn("pred", poly_value(coefs, x))
        out.append(_metrics(scored, ["grp"], F.col("pred"), F.col("mf")).select("grp", F.lit(model).alias("model"), "n", "r", "mae", "rmse"))
    return out[0].unionByName(out[1]).unionByName(out[2])


def compare_delta_feature(panel: DataFrame, deltas: DataFrame, roster_df: DataFrame, min_games: int = 22,
                          min_rows: int = 4) -> DataFrame:
    """In-sample MAE of mf ~ fvm + delta against mf ~ fvm + fvm^2 per scoring group."""
    subs = roster_df.select("id", scoring_group(F.col("role_m")).alias("grp")).where(F.col("grp").isNotNull())
    rows = panel.where((F.col("pg") >= min_games) & F.col("mf").isNotNull()).join(subs, "id") \
        .join(deltas.select("id", "season", "delta"), ["id", "season"], "left")
    x = F.col("fvm").cast("double")
    d_rows = rows.where(F.col("delta").isNotNull() & F.col("fvm").isNotNull())
    q_rows = rows.where(F.col("fvm").isNotNull())
    d_fit = fit_least_squares(d_rows, ["grp"], [x, F.col("delta").cast("double")], F.col("mf"))
    q_fit = fit_polynomial(q_rows, ["grp"], x, F.col("mf"), 2)
    d_pred = F.col("intercept") + F.col("b0") * x + F.col("b1") * F.col("delta")
    q_pred = poly_value([F.col("c0"), F.col("c1"), F.col("c2")], x)
    d = d_rows.join(d_fit.select("grp", "intercept", "b0", "b1"), "grp").groupBy("grp").agg(
        F.count(F.lit(1)).cast("long").alias("n_delta"), F.avg(F.abs(d_pred - F.col("mf"))).alias("mae_delta"))
    q = q_rows.join(q_fit.select("grp", "c0", "c1", "c2"), "grp").groupBy("grp").agg(
        F.count(F.lit(1)).cast("long").alias("n_quad"), F.avg(F.abs(q_pred - F.col("mf"))).alias("mae_quad"))
    return d.join(q, "grp").where((F.col("n_delta") >= min_rows) & (F.col("n_quad") >= min_rows))

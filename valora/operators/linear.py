"""Grouped least squares from moments: one model per group, rows never leave Spark.

All linear fits (weighted lines, polynomials, multi-feature least squares and
both ridge flavours) share one plan:

1. one mean per column over all rows, as a common centre;
2. a per-group aggregation of sums and cross-products around that centre
   (partial aggregation makes it one small row per group, so neither rows nor
   hot groups are shuffled), moved to each group's own means by algebra;
3. the small normal equations solved on the one-row-per-group table: in
   closed form as column expressions for one or two unknowns (every
   production fit), with NumPy in a pandas task for wider systems.

Centring first keeps precision: raw power sums of large values cancel badly.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relative pivot size below which a system counts as singular.
_SINGULAR = 1e-11


def _names(p: int) -> list[str]:
    return [f"x{k}" for k in range(p)]


def group_moments(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[Column],
    target: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Per-group weighted means and centred cross-products of features and target.

    Rows with a null feature, target or weight are left out.  Columns: by, n,
    wsum, mx{k} (weighted means), my, ux{k} (unweighted means), vx{k}
    (unweighted population variances), xmin{k}, xmax{k}, sxx{j}_{k}, sxy{k},
    syy.
    """
    by = list(by)
    p = len(features)
    xs = _names(p)
    w = weight if weight is not None else F.lit(1.0)
    base = df.select(
        *by, *[f.cast("double").alias(n) for f, n in zip(features, xs)],
        target.cast("double").alias("y"), w.cast("double").alias("w"),
    ).dropna(subset=[*xs, "y", "w"])
    names = [*xs, "y"]
    # Read as one small row: as part of the plan it would repeat the plan of all rows at each use.
    centre = {c: F.lit(v or 0.0) for c, v in base.agg(*[F.avg(c).alias(c) for c in names]).first().asDict().items()}
    z = {c: f"z{c}" for c in names}
    rows = base.select("*", *[(F.col(c) - centre[c]).alias(z[c]) for c in names])
    pairs = [(names[j], names[k]) for j in range(p + 1) for k in range(j, p + 1)]
    sums = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("w").alias("wsum"),
        *[F.try_divide(F.sum(F.col("w") * F.col(z[c])), F.sum("w")).alias(f"d{c}") for c in names],
        *[F.avg(x).alias(f"u{x}") for x in xs],
        *[F.var_pop(x).alias(f"v{x}") for x in xs],
        *[F.min(c).alias(f"{c}min") for c in names],
        *[F.max(c).alias(f"{c}max") for c in names],
        *[F.sum(F.col("w") * F.col(z[i]) * F.col(z[j])).alias(f"p{i}_{j}") for i, j in pairs],
    )

    def product(i: str, j: str) -> Column:
        """Cross-product around the group's own means; exactly 0 where one of the two is constant."""
        varies = (F.col(f"{i}min") < F.col(f"{i}max")) & (F.col(f"{j}min") < F.col(f"{j}max"))
        own = F.col(f"p{i}_{j}") - F.col("wsum") * F.col(f"d{i}") * F.col(f"d{j}")
        return F.when(varies, F.greatest(own, F.lit(0.0)) if i == j else own).otherwise(F.lit(0.0))

    label = {**{(xs[j], xs[k]): f"sxx{j}_{k}" for j in range(p) for k in range(j, p)}, **{(x, "y"): f"sxy{k}" for k, x in enumerate(xs)}, ("y", "y"): "syy"}
    return sums.select(
        *by, "n", "wsum", *[(centre[c] + F.col(f"d{c}")).alias(f"m{c}") for c in names], *[f"{m}{x}" for m in "uv" for x in xs],
        *[f"{x}{end}" for end in ("min", "max") for x in xs], *[product(*pair).alias(label[pair]) for pair in pairs])


def solve_symmetric(df: DataFrame, a: Sequence[Sequence[Column]], b: Sequence[Column], out: Sequence[str]) -> DataFrame:
    """Solve a small linear system per row: ``a`` (p x p) and ``b`` (p) are Column expressions.

    Adds the solution columns ``out`` and ``singular`` (the system has no
    unique solution, judged relative to its largest singular value); the
    solution of a singular row is null.  Systems of one or two unknowns are
    solved in closed form as column expressions, so they stay inside code
    generation; wider ones go through NumPy in a pandas task over the
    one-row-per-group table, which keeps every expression small.
    """
    p = len(b)
    if p == 1:
        a00 = a[0][0]
        sing = F.coalesce(F.abs(a00) <= F.lit(1e-300), F.lit(True))
        return df.withColumn("singular", sing).withColumn(out[0], F.when(~F.col("singular"), b[0] / a00))
    if p == 2:
        det = a[0][0] * a[1][1] - a[0][1] * a[1][0]
        sing = F.coalesce(F.abs(det) <= F.abs(a[0][0] * a[1][1]) * F.lit(_SINGULAR), F.lit(True))
        df = df.withColumn("singular", sing)
        return df.withColumns({
            out[0]: F.when(~F.col("singular"), (b[0] * a[1][1] - a[0][1] * b[1]) / det),
            out[1]: F.when(~F.col("singular"), (a[0][0] * b[1] - a[1][0] * b[0]) / det),
        })
    tmp = "_ls"
    names_a = [f"{tmp}a{i}_{j}" for i in range(p) for j in range(p)]
    names_b = [f"{tmp}b{i}" for i in range(p)]
    staged = df.select("*", *[a[i][j].cast("double").alias(f"{tmp}a{i}_{j}") for i in range(p) for j in range(p)],
                       *[b[i].cast("double").alias(f"{tmp}b{i}") for i in range(p)])
    schema = T.StructType(list(df.schema.fields)
                          + [T.StructField(o, T.DoubleType()) for o in out]
                          + [T.StructField("singular", T.BooleanType())])
    keep = list(df.columns)

    def solve(batches):
        for pdf in batches:
            m = pdf[names_a].to_numpy(dtype=float).reshape(-1, p, p)
            v = pdf[names_b].to_numpy(dtype=float)
            sol = np.full((len(pdf), p), np.nan)
            sing = np.ones(len(pdf), dtype=bool)
            for r in range(len(pdf)):
                if not (np.all(np.isfinite(m[r])) and np.all(np.isfinite(v[r]))):
                    continue
                # Scaled to a unit diagonal, so neither units nor row counts decide whether a system is singular.
                scale = np.sqrt(np.maximum(np.diag(m[r]), 0))
                if not scale.all():
                    continue
                unit = m[r] / np.outer(scale, scale)
                sv = np.linalg.svd(unit, compute_uv=False)
                if sv[-1] <= sv[0] * _SINGULAR:
                    continue
                sol[r] = np.linalg.solve(unit, v[r] / scale) / scale
                sing[r] = False
            res = pdf[keep].copy()
            for k, o in enumerate(out):
                res[o] = np.where(sing, None, sol[:, k]).astype(object)
                res[o] = res[o].astype("float64")
            res["singular"] = sing
            yield res

    return staged.mapInPandas(solve, schema)


def fit_least_squares(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[Column],
    target: Column,
    weight: Column | None = None,
    penalty: str = "none",
    alpha: float = 0.0,
) -> DataFrame:
    """Least squares with a free intercept, one model per group.

    penalty ``none``: ordinary (weighted) least squares.  ``ridge``: adds
    ``alpha * I`` (raw features).  ``ridge_scaled``: adds ``alpha * s_k^2`` on
    the diagonal with ``s_k`` the unweighted population std of feature k (0
    read as 1), which is ridge on standardised features expressed in raw
    units.  Returns by, n, wsum, intercept, b0..b{p-1}, singular, plus the
    moments (for in-sample diagnostics).
    """
    p = len(features)
    m = group_moments(df, by, features, target, weight)
    a = []
    for i in range(p):
        row = []
        for j in range(p):
            lo, hi = min(i, j), max(i, j)
            e = F.col(f"sxx{lo}_{hi}")
            if i == j and penalty == "ridge":
                e = e + F.lit(alpha)
            elif i == j and penalty == "ridge_scaled":
                v = F.col(f"vx{i}")
                e = e + F.lit(alpha) * F.when(v > 0, v).otherwise(F.lit(1.0))
            row.append(e)
        a.append(row)
    b = [F.col(f"sxy{k}") for k in range(p)]
    outs = [f"b{k}" for k in range(p)]
    solved = solve_symmetric(m, a, b, outs)
    intercept = F.col("my")
    for k in range(p):
        intercept = intercept - F.col(f"b{k}") * F.col(f"mx{k}")
    return solved.withColumn("intercept", intercept)


def fit_line(
    df: DataFrame, by: Sequence[str], x: Column, y: Column, weight: Column | None = None
) -> DataFrame:
    """Weighted straight line per group: by, n, slope, intercept.

    A group whose x is constant gets slope 0 and the weighted mean of y.
    """
    fit = fit_least_squares(df, by, [x], y, weight)
    const = (F.col("x0max") == F.col("x0min")) | F.col("singular")
    return fit.select(
        *by, "n",
        F.when(const, F.lit(0.0)).otherwise(F.col("b0")).alias("slope"),
        F.when(const, F.col("my")).otherwise(F.col("intercept")).alias("intercept"),
    )


def fit_polynomial(
    df: DataFrame, by: Sequence[str], x: Column, y: Column, degree: int, weight: Column | None = None,
) -> DataFrame:
    """Least-squares polynomial per group: by, n, singular, c0..c{degree} in powers of raw x.

    Powers are taken of x minus its overall mean and converted back, which
    keeps the normal equations well conditioned.  Groups with fewer than
    degree + 1 distinct x are ``singular`` with null coefficients.
    """
    from math import comb

    by = list(by)
    data = df.select(*by, x.cast("double").alias("_x"), y.cast("double").alias("_y"),
                     (weight if weight is not None else F.lit(1.0)).cast("double").alias("_w"))
    data = data.dropna(subset=["_x", "_y", "_w"])
    s = F.lit(data.agg(F.avg("_x")).first()[0] or 0.0)
    z = F.col("_x") - s
    feats = [z if k == 1 else F.pow(z, float(k)) for k in range(1, degree + 1)]
    fit = fit_least_squares(data, by, feats, F.col("_y"), F.col("_w"))
    # p(x) = sum_k a_k (x - s)^k, expanded with binomial coefficients.
    a = [F.col("intercept")] + [F.col(f"b{k - 1}") for k in range(1, degree + 1)]
    coefs = []
    for j in range(degree + 1):
        acc = None
        for k in range(j, degree + 1):
            term = a[k] * F.lit(float(comb(k, j))) * F.pow(-s, F.lit(float(k - j)))
            acc = term if acc is None else acc + term
        coefs.append(acc.alias(f"c{j}"))
    return fit.select(*by, "n", "singular", *coefs)

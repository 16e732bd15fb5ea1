"""Grouped fits against NumPy and brute force, on rows the tests build (odd groups included)."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from valora.operators.linear import fit_least_squares, fit_line, fit_polynomial
from valora.operators.robust import fit_theil_sen, theil_sen_points
from valora.operators.sparse import fit_lasso, fit_linear_svr, lasso_from_moments


def _frame(spark, groups):
    rows = [(g, float(x), float(y), float(w)) for g, pts in groups.items() for x, y, w in pts]
    return spark.createDataFrame(rows, "g string, x double, y double, w double")


def _by_group(df, cols):
    return {r["g"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_weighted_line_matches_polyfit_with_squared_weights(spark):
    rng = np.random.default_rng(7)
    groups = {}
    for g in "abc":
        x = rng.integers(1, 60, 40).astype(float)
        groups[g] = list(zip(x, 3 + 0.05 * x + rng.normal(0, 0.5, 40), rng.integers(0, 38, 40) ** 2))
    got = _by_group(fit_line(_frame(spark, groups), ["g"], F.col("x"), F.col("y"), F.col("w")), ["slope", "intercept"])
    for g, pts in groups.items():
        x, y, w = map(np.array, zip(*pts))
        slope, icpt = np.polyfit(x, y, 1, w=np.sqrt(w))
        assert got[g] == pytest.approx((slope, icpt), rel=1e-9, abs=1e-9)


def test_line_with_constant_x_is_flat_at_weighted_mean(spark):
    got = _by_group(fit_line(_frame(spark, {"k": [(5, 1, 1), (5, 3, 3)]}), ["g"], F.col("x"), F.col("y"), F.col("w")),
                    ["slope", "intercept"])
    assert got["k"] == pytest.approx((0.0, 2.5))


def test_quadratic_matches_polyfit(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(18, 36, 30).astype(float)
    y = 6 + 0.3 * x - 0.006 * x * x + rng.normal(0, 0.1, 30)
    fit = fit_polynomial(_frame(spark, {"q": list(zip(x, y, np.ones(30)))}), ["g"], F.col("x"), F.col("y"), 2)
    c0, c1, c2 = _by_group(fit, ["c0", "c1", "c2"])["q"]
    assert (c2, c1, c0) == pytest.approx(tuple(np.polyfit(x, y, 2)), rel=1e-7)


def test_ridge_on_scaled_features_example(spark):
    # One feature, points (0, 0) and (2, 2), unit weights: slope 2/3, intercept 1/3.
    df = _frame(spark, {"r": [(0, 0, 1), (2, 2, 1)]})
    fit = fit_least_squares(df, ["g"], [F.col("x")], F.col("y"), F.col("w"), penalty="ridge_scaled", alpha=1.0)
    assert _by_group(fit, ["b0", "intercept"])["r"] == pytest.approx((2 / 3, 1 / 3))


def test_multi_feature_least_squares_matches_lstsq(spark):
    rng = np.random.default_rng(11)
    n = 50
    x = rng.normal(size=(n, 4)) * [1, 10, 100, 0.1]
    y = 2 + x @ [1.5, -0.2, 0.03, 4] + rng.normal(0, 0.01, n)
    rows = [("m", *map(float, r), float(t)) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, "g string, a double, b double, c double, d double, y double")
    fit = fit_least_squares(df, ["g"], [F.col(c) for c in "abcd"], F.col("y")).first()
    want, *_ = np.linalg.lstsq(np.column_stack([np.ones(n), x]), y, rcond=None)
    assert [fit["intercept"], fit["b0"], fit["b1"], fit["b2"], fit["b3"]] == pytest.approx(list(want), rel=1e-8)


def _brute_theil_sen(x, y):
    slopes = [(y[j] - y[i]) / (x[j] - x[i]) for i, j in itertools.combinations(range(len(x)), 2) if x[i] != x[j]]
    if not slopes:
        return 0.0, float(np.mean(y))
    s = float(np.median(slopes))
    return s, float(np.median(np.asarray(y) - s * np.asarray(x)))


@pytest.mark.parametrize("seed", [0, 1, 2, 3])
def test_theil_sen_with_repeated_points_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    x = rng.integers(1, 12, 35).astype(float)
    y = np.round(5 + 0.2 * x + rng.normal(0, 1, 35), 1)
    pts = {}
    for a, b in zip(x, y):
        pts[(a, b)] = pts.get((a, b), 0) + 1
    px, py = map(np.array, zip(*pts))
    got = theil_sen_points(px, py, np.array(list(pts.values()), dtype=float))
    assert got == pytest.approx(_brute_theil_sen(x, y), abs=1e-9)


def test_theil_sen_groups_on_spark(spark):
    groups = {
        "even": [(1, 1, 1), (2, 3, 1), (3, 2, 1), (4, 5, 1)],
        "same_x": [(2, 1, 1), (2, 5, 1)],
        "single": [(3, 4, 1)],
    }
    got = _by_group(fit_theil_sen(_frame(spark, groups), ["g"], F.col("x"), F.col("y")), ["slope", "intercept"])
    for g, pts in groups.items():
        x, y, _ = map(list, zip(*pts))
        assert got[g] == pytest.approx(_brute_theil_sen([float(v) for v in x], [float(v) for v in y]))


def _lasso_cd(x, y, alpha, iters=20000):
    n, p = x.shape
    xc, yc = x - x.mean(0), y - y.mean()
    beta = np.zeros(p)
    for _ in range(iters):
        for j in range(p):
            r = yc - xc @ beta + xc[:, j] * beta[j]
            rho = xc[:, j] @ r / n
            z = xc[:, j] @ xc[:, j] / n
            beta[j] = 0.0 if z == 0 else np.sign(rho) * max(abs(rho) - alpha, 0.0) / z
    rss = np.sum((yc - xc @ beta) ** 2)
    return beta, rss / (2 * n) + alpha * np.abs(beta).sum()


def test_lasso_reaches_the_coordinate_descent_optimum(spark):
    rng = np.random.default_rng(5)
    n = 40
    x = np.column_stack([rng.integers(1, 6, n), rng.normal(20, 8, n), rng.normal(3, 0.5, n)])
    y = 1 + 0.5 * x[:, 0] + 0.8 * x[:, 1] + 0.05 * x[:, 2] + rng.normal(0, 1, n)
    rows = [("l", *map(float, r), float(t)) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, "g string, a double, b double, c double, y double")
    got = fit_lasso(df, ["g"], [F.col("a"), F.col("b"), F.col("c")], F.col("y"), alpha=1.0).first()
    _, best = _lasso_cd(x, y, 1.0)
    assert got["objective"] == pytest.approx(best, rel=1e-6)
    assert got["coefs"][2] == 0.0


def test_lasso_from_moments_zero_when_penalty_dominates():
    beta, obj = lasso_from_moments(np.array([[1.0]]), np.array([0.5]), 1.0, 10, 1.0)
    assert beta[0] == 0.0 and obj == pytest.approx(1.0 / 20)


def _svr_objective(x, y, beta, b, c=1.0, eps=0.1):
    r = y - x @ beta - b
    return 0.5 * beta @ beta + c * np.maximum(np.abs(r) - eps, 0).sum()


def test_linear_svr_is_locally_optimal(spark):
    rng = np.random.default_rng(9)
    n = 60
    x = np.column_stack([rng.integers(1, 6, n), rng.normal(3, 1, n)])
    y = 2 + 1.5 * x[:, 0] + 0.5 * x[:, 1] + rng.normal(0, 0.3, n)
    rows = [("s", *map(float, r), float(t)) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, "g string, a double, b double, y double")
    got = fit_linear_svr(df, ["g"], [F.col("a"), F.col("b")], F.col("y")).first()
    beta, b = np.array(got["coefs"]), got["intercept"]
    base = _svr_objective(x, y, beta, b)
    assert got["objective"] == pytest.approx(base, rel=1e-9)
    for step in (1e-2, 1e-3):
        for d in np.vstack([np.eye(3), -np.eye(3)]):
            assert base <= _svr_objective(x, y, beta + step * d[:2], b + step * d[2]) * (1 + 1e-3)


def test_linear_svr_of_uneven_groups_takes_few_passes(spark):
    rng = np.random.default_rng(4)
    rows = [("flat", 1.0, 2.0, 5.0)] * 3 + [("one", 4.0, 2.0, 7.0)]
    for name, n in (("small", 20), ("large", 900)):
        a, b = rng.lognormal(2, 1.2, n), rng.integers(1, 6, n)
        rows += [(name, *map(float, r)) for r in zip(a, b, 0.7 * a + rng.normal(0, 1 + 0.1 * a, n), strict=True)]
    df = spark.createDataFrame([*rows, ("small", None, 1.0, 1.0)], "g string, a double, b double, y double")
    got = {r["g"]: r for r in fit_linear_svr(df, ["g"], [F.col("a"), F.col("b")], F.col("y"), max_passes=30).collect()}
    assert got.keys() == {"flat", "one", "small", "large"} and got["small"]["n"] == 20
    for name, r in got.items():
        x, y = np.array([v[1:3] for v in rows if v[0] == name]), np.array([v[3] for v in rows if v[0] == name])
        beta, b = np.array(r["coefs"]), r["intercept"]
        base = _svr_objective(x, y, beta, b)
        assert r["objective"] == pytest.approx(base, rel=1e-9, abs=1e-9)
        nearby = [_svr_objective(x, y, beta + s * d[:2], b + s * d[2]) for s in (0.3, 1e-2, 1e-3) for d in rng.normal(size=(300, 3))]
        assert base <= min(nearby) * (1 + 1e-3) + 1e-9


def test_raw_ridge_matches_the_centred_closed_form(spark):
    rng = np.random.default_rng(13)
    n = 45
    x = np.column_stack([rng.integers(1, 6, n), rng.normal(30, 10, n), rng.normal(3, 1, n),
                         np.zeros(n), rng.normal(80, 40, n)])
    y = 1 + x @ [0.5, 0.2, 1.0, 0.0, 0.3] + rng.normal(0, 0.5, n)
    rows = [("r", *map(float, r), float(t)) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, "g string, a double, b double, c double, d double, e double, y double")
    got = fit_least_squares(df, ["g"], [F.col(c) for c in "abcde"], F.col("y"), penalty="ridge", alpha=1.0).first()
    xc, yc = x - x.mean(0), y - y.mean()
    beta = np.linalg.solve(xc.T @ xc + np.eye(5), xc.T @ yc)
    assert [got[f"b{k}"] for k in range(5)] == pytest.approx(list(beta), rel=1e-8, abs=1e-10)
    assert got["intercept"] == pytest.approx(y.mean() - beta @ x.mean(0), rel=1e-9)


def test_fits_do_not_depend_on_partitioning_or_row_order(spark):
    rng = np.random.default_rng(21)
    groups = {g: list(zip(rng.integers(1, 40, 30), rng.normal(6, 1, 30), rng.integers(0, 38, 30) ** 2)) for g in "xyz"}
    df = _frame(spark, groups)
    shuffled = df.orderBy(F.rand(3)).repartition(7)
    for fit in (lambda d: fit_line(d, ["g"], F.col("x"), F.col("y"), F.col("w")),
                lambda d: fit_theil_sen(d, ["g"], F.col("x"), F.col("y"))):
        a = _by_group(fit(df), ["slope", "intercept"])
        b = _by_group(fit(shuffled), ["slope", "intercept"])
        for g in groups:
            assert b[g] == pytest.approx(a[g], rel=1e-9, abs=1e-12)


def test_theil_sen_of_parts_equals_that_of_whole_groups(spark):
    rng = np.random.default_rng(5)
    rows = [("single", 3.0, float(v)) for v in range(40)] + [(None, float(v), 2.0 * v) for v in range(30)] + [("few", 1.0, 2.0), ("few", 2.0, 5.0)]
    for name, n, digits in (("a", 301, 0), ("b", 150, 2), ("c", 90, 9)):
        x = rng.integers(0, 25, n)
        rows += [(name, float(i), float(round(v, digits))) for i, v in zip(x, rng.normal(0, 1e3, n) - 7 * x, strict=True)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    fit = lambda most: {r.g: tuple(r)[1:] for r in fit_theil_sen(df, ["g"], F.col("x"), F.col("y"), most_points=most).collect()}
    whole, parts = fit(10_000), fit(25)
    assert whole.keys() == parts.keys() == {"single", None, "few", "a", "b", "c"}
    for g, line in whole.items():
        assert parts[g] == pytest.approx(line, rel=1e-12, abs=1e-12)


def test_lasso_with_many_and_with_dependent_features():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 30)) @ rng.normal(size=(30, 30))
    x[:, 7] = x[:, 3]
    y = x[:, :5] @ np.array([3.0, -2, 0, 1, 0.5]) + rng.normal(size=200)
    x, y = x - x.mean(0), y - y.mean()
    for alpha in (0.01, 1.0, 1e6):
        beta, objective = lasso_from_moments(x.T @ x, x.T @ y, y @ y, 200, alpha)
        slope = x.T @ (y - x @ beta)
        # The duality gap bounds how far the objective is from the optimum.
        scale = min(1.0, 200 * alpha / np.abs(slope).max())
        rest = (y - x @ beta) * scale
        gap = objective - (y @ y - (y - rest) @ (y - rest)) / 400
        assert gap <= 1e-6 * (y @ y) / 400

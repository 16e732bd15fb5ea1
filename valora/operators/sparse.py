"""L1-penalised and epsilon-insensitive linear models per group.

Lasso needs only each group's centred cross-products, so the rows are reduced
by :func:`valora.operators.linear.group_moments` and each group's small
problem is solved by coordinate descent in a pandas task over the
one-row-per-group moments table.

The linear SVR loss does not reduce to moments.  It is fitted by cutting
planes: a few aggregations over all groups at once describe the loss by
planes below it, and the driver minimises over those planes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valora.operators.linear import group_moments
from valora.session import BROADCAST_ROW_LIMIT, broadcast_if_small, cut_lineage


def lasso_from_moments(sxx: np.ndarray, sxy: np.ndarray, syy: float, n: int, alpha: float, tolerance: float = 1e-14, max_sweeps: int = 20_000):
    """Minimiser of RSS / (2n) + alpha * |beta|_1 on centred moments, and its objective.

    Coordinate descent with soft thresholds.  Once a sweep leaves all signs as
    they are, the equations of the coefficients in use are solved at once; if
    the result has the same signs and no other coefficient would enter, it is
    the optimum.  Where features depend on each other, the sweeps go on until
    none lowers the objective by more than ``tolerance`` of it.
    """
    lam, size = n * alpha, np.diag(sxx)
    beta, rest = np.zeros(len(sxy)), np.array(sxy, dtype=float)  # rest: sxy - sxx @ beta
    signs = None
    for _ in range(max_sweeps):
        gain = 0.0
        for k in np.flatnonzero(size > 0):
            own = rest[k] + size[k] * beta[k]
            step = np.sign(own) * max(abs(own) - lam, 0.0) / size[k] - beta[k]
            if step:
                rest -= sxx[:, k] * step
                beta[k] += step
                gain += size[k] * step * step
        if signs is not None and np.array_equal(signs, np.sign(beta)):
            used = np.flatnonzero(signs)
            exact, rank = np.zeros(len(beta)), len(used)
            if len(used):
                exact[used], _, rank, _ = np.linalg.lstsq(sxx[np.ix_(used, used)], sxy[used] - lam * signs[used], rcond=1e-12)
            slope = np.abs(sxy - sxx @ exact)
            if rank == len(used) and np.array_equal(np.sign(exact), signs) and np.all(slope[signs == 0] <= lam + 1e-9 * max(1.0, np.abs(sxy).max(initial=0.0))):
                beta = exact
                break
        if gain <= tolerance * max(syy, 1e-300):
            break
        signs = np.sign(beta)
    rss = syy - 2.0 * beta @ sxy + beta @ sxx @ beta
    return beta, float(max(rss, 0.0) / (2.0 * n) + alpha * np.abs(beta).sum())


def fit_lasso(
    df: DataFrame, by: Sequence[str], features: Sequence[Column], target: Column, alpha: float = 1.0
) -> DataFrame:
    """Lasso with a free, unpenalised intercept per group.

    Returns by, n, intercept, coefs (feature order, exact zeros), objective.
    """
    by = list(by)
    p = len(features)
    m = group_moments(df, by, features, target)
    cols = [*by, "n", "my", *[f"mx{k}" for k in range(p)],
            *[f"sxx{j}_{k}" for j in range(p) for k in range(j, p)],
            *[f"sxy{k}" for k in range(p)], "syy"]
    m = m.select(*cols)
    key_fields = [f for f in m.schema.fields if f.name in by]
    schema = T.StructType(key_fields + [
        T.StructField("n", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefs", T.ArrayType(T.DoubleType())),
        T.StructField("objective", T.DoubleType()),
    ])

    def solve(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                r = row._asdict()
                sxx = np.zeros((p, p))
                for j in range(p):
                    for k in range(j, p):
                        sxx[j, k] = sxx[k, j] = r[f"sxx{j}_{k}"]
                sxy = np.array([r[f"sxy{k}"] for k in range(p)])
                beta, obj = lasso_from_moments(sxx, sxy, r["syy"], int(r["n"]), alpha)
                mx = np.array([r[f"mx{k}"] for k in range(p)])
                rec = {k: r[k] for k in by}
                rec.update(n=int(r["n"]), intercept=float(r["my"] - beta @ mx),
                           coefs=[float(v) for v in beta], objective=obj)
                out.append(rec)
            yield pd.DataFrame(out, columns=schema.fieldNames())

    return m.mapInPandas(solve, schema)


# ----------------------------------------------------------------------------------------------
# linear SVR

_BLOCKS = 16
_STEPS = (1.0, 0.5, 0.2)


def _svr_cuts(rows: DataFrame, params: DataFrame, by, p: int, eps: float) -> DataFrame:
    """Per (group, trial, block of rows): the loss and its slope at the trial point."""
    r = F.col("y") - F.aggregate(F.zip_with("x", "point", lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    excess = F.greatest(F.abs(r) - F.lit(eps), F.lit(0.0))
    # Internal names start with "_" so they never clash with the caller's group keys.
    found = rows.join(params, by).select(*by, "_trial", "_block", "x", excess.alias("_loss"), F.when(excess > 0, -F.signum(r)).otherwise(0.0).alias("_side"))
    return found.groupBy(*by, "_trial", "_block").agg(
        F.sum("_loss").alias("_loss"), F.array(*[F.sum(F.col("_side") * F.col("x")[k]) for k in range(p + 1)]).alias("_slope"))


def fit_linear_svr(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[Column],
    target: Column,
    c: float = 1.0,
    epsilon: float = 0.1,
    tolerance: float = 2e-4,
    max_passes: int = 200,
) -> DataFrame:
    """Linear epsilon-insensitive regression per group, intercept unpenalised.

    Minimises 0.5 |beta|^2 + C sum max(0, |y - x.beta - b| - epsilon) by
    cutting planes.  The loss is convex, so the planes that touch it at the
    points tried so far bound it from below.  Each pass is one aggregation
    that adds planes for all groups, one for each of some blocks of rows; the
    driver then minimises the penalty plus the highest planes, whose number
    depends on the passes and not on the rows.  That minimum is a lower bound:
    a group is done once the best point's objective is within ``tolerance`` of
    it.  Raises RuntimeError if a group isn't done after ``max_passes``.  Rows
    with a null are left out.  Returns by, n, intercept, coefs, objective.
    """
    spark = df.sparkSession
    by = list(by)
    p = len(features)
    rows = df.select(*by, *[f.cast("double").alias(f"_x{k}") for k, f in enumerate(features)],
                     target.cast("double").alias("y")).dropna()
    aggs = [a for k in range(p) for a in (F.avg(f"_x{k}").alias(f"m{k}"), F.stddev_pop(f"_x{k}").alias(f"s{k}"))]
    stats = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("y_avg"), F.min("y").alias("y_min"), F.max("y").alias("y_max"), *aggs)
    groups = {tuple(r[k] for k in by): _Planes(r, p, c) for r in stats.collect()}
    key_schema = rows.select(*by).schema
    scale_schema = T.StructType([*key_schema.fields, T.StructField("mean", T.ArrayType(T.DoubleType())),
                                 T.StructField("std", T.ArrayType(T.DoubleType()))])
    scales = spark.createDataFrame([(*k, g.mean.tolist(), g.std.tolist()) for k, g in groups.items()], scale_schema)
    xs = [F.col(f"_x{k}") for k in range(p)]
    rows = rows.join(broadcast_if_small(scales), by).select(
        *by, F.array(*[(x - F.col("mean")[k]) / F.col("std")[k] for k, x in enumerate(xs)], F.lit(1.0)).alias("x"), "y",
        F.pmod(F.xxhash64(*xs, "y"), F.lit(_BLOCKS)).cast("int").alias("_block"))
    rows = cut_lineage(rows).cache()
    point_schema = T.StructType([*key_schema.fields, T.StructField("_trial", T.IntegerType()), T.StructField("point", T.ArrayType(T.DoubleType()))])
    passes = 0
    while left := {k: g for k, g in groups.items() if g.bound < g.best * (1 - tolerance) - 1e-9}:
        passes += 1
        if passes > max_passes:
            raise RuntimeError(f"no optimum after {max_passes} passes for {sorted(map(str, left))}")
        tried = [(*k, t, point.tolist()) for k, g in left.items() for t, point in enumerate(g.trials)]
        params = spark.createDataFrame(tried, point_schema)
        params = F.broadcast(params) if len(tried) <= BROADCAST_ROW_LIMIT else params
        for r in _svr_cuts(rows, params, by, p, epsilon).collect():
            left[tuple(r[b] for b in by)].add(r["_trial"], r["_block"], r["_loss"], np.array(r["_slope"]))
        for g in left.values():
            g.advance()
    rows.unpersist()
    schema = T.StructType([*key_schema.fields, T.StructField("n", T.LongType()), T.StructField("intercept", T.DoubleType()),
                           T.StructField("coefs", T.ArrayType(T.DoubleType())), T.StructField("objective", T.DoubleType())])
    return spark.createDataFrame([(*k, *g.result()) for k, g in groups.items()], schema)


class _Planes:
    """One group's planes, its best point so far and the points to try next, in standardised features."""

    def __init__(self, stats, p: int, c: float):
        self.n, self.p, self.c = int(stats["n"]), p, c
        self.mean = np.array([stats[f"m{k}"] for k in range(p)])
        std = np.array([stats[f"s{k}"] for k in range(p)])
        self.std = np.where(std > 1e-12 * (1 + np.abs(self.mean)), std, 1.0)
        self.penalty = np.append(1 / self.std**2, 0.0)
        # The planes at the extreme levels keep the intercept within the range of the target.
        self.trials = [np.append(np.zeros(p), float(stats[y])) for y in ("y_avg", "y_min", "y_max")]
        self.losses = np.zeros(len(self.trials))
        self.planes: list[tuple[int, np.ndarray, float]] = []
        self.point, self.best, self.bound = self.trials[0], np.inf, -np.inf

    def add(self, trial: int, block: int, loss: float, slope: np.ndarray) -> None:
        self.losses[trial] += loss
        self.planes.append((block, slope, loss - float(slope @ self.trials[trial])))

    def advance(self) -> None:
        """Keep the best point tried, then look for the next ones between it and the minimum below the planes."""
        for point, loss in zip(self.trials, self.losses, strict=True):
            value = 0.5 * float(self.penalty @ point**2) + self.c * float(loss)
            if value < self.best:
                self.point, self.best = point, value
        size = self.p + 1
        blocks, slopes, levels = (np.array(column) for column in zip(*self.planes, strict=True))
        # Unknowns: the point, then each block's loss, which is no lower than 0 and the block's planes.
        above = np.zeros((len(blocks) + _BLOCKS, size + _BLOCKS))
        above[: len(blocks), :size] = slopes
        above[np.arange(len(blocks)), size + blocks] = -1
        above[len(blocks):, size:] = -np.eye(_BLOCKS)
        lowest, bound = minimise_quadratic(np.append(self.penalty, np.zeros(_BLOCKS)), np.append(np.zeros(size), np.full(_BLOCKS, self.c)),
                                           above, np.append(-levels, np.zeros(_BLOCKS)))
        self.bound = max(self.bound, bound)
        self.trials = [self.point + step * (lowest[:size] - self.point) for step in _STEPS]
        self.losses = np.zeros(len(self.trials))

    def result(self) -> tuple:
        beta = self.point[: self.p] / self.std
        return self.n, float(self.point[self.p] - beta @ self.mean), beta.tolist(), self.best


def minimise_quadratic(curve: np.ndarray, slope: np.ndarray, a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9, most_steps: int = 100) -> tuple[np.ndarray, float]:
    """Minimiser and minimum of 0.5 sum(curve * z^2) + slope.z where a @ z <= b, by a primal-dual interior-point method."""
    scale = np.maximum(np.abs(a).max(axis=1), 1e-300)
    a, b = a / scale[:, None], b / scale
    z, force = np.zeros(len(slope)), np.ones(len(b))
    room = np.maximum(b, 1.0)
    value = lambda: 0.5 * float(curve @ z**2) + float(slope @ z)
    reach = lambda v, step: min(1.0, 0.995 * float(np.min(-v[step < 0] / step[step < 0], initial=np.inf)))
    for _ in range(most_steps):
        uneven, outside, gap = curve * z + slope + a.T @ force, a @ z + room - b, float(room @ force)
        if gap <= tolerance * (1 + abs(value())) and np.abs(outside).max() <= tolerance * (1 + np.abs(b).max()) and np.abs(uneven).max() <= tolerance * (1 + np.abs(slope).max()):
            break
        system = np.diag(curve) + a.T @ ((force / room)[:, None] * a)
        system += 1e-13 * np.trace(system) / len(z) * np.eye(len(z))

        def step(product: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            dz = np.linalg.solve(system, -uneven - a.T @ ((force * outside - product) / room))
            wider = -outside - a @ dz
            return dz, wider, (-product - force * wider) / room

        _, wider, stronger = step(room * force)
        ahead = float((room + reach(room, wider) * wider) @ (force + reach(force, stronger) * stronger))
        dz, wider, stronger = step(room * force + wider * stronger - (ahead / gap) ** 3 * gap / len(b))
        length = min(reach(room, wider), reach(force, stronger))
        z, room, force = z + length * dz, room + length * wider, force + length * stronger
    return z, value()

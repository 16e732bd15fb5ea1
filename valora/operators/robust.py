"""Theil-Sen regression per group without materialising point pairs.

The slope is the median of (y_j - y_i) / (x_j - x_i) over all row pairs with
different x; the intercept is the median of y - slope * x.  Both are exact.

Plan: equal (x, y) points are first collapsed with a count (a partial
aggregation, so duplicates and hot groups shrink before the shuffle); each
group's distinct points then go to one pandas task, or to several if there
are many.  No task lists pairs: the number of pairs with slope <= t equals a weighted inversion count
of y - t x in x order, computed in O(m log^2 m) for m distinct points, and a
bisection on t pins the k-th smallest slope down to adjacent doubles.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valora.session import cut_lineage, settle_small


def _weighted_inversions(u: np.ndarray, w: np.ndarray) -> float:
    """Sum of w_i * w_j over index pairs i < j with u_i >= u_j."""
    n = len(u)
    if n < 2:
        return 0.0
    _, rank = np.unique(u, return_inverse=True)
    rank = rank.astype(np.int64)
    w = w.astype(np.float64)
    big = np.int64(rank.max() + 2)
    idx = np.arange(n, dtype=np.int64)
    total = 0.0
    s = 1
    while s < n:
        block = idx // s
        pair = block // 2
        left = (block % 2) == 0
        lkey = pair[left] * big + rank[left]
        lw = w[left]
        csum = np.concatenate(([0.0], np.cumsum(lw)))
        right = ~left
        if right.any():
            rp = pair[right]
            at = np.searchsorted(lkey, rp * big + rank[right], side="left")
            end = np.searchsorted(lkey, (rp + 1) * big, side="left")
            total += float(np.dot(w[right], csum[end] - csum[at]))
        order = np.lexsort((rank, pair))
        rank = rank[order]
        w = w[order]
        s *= 2
    return total


def _count_at_or_below(x: np.ndarray, y: np.ndarray, c: np.ndarray, t: float) -> float:
    # Points are sorted by (x, y): same-x pairs never count, as y rises within an x.
    return _weighted_inversions(y - t * x, c)


def _kth_slope(x, y, c, k: float, lo: float, hi: float) -> float:
    """Smallest t with at least k + 1 pairs of slope <= t (bisection on doubles)."""
    for _ in range(200):
        mid = lo + (hi - lo) / 2.0
        if mid <= lo or mid >= hi:
            break
        if _count_at_or_below(x, y, c, mid) >= k + 1:
            hi = mid
        else:
            lo = mid
    return hi


def _weighted_median(v: np.ndarray, c: np.ndarray) -> float:
    order = np.argsort(v, kind="stable")
    v, c = v[order], c[order]
    cum = np.cumsum(c)
    n = cum[-1]
    def at(pos):  # value at 0-based position pos of the expanded sample
        return v[np.searchsorted(cum, pos + 1, side="left")]
    if n % 2 == 1:
        return float(at((n - 1) // 2))
    return float((at(n // 2 - 1) + at(n // 2)) / 2.0)


def theil_sen_points(x: np.ndarray, y: np.ndarray, c: np.ndarray) -> tuple[float, float]:
    """Exact Theil-Sen slope and intercept of collapsed points (x, y) with counts c."""
    order = np.lexsort((y, x))
    x, y, c = x[order].astype(float), y[order].astype(float), c[order].astype(float)
    total = c.sum()
    same_x = pd.Series(c).groupby(x).sum().to_numpy()
    pairs = (total * total - float(np.dot(same_x, same_x))) / 2.0
    if pairs <= 0:
        return 0.0, float(np.dot(c, y) / total)
    ux = np.unique(x)
    gap = float(np.min(np.diff(ux)))
    bound = (float(y.max() - y.min()) / gap) * 1.01 + 1.0
    lo, hi = -bound, bound
    if pairs % 2 == 1:
        slope = _kth_slope(x, y, c, (pairs - 1) / 2.0, lo, hi)
    else:
        a = _kth_slope(x, y, c, pairs / 2.0 - 1, lo, hi)
        b = _kth_slope(x, y, c, pairs / 2.0, lo, hi)
        slope = (a + b) / 2.0
    intercept = _weighted_median(y - slope * x, c)
    return float(slope), float(intercept)


def fit_theil_sen(df: DataFrame, by: Sequence[str], x: Column, y: Column, most_points: int = 50_000) -> DataFrame:
    """Theil-Sen line per group: by, n (rows), slope, intercept.

    Rows with a null x or y are left out.  A group with a single x value gets
    slope 0 and the mean of y.  No task holds more than about ``most_points``
    distinct points: larger groups are cut into parts (see :class:`_Parts`).
    """
    by = list(by)
    pts = cut_lineage(
        df.select(*by, x.cast("double").alias("x"), y.cast("double").alias("y"))
        .dropna(subset=["x", "y"])
        .groupBy(*by, "x", "y")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    key_fields = [f for f in pts.schema.fields if f.name in by]
    schema = T.StructType(
        key_fields
        + [
            T.StructField("n", T.LongType()),
            T.StructField("slope", T.DoubleType()),
            T.StructField("intercept", T.DoubleType()),
        ]
    )

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        slope, intercept = theil_sen_points(pdf["x"].to_numpy(), pdf["y"].to_numpy(), pdf["c"].to_numpy())
        out = {k: [pdf[k].iloc[0]] for k in by}
        out.update(n=[int(pdf["c"].sum())], slope=[slope], intercept=[intercept])
        return pd.DataFrame(out)

    large = pts.groupBy(*by).agg(F.count(F.lit(1)).alias("_points")).where(F.col("_points") > most_points)
    large = settle_small(large.withColumn("_parts", F.ceil(2 * F.col("_points") / most_points).cast("int")).withColumn("_group", F.monotonically_increasing_id()))
    if large.isEmpty():
        return pts.groupBy(*by).applyInPandas(fit, schema)
    same = [pts[k].eqNullSafe(large[k]) for k in by]
    small = pts.join(F.broadcast(large), same, "left_anti").groupBy(*by).applyInPandas(fit, schema)
    parts = _Parts(pts.join(F.broadcast(large), same).select("_group", "_parts", "x", "y", "c"))
    lines = df.sparkSession.createDataFrame(parts.lines(), "_group long, n long, slope double, intercept double")
    return small.unionByName(large.join(lines, "_group").select(*by, "n", "slope", "intercept"))


class _Parts:
    """Theil-Sen lines of groups too large for one task.

    A group's points are dealt into parts, and each pair of parts is a unit of
    work.  How many pairs of points have a slope of at most t is the sum of
    the counts over all units, less what the parts have among themselves,
    which several units count.  The median slope is then found by trying some
    slopes a pass, for all groups at once; the intercept likewise, by counting
    points below a trial value.  Only these counts reach the driver.
    """

    TRIALS = 31

    def __init__(self, points: DataFrame):
        self.points = points
        part = F.pmod(F.xxhash64("x", "y"), F.col("_parts")).cast("int")
        units = points.withColumn("part", part).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
        self.units = units.select("_group", "_parts", F.least("part", "with").alias("a"), F.greatest("part", "with").alias("b"), "x", "y", "c").repartition("_group", "a", "b").persist()

    def lines(self) -> list[tuple[int, int, float, float]]:
        per_x = self.points.groupBy("_group", "x").agg(F.sum("c").alias("c"), F.min("y").alias("low"), F.max("y").alias("high"), F.sum(F.col("c") * F.col("y")).alias("y"))
        sums = {r["_group"]: r for r in per_x.groupBy("_group").agg(
            F.sum("c").alias("n"), F.sum(F.col("c").cast("decimal(38,0)") * F.col("c")).alias("same"), F.sum("y").alias("y"),
            (F.max("high") - F.min("low")).alias("height"), (F.max("x") - F.min("x")).alias("width"), F.max(F.greatest(F.abs("low"), F.abs("high"))).alias("size")).collect()}
        pairs = {g: (int(r["n"]) ** 2 - int(r["same"])) // 2 for g, r in sums.items()}
        slopes = _medians(self._pairs_below, {g: n for g, n in pairs.items() if n}, {g: r["height"] / r["width"] for g, r in sums.items() if pairs[g]})
        self.units.unpersist()
        levels = _medians(lambda trials: self._points_below(trials, slopes), {g: sums[g]["n"] for g in slopes}, {g: sums[g]["size"] for g in slopes})
        return [(g, int(r["n"]), slopes.get(g, 0.0), levels.get(g, r["y"] / r["n"])) for g, r in sums.items()]

    def _pairs_below(self, trials: dict[int, list[float]]) -> dict[int, list[float]]:
        def count(pdf: pd.DataFrame) -> pd.DataFrame:
            group, parts = int(pdf["_group"].iloc[0]), int(pdf["_parts"].iloc[0])
            times = 1.0 if pdf["a"].iloc[0] != pdf["b"].iloc[0] else 2.0 - parts
            tried = trials.get(group, []) if times else []
            pdf = pdf.sort_values(["x", "y"])
            x, y, c = (pdf[k].to_numpy(dtype=float) for k in ("x", "y", "c"))
            return pd.DataFrame({"_group": group, "trial": range(len(tried)), "below": [times * _count_at_or_below(x, y, c, t) for t in tried]})

        return _collected(self.units.groupBy("_group", "a", "b").applyInPandas(count, "_group long, trial int, below double"), trials)

    def _points_below(self, trials: dict[int, list[float]], slopes: dict[int, float]) -> dict[int, list[float]]:
        def count(batches):
            for pdf in batches:
                for group, rows in pdf.groupby("_group"):
                    if group in trials:
                        level = rows["y"].to_numpy() - slopes[group] * rows["x"].to_numpy()
                        below = [float(rows["c"].to_numpy()[level <= t].sum()) for t in trials[group]]
                        yield pd.DataFrame({"_group": group, "trial": range(len(below)), "below": below})

        return _collected(self.points.select("_group", "x", "y", "c").mapInPandas(count, "_group long, trial int, below double"), trials)


def _collected(counts: DataFrame, trials: dict[int, list[float]]) -> dict[int, list[float]]:
    found = {g: [0.0] * len(t) for g, t in trials.items()}
    for r in counts.groupBy("_group", "trial").agg(F.sum("below").alias("below")).collect():
        found[r["_group"]][r["trial"]] = r["below"]
    return found


def _medians(count, sizes: dict[int, int], scales: dict[int, float]) -> dict[int, float]:
    """Median of each group's values, given how many there are and a function that counts those up to trial values."""
    searches = {g: [_Search(k, scales[g]) for k in sorted({(n - 1) // 2, n // 2})] for g, n in sizes.items()}
    while True:
        trials = {g: sorted({t for s in some for t in s.trials(_Parts.TRIALS)}) for g, some in searches.items()}
        trials = {g: t for g, t in trials.items() if t}
        if not trials:
            return {g: sum(s.value for s in some) / len(some) for g, some in searches.items()}
        for g, below in count(trials).items():
            for s in searches[g]:
                s.narrow(trials[g], below)


class _Search:
    """Search for the least value with more than ``rank`` values up to it, among all doubles in their order."""

    def __init__(self, rank: int, scale: float):
        self.rank, self.scale = rank, scale or 1.0
        self.low = self.high = None

    @property
    def value(self) -> float:
        return _double(self.high)

    def trials(self, n: int) -> list[float]:
        if self.low is None or self.high is None:
            reach = [self.scale * 4.0**i for i in range(n // 2)]
            self.scale = reach[-1]
            return [*(-t for t in reach), *reach]
        between = self.high - self.low
        if between <= 1:  # also where rounding made a count fall as its trial value rose
            return []
        return [_double(i) for i in sorted({self.low + between * k // (n + 1) for k in range(1, n + 1)} - {self.low, self.high})]

    def narrow(self, trials: list[float], below: list[float]) -> None:
        for t, found in zip(map(_place, trials), below, strict=True):
            if found > self.rank:
                self.high = t if self.high is None else min(self.high, t)
            else:
                self.low = t if self.low is None else max(self.low, t)


def _place(value: float) -> int:
    """Place of a double in the order of all doubles; 0 for zero."""
    bits = int.from_bytes(struct.pack(">d", value))
    return bits if bits < 2**63 else 2**63 - bits


def _double(place: int) -> float:
    return struct.unpack(">d", (place if place >= 0 else 2**63 - place).to_bytes(8))[0]

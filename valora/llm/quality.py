"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Small trees grown on a labelled sample propose conjunctions such as "few distinct letters and many symbols". A logistic
regression with an L1 penalty keeps the useful ones, and the result is compiled into one Spark column expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.llm.words import Words, word_blocks

#: Shares are of the text's bytes or words; runs and lengths are numbers of words or bytes.
STATISTICS = ("words", "word_length", "upper", "digits", "marks", "stops", "lines", "repeats", "longest_repeat", "bare_marks", "shouted", "marked_ends")

_PLAIN = set(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 \t\r\n.,;:'\"?-()") | set(range(128, 256))
_BYTES = {
    "upper": np.isin(np.arange(256), range(65, 91)), "digits": np.isin(np.arange(256), range(48, 58)),
    "marks": ~np.isin(np.arange(256), list(_PLAIN)), "stops": np.isin(np.arange(256), list(b".?!")), "lines": np.arange(256) == 10,
}

Condition = tuple[str, bool, float]  # statistic, whether it must be above the value, value


@dataclass
class RuleModel:
    """Rules as conjunctions of conditions, the weight of each, and the intercept of the logit."""

    bias: float
    rules: list[tuple[Condition, ...]] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)

    def score(self, statistics: str) -> Column:
        """Score from 0 to 1 as an expression over a struct column of statistics."""
        logit = F.lit(self.bias)
        for rule, weight in zip(self.rules, self.weights, strict=True):
            tests = [F.col(f"{statistics}.{name}") > value if above else F.col(f"{statistics}.{name}") <= value for name, above, value in rule]
            logit = logit + F.when(reduce(lambda a, b: a & b, tests), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-logit))


def with_statistics(docs: DataFrame, text_column: str = "text", name: str = "statistics", keep: list[str] | None = None) -> DataFrame:
    """Add a struct of STATISTICS of each whole text. A null text counts as empty; all statistics of a text without
    words are 0. `keep` names the other columns to return, by default all."""
    keep = docs.columns if keep is None else keep
    docs = docs.select(*dict.fromkeys([*keep, text_column]))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    inner = ", ".join(f"{s}: double" for s in STATISTICS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words in word_blocks(batch[text_column]):
                found = _statistics(words)
                own = batch.slice(at, len(words.counts))
                struct = pa.StructArray.from_arrays([pa.array(found[s], pa.float64()) for s in STATISTICS], list(STATISTICS))
                yield pa.record_batch([*(own[c] for c in keep), struct], [*keep, name])

    return docs.mapInArrow(measure, f"{kept}, `{name}` struct<{inner}>")


def _statistics(words: Words) -> dict[str, np.ndarray]:
    def total(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[first]).astype(float)

    n, size = np.maximum(words.counts, 1), np.maximum(np.diff(words.offsets), 1)
    found = {name: total(of[words.raw], words.offsets) / size for name, of in _BYTES.items()}
    same = np.zeros(len(words.hashes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.first[:-1][words.counts > 0]] = False
    run = np.arange(len(same)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    longest = np.zeros(len(n))
    some = words.counts > 0
    if some.any():
        longest[some] = np.maximum.reduceat(run, words.first[:-1][some])
    last = words.raw[words.ends - 1] if len(words.ends) else np.zeros(0, np.uint8)
    marks = np.concatenate([[0], np.cumsum(_BYTES["marks"][words.raw])])
    capitals = np.concatenate([[0], np.cumsum(_BYTES["upper"][words.raw])])
    lengths = words.ends - words.starts
    found |= {
        "words": words.counts.astype(float), "word_length": total(lengths, words.first) / n, "repeats": total(same, words.first) / n, "longest_repeat": longest,
        "bare_marks": total(marks[words.ends] - marks[words.starts] == lengths, words.first) / n,
        "shouted": total(2 * (capitals[words.ends] - capitals[words.starts]) > np.maximum(lengths, 3), words.first) / n,
        "marked_ends": total(_BYTES["marks"][last], words.first) / n,
    }
    return {k: np.where(some, v, 0) for k, v in found.items()}


def train_quality(sample: DataFrame, stands_for: dict[int, float], trees: int = 50, penalty: float = 1e-3, seed: int = 1) -> RuleModel:
    """Fit the rules to a bounded sample (id, label, text), as `labelled_sample` gives it.

    Only statistics leave the tasks; trees and weights are fitted on the calling machine. With texts of only one class,
    or none, the model scores every text by that class."""
    rows = with_statistics(sample, keep=["id", "label"]).select("id", "label", "statistics.*").toPandas().sort_values("id")
    x, y = rows[list(STATISTICS)].to_numpy(), rows["label"].to_numpy(float)
    if len(set(y)) < 2:
        return RuleModel(float(4 * y[0] - 2) if len(y) else 0.0)
    weight = np.where(y == 1, stands_for.get(1, 1.0), stands_for.get(0, 1.0))
    weight = weight / weight.mean()
    rng = np.random.default_rng(seed)
    rules: dict[tuple, np.ndarray] = {}
    for _ in range(trees):
        rows_in = rng.choice(len(y), len(y), p=weight / weight.sum())
        for rule in _grow(x[rows_in], y[rows_in], rng, depth=3):
            rules[rule] = _holds(rule, x)
    distinct = {holds.tobytes(): rule for rule, holds in sorted(rules.items(), key=lambda r: -len(r[0])) if 0 < holds.sum() < len(y)}
    kept = list(distinct.values())
    bias, weights = _lasso(np.stack([rules[r] for r in kept], 1).astype(float), y, weight, penalty)
    used = np.flatnonzero(weights)
    return RuleModel(bias, [kept[i] for i in used], [float(weights[i]) for i in used])


def _holds(rule: tuple[Condition, ...], x: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, [(x[:, STATISTICS.index(name)] > value) == above for name, above, value in rule])


def _grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, depth: int, path: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """All paths of a tree that splits on the best of a few statistics and of their quantiles."""
    if not depth or len(y) < 10 or y.min() == y.max():
        return []
    best = (0.0, 0, 0.0)
    for i in rng.choice(x.shape[1], 4, replace=False):
        for value in np.unique(np.quantile(x[:, i], np.linspace(0.02, 0.98, 25))):
            above = x[:, i] > value
            n = above.sum()
            if 3 <= n <= len(y) - 3:
                gain = n * (len(y) - n) / len(y) ** 2 * (y[above].mean() - y[~above].mean()) ** 2
                best = max(best, (gain, int(i), float(value)))
    gain, i, value = best
    if not gain:
        return []
    found = []
    for side in (True, False):
        wider = [c for c in path if c[:2] != (STATISTICS[i], side)]  # a split on the same side of a statistic is the narrower one
        rule, rows = (*wider, (STATISTICS[i], side, value)), (x[:, i] > value) == side
        found += [rule, *_grow(x[rows], y[rows], rng, depth - 1, rule)]
    return found


def _lasso(z: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float, steps: int = 1500) -> tuple[float, np.ndarray]:
    """Logistic regression with an L1 penalty on all but the intercept, by accelerated proximal gradients."""
    z1 = np.concatenate([np.ones((len(y), 1)), z], 1)
    rate = 4 * len(y) / np.linalg.norm(z1 * np.sqrt(weight)[:, None], 2) ** 2
    w = ahead = np.zeros(z1.shape[1])
    for step in range(steps):
        slope = z1.T @ (weight * (1 / (1 + np.exp(-z1 @ ahead)) - y)) / len(y)
        new = ahead - rate * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        ahead, w = new + step / (step + 3) * (new - w), new
    return float(w[0]), w[1:]

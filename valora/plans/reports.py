"""Stage reports as data: one long table of figures, and the tuning stage's nested document."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.config import SUB_ROLES


def figures(stage: str, report: str, table: DataFrame, key: str | None = None) -> DataFrame:
    """Each cell of a report table as a row (stage, metric, key, value); true counts as 1, false as 0."""
    cells = [F.struct(F.lit(f"{report}.{c}").alias("metric"), F.col(c).cast("double").alias("value")) for c in table.columns if c != key]
    name = F.col(key) if key else F.lit(None)
    rows = table.select(name.cast("string").alias("key"), F.inline(F.array(*cells)))
    return rows.select(F.lit(stage).alias("stage"), "metric", "key", "value")


def tuning_report(spark: SparkSession, ranks: DataFrame, seasons: DataFrame, candidates: DataFrame, tuning: DataFrame,
                  validation: DataFrame, lines: DataFrame, distribution: DataFrame) -> DataFrame:
    """Every config's settings and hold-out errors, the selected config's lines and score distribution, as one document.

    All inputs are reports of a few rows per config, group or role, so they are
    put together on the driver.  Returns one row: season, best_config_name, report.
    """
    newest = ranks.agg(F.max("season")).first()[0]
    available = {r["season"]: r["held_out"] for r in seasons.orderBy(F.desc("season")).collect()}
    best = next((r["config"] for r in tuning.where("selected").collect()), None)
    configs = {r["config"]: {"config": {}, "holdout_n": 0, "holdout_mae": None, "holdout_rmse": None, "per_role": {}} for r in tuning.collect()}
    for r in candidates.collect():
        configs[r["config"]]["config"][r["major"]] = {k: v for k, v in r.asDict().items() if k not in ("config", "major")}
    for r in validation.collect():
        if r["grp"] is None:
            configs[r["config"]] |= {"holdout_n": r["n"], "holdout_mae": r["mae"], "holdout_rmse": r["rmse"]}
        else:
            configs[r["config"]]["per_role"][r["grp"]] = {"n": r["n"], "mae": r["mae"], "rmse": r["rmse"], "corr": r["r"]}
    coefs = {g: {"slope": None, "intercept": None} for g in SUB_ROLES}
    coefs |= {r["grp"]: {"slope": r["slope"], "intercept": r["intercept"]} for r in lines.where(F.col("config") == best).collect()}
    report = {
        "season": newest, "best_config_name": best, "fvm_seasons": list(available),
        "holdout_seasons": [s for s, held in available.items() if held], "train_seasons": [s for s, held in available.items() if not held],
        "config_comparison": configs, "final_coefs": coefs,
        "expectedmf_stats": {r["role"]: {"count": r["n"], **{k: r[k] for k in ("mean", "std", "p5", "p95")}} for r in distribution.collect()},
    }
    return spark.createDataFrame([(newest, best, json.dumps(report, sort_keys=True))], "season int, best_config_name string, report string")

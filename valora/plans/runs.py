"""Stage runs as a scheduler would start them: write each stage's tables and report, stop at fatal gates.

Each ``run_*`` function reads the raw-table folder, writes its outputs under
``out`` (Parquet partitioned where the data has a natural partition, the
export as CSV with a header) and a JSON report, and returns that report.
Fatal gates (:func:`require`) run before the tables they guard are written.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.config import DEFAULT, Preset
from valora.plans import export as ex
from valora.plans import pricing as pr
from valora.plans import profile as pf
from valora.plans import rating as rt
from valora.plans.pipeline import Pipeline
from valora.sources import raw


class GateFailed(RuntimeError):
    """A fatal data-quality gate found failing checks."""


def require(report: DataFrame, gate: str) -> list[dict]:
    """Collect a (check, failures, passed) report (a few rows) and raise if any check failed."""
    rows = [r.asDict() for r in report.collect()]
    failed = [r for r in rows if not r["passed"]]
    if failed:
        raise GateFailed(f"{gate}: " + ", ".join(f"{r['check']} ({r['failures']} failures)" for r in failed))
    return rows


def _records(df: DataFrame) -> list[dict]:
    """Rows of a small report table as JSON-ready dicts."""
    out = []
    for r in df.collect():
        d = r.asDict(recursive=True)
        out.append({k: (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in d.items()})
    return out


def write_report(spark: SparkSession, report: dict, path: str) -> None:
    """Write a nested report as one JSON document (a single small text file)."""
    text = json.dumps(report, sort_keys=True, default=str)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def run_ingest(spark: SparkSession, root: str, out: str, preset: Preset = DEFAULT) -> dict:
    """Typed price lists, season statistics and purchases, each written partitioned by season."""
    p = Pipeline(spark, root, preset)
    gate = require(pf.check_auctions(p.auctions, preset), "check_auctions")
    p.price_lists.write.mode("overwrite").partitionBy("season").parquet(f"{out}/price_lists")
    p.season_stats.write.mode("overwrite").partitionBy("season").parquet(f"{out}/season_stats")
    p.auctions.write.mode("overwrite").partitionBy("auction_season").parquet(f"{out}/auctions")
    report = {
        "price_list_drops": _records(raw.price_list_drop_report(p.table("price_list_rows"))),
        "auction_rejects": _records(raw.rejected_auction_rows(p.table("auction_rows"), preset)
                                    .groupBy("reason").count()),
        "check_auctions": gate,
        "rows": {"price_lists": p.price_lists.count(), "season_stats": p.season_stats.count(),
                 "auctions": p.auctions.count()},
    }
    write_report(spark, report, f"{out}/reports/ingest")
    return report


def run_prepare(spark: SparkSession, root: str, out: str, preset: Preset = DEFAULT) -> dict:
    """Player table with ages; players without a valid birth date are written as a side output."""
    p = Pipeline(spark, root, preset)
    p.missing_births.write.mode("overwrite").parquet(f"{out}/missing_births")
    roster_report = _records(rt.check_roster(p.players))
    p.players.write.mode("overwrite").parquet(f"{out}/players")
    report = {"check_roster": roster_report, "missing_births": p.missing_births.count()}
    write_report(spark, report, f"{out}/reports/prepare")
    return report


def run_rating(spark: SparkSession, root: str, out: str, preset: Preset = DEFAULT) -> dict:
    """Tuning report, the selected config's lines refitted on all seasons, age curves and the rated table."""
    p = Pipeline(spark, root, preset)
    selected = p.tuning.select(rt.selected_config(p.tuning).alias("config")).first()[0]
    p.index_lines.where(F.col("config") == selected).write.mode("overwrite").parquet(f"{out}/index_lines")
    p.age_curves.write.mode("overwrite").parquet(f"{out}/age_curves")
    p.rated.write.mode("overwrite").parquet(f"{out}/rated")
    report = {
        "selected_config": selected,
        "tuning": _records(p.tuning),
        "holdout": _records(p.validation),
        "check_scores": _records(rt.check_scores(p.rated, preset)),
        "score_distribution": _records(rt.score_distribution(p.rated)),
    }
    write_report(spark, report, f"{out}/reports/rating")
    return report


def run_price_models(spark: SparkSession, root: str, out: str, preset: Preset = DEFAULT) -> dict:
    """Per-role price mean and spread models, stored by target season and role, with the validation report."""
    p = Pipeline(spark, root, preset)
    gate = require(pf.check_auctions(p.auctions, preset), "check_auctions")
    pr.store_price_models(p.price_models, preset.current_season, f"{out}/price_models")
    report = {
        "check_auctions": gate,
        "pairing": _records(pr.pairing_report(p.purchases, p.season_index)),
        "baseline": _records(pr.compare_to_baseline(p.model_points, p.mean_model)),
        "holdout": _records(pr.price_holdout_check(p.model_points, preset)),
        "drift": _records(pr.season_drift(p.mean_prices, p.price_lists, preset)),
        "std_fit_error": _records(pr.std_fit_error(p.std_bins, p.std_model)),
        "prediction_range": _records(pr.check_prediction_range(p.model_points, p.mean_model, p.std_model, preset)),
    }
    write_report(spark, report, f"{out}/reports/price_models")
    return report


def run_export(spark: SparkSession, root: str, out: str, preset: Preset = DEFAULT) -> dict:
    """The 14-column player table as CSV with a header, written only when its contract checks pass.

    Prices come from the models that :func:`run_price_models` stored under
    ``out`` for the current season; without them the run fails.
    """
    p = Pipeline(spark, root, preset)
    p.mean_model, p.std_model = pr.load_price_models(spark, preset.current_season, f"{out}/price_models")
    gate = require(ex.check_export(p.export), "check_export")
    p.export.write.mode("overwrite").csv(f"{out}/export", header=True)
    report = {"check_export": gate, "top_fvm_players": _records(ex.top_fvm_players(p.export))}
    write_report(spark, report, f"{out}/reports/export")
    return report

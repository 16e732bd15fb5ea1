"""Stage runs write their tables and reports, and gates stop bad tables."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from valora.plans import runs


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _report(spark, path):
    return json.loads(spark.read.text(path).first()["value"])


def test_stage_runs_write_tables_and_reports(spark, small):
    out = tempfile.mkdtemp(prefix="valora-run-")
    runs.run_ingest(spark, small, out)
    assert {"price_lists", "season_stats", "auctions"} <= set(os.listdir(out))
    assert any(d.startswith("season=") for d in os.listdir(f"{out}/price_lists"))
    runs.run_prepare(spark, small, out)
    rating = runs.run_rating(spark, small, out)
    assert sum(r["selected"] for r in rating["tuning"]) == 1
    runs.run_price_models(spark, small, out)
    try:
        exported = runs.run_export(spark, small, out)
    except runs.GateFailed:
        # A failed contract check must leave no export behind.
        assert not os.path.exists(f"{out}/export")
    else:
        header = spark.read.csv(f"{out}/export", header=True).columns
        assert len(header) == 14 and header[0] == "id"
        assert _report(spark, f"{out}/reports/export")["check_export"] == exported["check_export"]


def test_gate_raises_on_a_failed_check(spark):
    report = spark.createDataFrame([("named", 2, False), ("valid_roles", 0, True)], "check string, failures long, passed boolean")
    with pytest.raises(runs.GateFailed, match="named"):
        runs.require(report, "check_auctions")

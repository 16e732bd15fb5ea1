"""Queries without reference SQL against direct, slow computations of the same rules."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duckdb_over
from valora.plans import legacy as lg
from valora.plans import jobs
from valora.reference_sql import reference_sql
from valora.sources.raw import team_rosters

FOOTER = re.compile(r"^Crediti Residui:\s*(\d+)$")


def test_team_rosters_match_a_row_by_row_walk(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = duckdb_over(folder).sql(
        f"SELECT source_file, row_no, cells, reason, price FROM ({reference_sql('_auction_data_rows')}) "
        "WHERE source = 'rose' ORDER BY source_file, row_no").fetchall()
    want = []
    for f, group in itertools.groupby(rows, key=lambda r: r[0]):
        team = None
        for _, _, cells, reason, price in group:
            first = cells[0] if cells else None
            s = first.strip() if first is not None else None
            if s and s not in ("P", "D", "C", "A") and not FOOTER.match(s) and not any(c is not None for c in cells[1:]):
                team = {"source_file": f, "team": first, "purchases": 0, "spent": 0, "credits_left": None}
                want.append(team)
            elif s and FOOTER.match(s):
                if team is not None and team["credits_left"] is None:
                    team["credits_left"] = int(FOOTER.match(s).group(1))
            elif reason is None and team is not None:
                team["purchases"] += 1
                team["spent"] += price
    key = ("source_file", "team", "purchases", "spent", "credits_left")
    got = sorted(tuple(r[k] for k in key) for r in jobs.team_rosters(spark, folder).collect())
    assert got == sorted(tuple(t[k] for k in key) for t in want)


def test_team_rosters_by_hand(spark):
    # A made-up sheet: a purchase with a wrong role starts no team, and Beta has no footer of its own.
    cells = [["Role", "Player", "Team", "Cost"], ["Alfa", None, None, None], ["P", "One", "X", "10"], ["d", "Two", "X", "5"], ["D", "Three", "X", "7"],
             ["Crediti Residui: 30", None, None, None], ["Beta", None, None, None], ["C", "Four", "X", "1"], ["Gamma", None, None, None],
             ["Crediti Residui: 4", None, None, None], ["Crediti Residui: 9", None, None, None]]
    rows = spark.createDataFrame([("raw/25-26/Rose_mine.xlsx", i, c) for i, c in enumerate(cells)], "source_file string, row_no long, cells array<string>")
    rows = rows.withColumn("loaded_at", F.lit("2025-01-01").cast("timestamp"))
    for block in (1, 2, 4096):
        got = sorted(tuple(r)[1:] for r in team_rosters(rows, block_rows=block).collect())
        assert got == [("Alfa", 2, 17, 30), ("Beta", 1, 1, None), ("Gamma", 0, 0, 4)]


def test_calibration_closed_form_equals_direct_grid_search(spark):
    # Made-up score components for the test: index prediction f, history base hb and age step hd per target.
    rng = np.random.default_rng(1)
    comps = []
    for i, major in enumerate(["P", "D", "D", "C", "C", "C", "A", "A"]):
        f, hb, hd = rng.normal(6, 1), rng.normal(6, 1), rng.normal(0, 0.2)
        comps.append((f"name{i}", float(rng.normal(6, 1)), i, major, float(f), float(hb), float(hd)))
    comps.append(("unmatched", 6.0, None, None, None, None, None))
    df = spark.createDataFrame(comps, "name string, target double, id long, major string, f double, hb double, hd double")
    got = lg.calibrate_blend(df, lg.calibration_grid(spark)).first()

    grid = lg.calibration_grid(spark).collect()
    space = {}
    for r in grid:
        space.setdefault((r["major"], r["age_mod"]), []).append((r["w"], r["scale"]))
    matched = [c for c in comps if c[2] is not None]
    best = None
    for age_mod in sorted({a for _, a in space}):
        per_role = []
        for major in ("P", "D", "C", "A"):
            per_role.append(np.array([
                sum((w * scale * f + (1 - w) * (hb + age_mod * hd) - t) ** 2
                    for _, t, _, m, f, hb, hd in matched if m == major)
                for w, scale in space[(major, age_mod)]]))
        p, d, c, a = per_role
        # Every combination of the four roles' settings at this age weight.
        totals = p[:, None, None, None] + d[None, :, None, None] + c[None, None, :, None] + a[None, None, None, :]
        mse = (totals.min() + 10.0) / len(comps)
        best = mse if best is None else min(best, mse)
    assert got["mse"] == pytest.approx(best, rel=1e-9)
    assert got["targets"] == len(comps) and got["missing"] == 1

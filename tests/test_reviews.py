"""Name matching, stored and per-auction price models, lasso cross-validation, replays and report tables."""

from __future__ import annotations

import json
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from valora.config import DEFAULT
from valora.functions.columns import name_key
from valora.operators.sparse import lasso_from_moments
from valora.plans import jobs
from valora.plans import legacy as lg
from valora.plans import pricing as pr
from valora.plans.names import _bought_forms, _listed_forms, name_match_report
from valora.plans.pipeline import Pipeline
from valora.sources import raw


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_names_equal_those_of_a_full_comparison(spark):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abé😀") for _ in range(n))
    listed = sorted({word(rng.randrange(1, 9)) for _ in range(150)} | {"x" * 300})
    bought = sorted({word(rng.randrange(1, 9)) for _ in range(150)} | {"x" * 298, "x" * 297})
    purchases = spark.createDataFrame([(2024, "A", f" {b.upper()} ") for b in bought] * 2, "auction_season int, role string, name string")
    lists = spark.createDataFrame([(2024, "AD"[i % 2], k) for i, k in enumerate(listed)], "season int, role string, name_key string")
    want = {}
    for b in bought:
        if b in listed[::2]:
            continue
        near = {k: edits(b, k) for k in listed}
        least = min(near.values())
        want[b] = (2, least, [k for k in listed if near[k] == least]) if least <= 2 else (2, None, [])
    got = {r.name_key: (r.purchases, r.distance, r.candidates) for r in name_match_report(purchases, lists).collect()}
    assert got == want


def test_closest_names_are_found_where_short_keys_end(spark):
    rng = random.Random(8)
    word = lambda n: "".join(rng.choice("abcdefghé") for _ in range(n))
    listed = sorted({word(n) for n in range(12, 22) for _ in range(3)})

    def misspell(key):
        for _ in range(rng.randrange(1, 4)):
            i = rng.randrange(len(key))
            key = key[:i] + rng.choice(["", "z", "z" + key[i]]) + key[i + 1:]
        return key

    bought = sorted({misspell(k) for k in listed for _ in range(5)} - set(listed))
    purchases = spark.createDataFrame([(2024, "A", b) for b in bought], "auction_season int, role string, name string")
    lists = spark.createDataFrame([(2024, "A", k) for k in listed], "season int, role string, name_key string")
    near = {b: [(edits(b, k), k) for k in listed] for b in bought}
    want = {b: [k for d, k in pairs if d == min(pairs)[0] <= 2] for b, pairs in near.items()}
    assert {r.name_key: r.candidates for r in name_match_report(purchases, lists).collect()} == want


def test_names_that_only_share_a_syllable_are_not_compared(spark):
    row = spark.createDataFrame([("marbetello", "marsinucci")], "a string, b string")
    assert row.select(F.arrays_overlap(_bought_forms("a"), _listed_forms("b"))).first()[0] is False


def test_lasso_cross_validation_equals_fits_of_each_fold(spark):
    rng = np.random.default_rng(3)
    rows = []
    for role, n in (("P", 57), ("C", 230), ("A", 9)):
        x = rng.normal(size=(n, 5)) * [1, 9, 1, 0, 60] + [2, 10, 3, 0, 90]
        y = x @ [0.1, 1.0, 3.0, 0.0, 0.7] + rng.normal(size=n) * 4
        rows += [(int(i), role, *map(float, x[k]), "expprice", float(y[k])) for k, i in enumerate(rng.permutation(n) * 701)]
    long = spark.createDataFrame(rows, f"id long, role string, {', '.join(f'{c} double' for c in lg.LEGACY_FEATURES)}, target string, y double")
    got = {r.role: (r.n, r.mse_mean, r.mse_std) for r in lg.cross_validate_lasso(long.repartition(5)).collect()}
    assert set(got) == {"P", "C"}  # nine rows can't fill ten folds
    for role in got:
        own = np.array([(r[0], *r[2:7], r[8]) for r in sorted(rows) if r[1] == role])
        used = [1 + lg.LEGACY_FEATURES.index(c) for c in lg.LASSO_FEATURES[role]]
        x, y, i, scores = own[:, used], own[:, -1], np.arange(len(own)), []
        for r in range(8):
            fold = (i + r * (i // 10)) % 10
            for f in range(10):
                a, b = x[fold != f], y[fold != f]
                za, zb = a - a.mean(0), b - b.mean()
                beta, _ = lasso_from_moments(za.T @ za, za.T @ zb, zb @ zb, len(b), 1.0)
                scores.append(np.mean((y[fold == f] - b.mean() - (x[fold == f] - a.mean(0)) @ beta) ** 2))
        assert got[role] == pytest.approx((len(own), np.mean(scores), np.std(scores)), rel=1e-7)


def test_models_of_both_auctions_are_the_trained_ones(spark, small):
    p = Pipeline(spark, small)
    table = lambda df: {(r.role, r.kind): (r.n, r.intercept, *r.coefs) for r in df.collect()}
    found = pr.models_by_auction(p.price_points).cache()
    both, trained = table(found.where("choice = 'both'")), table(p.price_models)
    assert both.keys() == trained.keys() and all(both[k] == pytest.approx(trained[k]) for k in both)
    newest = Pipeline(spark, small, DEFAULT.__class__(auction_seasons=(2024,)))
    own, current = table(newest.price_models), table(found.where("choice = 'current'"))
    assert own.keys() == current.keys() and all(own[k] == pytest.approx(current[k]) for k in own)


def test_stored_models_price_a_revised_list(spark, small):
    p, path = Pipeline(spark, small), tempfile.mkdtemp() + "/models"
    pr.store_price_models(p.price_models, 2025, path)
    models = pr.load_price_models(spark, 2025, path)
    same = pr.price_revised_list(p.roster, p.roster, *models).collect()
    trained = {r.id: (r.expprice, r.expstd) for r in p.predicted_prices.collect()}
    assert {r.id: (r.expprice, r.expstd) for r in same} == trained
    assert all(r.expprice == r.expprice_before and r.fvm == r.fvm_before for r in same)
    with pytest.raises(LookupError, match="2026"):
        pr.load_price_models(spark, 2026, path)


def test_replayed_predictions_ignore_what_came_later(spark, small):
    got = jobs.replay_season(spark, small).collect()
    folder = tempfile.mkdtemp()
    p = Pipeline(spark, small)
    for name in ("birth_dates", "tuning_candidates"):
        p.table(name).write.parquet(f"{folder}/{name}.parquet")
    raw.stats_before(p.table("season_stats_rows"), 2024).write.parquet(f"{folder}/season_stats_rows.parquet")
    raw.auctions_before(p.table("auction_rows"), 2024).write.parquet(f"{folder}/auction_rows.parquet")
    p.table("price_list_rows").where(~F.col("source_file").contains("_2025_")).write.parquet(f"{folder}/price_list_rows.parquet")
    predicted = lambda rows: {r.id: (r.role, r.fvm, r.expmf, r.myrating, r.expprice, r.expstd) for r in rows}
    without = jobs.replay_season(spark, folder).collect()
    assert predicted(got) == predicted(without) and len(got) == len(predicted(got))
    assert any(r.pg for r in got) and not any(r.pg or r.obs_price for r in without)


def test_report_tables_hold_the_reports(spark, small):
    figures = {(r.stage, r.metric, r.key): r.value for r in jobs.stage_reports(spark, small).collect()}
    p = Pipeline(spark, small)
    assert figures["export", "price_players.rows", None] == figures["prepare", "check_roster.rows", None] == p.roster.count()
    assert figures["export", "check_export.passed", "columns"] == 1
    row = jobs.tuning_report(spark, small).first()
    report = json.loads(row.report)
    pooled = {r.config: r.mae for r in p.validation.where("grp is null").collect()}
    assert {c: v["holdout_mae"] for c, v in report["config_comparison"].items() if v["holdout_n"]} == pytest.approx(pooled)
    assert report["best_config_name"] == row.best_config_name == "sqrt_pd_linear_ac"


def test_website_training_trial_equals_a_row_by_row_version(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    index = jobs.load_season_index(spark, folder).toPandas()
    rows = jobs.ingest_auctions(spark, folder).withColumn("name_key", name_key(F.col("name"))).toPandas()
    rows["price"] = rows.price * 800 / rows.format_tag.str.split("_").str[0].astype(float)

    def points(some):
        pairs = some.merge(index, left_on=["auction_season", "role", "name_key"], right_on=["season", "role", "name_key"])
        found = pairs.groupby(["role", "name_key", "fvm"]).agg(price=("price", "mean"), n=("price", "size"), players=("players", "first")).reset_index()
        return found[(found.n * found.players >= 8) & (found.fvm >= found.role.map(DEFAULT.fvm_floor))]

    local = points(rows[(rows.auction_season == 2024) & (rows.source == "rose")])
    models = {}
    for choice, sources in (("rose", ["rose"]), ("website", ["website"]), ("both", ["rose", "website"])):
        for role, some in points(rows[(rows.auction_season == 2023) & rows.source.isin(sources)]).groupby("role"):
            x, y = np.column_stack([np.sqrt(some.fvm), some.fvm]), some.price.to_numpy()
            mean, std = x.mean(0), np.where(x.std(0) > 0, x.std(0), 1)
            z = (x - mean) / std
            models[choice, role] = mean, std, np.linalg.solve(z.T @ z + np.eye(2), z.T @ (y - y.mean())), y.mean()
    want = {}
    for choice in ("rose", "website", "both"):
        pooled = []
        for role, some in local.groupby("role"):
            if all((c, role) in models for c in ("rose", "website", "both")):
                mean, std, beta, level = models[choice, role]
                error = (np.column_stack([np.sqrt(some.fvm), some.fvm]) - mean) / std @ beta + level - some.price
                want[choice, role] = len(error), np.abs(error).mean(), np.sqrt((error**2).mean())
                pooled += list(error)
        if pooled:
            want[choice, None] = len(pooled), np.abs(pooled).mean(), np.sqrt(np.square(pooled).mean())
    got = {(r.choice, r.role): (r.n, r.mae, r.rmse) for r in jobs.website_training_trial(spark, folder).collect()}
    assert want and got.keys() == want.keys()
    for key, numbers in want.items():
        assert got[key] == pytest.approx(numbers, rel=1e-8)


def test_league_models_add_up_purchases_once(spark, monkeypatch):
    from valora.plans import pricing as pr

    written = []
    monkeypatch.setattr(pr, "settle_small", lambda df: pytest.fail("a table that grows with the leagues was worked out to be counted"))
    monkeypatch.setattr(pr, "cut_lineage", lambda df: written.append(df.columns) or df)
    # Made-up purchases and index values for the test.
    bought = spark.createDataFrame([("a", 2024, "P", "x", 3, 9), ("b", 2024, "P", "x", 5, 9)], "league string, auction_season int, role string, name_key string, price int, n long")
    index = spark.createDataFrame([(2024, "P", "x", 40, 1)], "auction_season int, role string, name_key string, fvm int, pairs long")
    models = {r.league: r.m_intercept for r in pr.models_without_league(bought, index, 2024).collect()}
    assert len(written) == 1 and models == {"a": 5.0, "b": 3.0}

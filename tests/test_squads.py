"""Best squads, hand-edited player files and leagues left out of price training, each against a plain version."""

from __future__ import annotations

import itertools
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import diff, spark_rows
from valora.plans import jobs
from valora.plans import pricing as pr
from valora.plans.hand_edits import PLAYER_FIELDS, nearest_mates, read_edited_players, suggest_hand_entries, write_players_for_editing
from valora.plans.pipeline import Pipeline
from valora.plans.squad import best_squad, choose

PLAYERS = ", ".join(f"{name} {kind}" for name, kind in PLAYER_FIELDS.items())


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _best_by_trying_all(players, budget, places):
    best = None
    for squad in itertools.product(*[itertools.combinations([p for p in players if p[0] == role], n) for role, n in places.items()]):
        squad = [p for part in squad for p in part]
        if sum(p[1] for p in squad) <= budget:
            best = max(best if best is not None else -math.inf, sum(p[2] for p in squad))
    return best


def test_chosen_squads_are_as_good_as_the_best_of_all():
    rng = random.Random(4)
    for _ in range(150):
        players = [(rng.choice("PDA"), rng.randrange(0, 12), rng.randrange(-3, 30) / 4, i) for i in range(rng.randrange(4, 13))]
        budget, places = rng.randrange(0, 40), {"P": 1, "D": rng.randrange(0, 4), "A": 2}
        want = _best_by_trying_all(players, budget, places)
        chosen = choose(players, budget, places)
        if want is None:
            assert chosen == []
            continue
        own = [p for p in players if p[3] in chosen]
        assert len(own) == len(chosen) == sum(places.values()) and sum(p[1] for p in own) <= budget
        assert {r: sum(p[0] == r for p in own) for r in places} == places
        assert sum(p[2] for p in own) == want


def test_squad_rows(spark):
    rows = [(i, "A", f"a{i}", "x", 5.0 + (i == 3), 10) for i in range(1, 40)] + [(50, "P", "keeper", None, 4.5, 1), (51, "P", "dear", "x", 9.0, 90),
            (52, "P", "no price", "x", 9.0, None), (53, "P", "no score", "x", None, 1), (54, "P", "not a number", "x", math.nan, 1), (55, None, "no role", "x", 9.9, 1)]
    export = spark.createDataFrame(rows, "id long, role string, name string, squad string, expmf double, expprice int")
    got = [tuple(r) for r in best_squad(export, 25, {"P": 1, "A": 2}).collect()]
    assert got == [("P", 1, 50, "keeper", None, 4.5, 1, 15.5), ("A", 1, 3, "a3", "x", 6.0, 10, 15.5), ("A", 2, 1, "a1", "x", 5.0, 10, 15.5)]
    assert best_squad(export, 20, {"P": 1, "A": 2}).count() == 0
    assert best_squad(export.limit(0)).count() == 0


def test_mates_have_the_nearest_index(spark):
    rng = random.Random(8)
    rows = [(i, "A", rng.choice(["Dc;Dd", " Dc ", "Dd", "", None]), rng.choice(["n", None, f"p{i}"]), rng.choice(["x", "y", "", None]), 1,
             rng.choice([None, *range(12)]), None, None, None) for i in range(120)]
    got = {r.id: r.mate for r in nearest_mates(spark.createDataFrame(rows, PLAYERS)).collect()}
    sub = lambda r: (r[2] or "").split(";")[0].strip()
    for r in rows:
        others = [o for o in rows if o[0] != r[0] and o[4] == r[4] and sub(o) == sub(r) and o[6] is not None]
        if not (r[4] and sub(r) and r[6] is not None and others):
            assert got.get(r[0]) is None
        else:
            assert got[r[0]] == min(others, key=lambda o: (abs(o[6] - r[6]), -o[6], o[0]))[3]


def test_regularity_weighs_recent_seasons_more(spark):
    players = spark.createDataFrame([(i, "A", "A", "n", "x", 1, 5, 20, None, None) for i in range(4)], PLAYERS)
    panel = spark.createDataFrame([(0, 2024, 19), (1, 2024, 60), (1, 2023, 0), (2, 2024, None)], "id long, season int, pg int")
    ranks = spark.createDataFrame([(2024, 0), (2023, 1)], "season int, k int")
    got = suggest_hand_entries(players, panel, ranks)
    assert got.columns == list(PLAYER_FIELDS)
    assert {r.id: r.regularness for r in got.collect()} == {0: 3.0, 1: round(1 + 4 / (1 + math.exp(-0.3))), 2: None, 3: None}


def test_player_files_keep_their_texts_and_refuse_faults(spark):
    # Made-up players for the test.
    rows = [(1, "A", "Pc;A", ' Nuñez, "Il Toro" ', "A\\B", 3, 40, 25, "O'Neil\t", 3.5), (2, "P", None, "two\nlines", "x", None, None, None, None, None)]
    path = os.path.join(tempfile.mkdtemp(prefix="valora-edit-"), "players")
    write_players_for_editing(spark.createDataFrame(rows, PLAYERS), path)
    file, = [f"{path}/{f}" for f in os.listdir(path) if f.endswith(".csv")]
    text = open(file, encoding="utf-8", newline="").read()
    assert text.startswith("\ufeffid,")
    assert sorted(map(tuple, read_edited_players(spark, path).collect())) == rows

    def edited(content):
        name = tempfile.mkdtemp(prefix="valora-edit-") + "/players.csv"
        with open(name, "w", encoding="utf-8", newline="") as out:
            out.write(content)
        return read_edited_players(spark, name)

    head = "age,id,role,role_m,name,squad,price,fvm,mate,regularness,note\n"
    assert tuple(edited(head + '25.0,7,A,A,"",x,1,2,,4,hello\n').first()) == (7, "A", "A", None, "x", 1, 2, 25, None, 4.0)
    with pytest.raises(ValueError, match="no column mate"):
        edited(head.replace("mate", "mates"))
    with pytest.raises(ValueError, match="repeated"):
        edited(head + "25,7,A,A,n,x,1,2,,4,\n" * 2)
    with pytest.raises(Exception, match="no number in column age"):
        edited(head + "old,7,A,A,n,x,1,2,,4,\n").collect()


def test_an_unedited_file_gives_the_same_prices(spark, small):
    path = os.path.join(tempfile.mkdtemp(prefix="valora-edit-"), "players")
    write_players_for_editing(Pipeline(spark, small).players, path)
    _, want = spark_rows(jobs.price_players(spark, small))
    _, got = spark_rows(jobs.price_edited_players(spark, small, path))
    assert got == want, diff(got, want)


def test_leagues_are_predicted_by_models_of_the_others(spark, small):
    p = Pipeline(spark, small)
    leagues = sorted(r[0] for r in p.purchases.select("league").distinct().collect())
    got = {(r.league, r.role): tuple(r)[2:] for r in jobs.league_holdout(spark, small).collect()}
    newest = p.purchases.agg(F.max("auction_season")).first()[0]
    seen = set()
    for league in leagues[:6]:
        others, own = p.purchases.where(F.col("league") != league), p.purchases.where(F.col("league") == league)
        assert others.agg(F.max("auction_season")).first()[0] == newest
        models = {r.role: r for r in pr.price_mean_model(pr.price_points(others, p.season_index)).collect()}
        pairs = [r for r in pr.pair_index(own, p.season_index).collect() if r.role in models]
        for role in {r.role for r in pairs} | ({None} if pairs else set()):
            rows = [(r.price, m.intercept + m.coef_sqrt * math.sqrt(r.fvm) + m.coef_lin * r.fvm)
                    for r in pairs if role in (None, r.role) for m in [models[r.role]] for _ in range(r.pairs)]
            n, errors = len(rows), [b - a for a, b in rows]
            want = (n, sum(map(abs, errors)) / n, math.sqrt(sum(e * e for e in errors) / n), sum(a for a, _ in rows) / n, sum(b for _, b in rows) / n)
            assert got[league, role] == pytest.approx(want, rel=1e-7)
            seen.add((league, role))
    assert seen == {k for k in got if k[0] in leagues[:6]}

"""The best squad that an auction budget can buy.

Spark first drops every player who can't be needed: of equally priced players of a role, only as many as the role has
places. What is left is bounded by the budget and the places, however many players there are, and small enough to
search exactly.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heappush, heapreplace
from math import fsum

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SQUAD_PLACES = {"P": 3, "D": 8, "C": 8, "A": 6}
_COLUMNS = "role string, slot int, id long, name string, squad string, expmf double, expprice int, squad_score double"


def best_squad(export: DataFrame, budget: int = 800, places: Mapping[str, int] = SQUAD_PLACES) -> DataFrame:
    """The players with the highest total expected score whose predicted prices fit the budget.

    ``export`` has one row per id. Players without an expected score or price can't be chosen. Slots of a role are
    numbered by expected score, then id; ``squad_score`` is the total of the squad. Returns no rows if no full squad
    is affordable. At most ``budget + 1`` times the number of places rows are collected.
    """
    able = export.where(F.col("role").isin(*places) & F.col("expprice").between(0, budget) & ~F.isnan("expmf") & F.col("expmf").isNotNull())
    rank = F.row_number().over(Window.partitionBy("role", "expprice").orderBy(F.col("expmf").desc(), "id"))
    room = F.coalesce(*[F.when(F.col("role") == role, n) for role, n in places.items()])
    rows = able.select("role", "id", "name", "squad", "expmf", "expprice", rank.alias("rank")).where(F.col("rank") <= room).collect()
    chosen = choose([(r["role"], r["expprice"], r["expmf"], r["id"]) for r in rows], budget, places)
    own = {r["id"]: r for r in rows}
    squad = [own[i] for i in chosen]
    score, out = fsum(r["expmf"] for r in squad), []
    for role in places:
        best = sorted((r for r in squad if r["role"] == role), key=lambda r: (-r["expmf"], r["id"]))
        out += [(role, slot, r["id"], r["name"], r["squad"], r["expmf"], r["expprice"], score) for slot, r in enumerate(best, 1)]
    return export.sparkSession.createDataFrame(out, _COLUMNS)


def choose(players: list[tuple[str, int, float, int]], budget: int, places: Mapping[str, int]) -> list[int]:
    """Ids of the best affordable choice among (role, price, score, id), empty if there is none.

    ``best[k, b]`` is the highest score of all roles so far with k players of the current one and b credits spent at
    most. Players are offered one by one, and ``taken`` notes where each one improved it, to read the choice back.
    """
    best = np.zeros(budget + 1)
    history = []
    for role, n in places.items():
        table = np.full((n + 1, budget + 1), -np.inf)
        table[0] = best
        for _, price, score, i in _needed([p for p in players if p[0] == role and p[1] <= budget], n):
            offer = table[:-1, : budget + 1 - price] + score
            taken = np.zeros((n + 1, budget + 1), bool)
            taken[1:, price:] = offer > table[1:, price:]
            table[1:, price:] = np.maximum(table[1:, price:], offer)
            history.append((role, price, i, taken))
        best = table[n]
    if best[budget] == -np.inf:
        return []
    chosen, left, open_places = [], budget, dict(places)
    for role, price, i, taken in reversed(history):
        if taken[open_places[role], left]:
            chosen.append(i)
            open_places[role] -= 1
            left -= price
    return chosen


def _needed(players: list[tuple[str, int, float, int]], n: int) -> list[tuple[str, int, float, int]]:
    """Players of one role without those for whom ``n`` others are as good and cost no more."""
    kept, top = [], []
    for p in sorted(players, key=lambda p: (p[1], -p[2], p[3])):
        if len(top) < n:
            heappush(top, p[2])
        elif n and p[2] > top[0]:
            heapreplace(top, p[2])
        else:
            continue
        kept.append(p)
    return kept

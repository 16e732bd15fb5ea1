"""The sketched league profile stays within its stated error of the exact answer."""

from __future__ import annotations

import os

from compare import duckdb_over
from valora.plans import jobs
from valora.reference_sql import reference_sql


def test_sketched_players_and_median_are_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r["auction_season"], r["league"]): r for r in jobs.approx_source_summary(spark, folder).collect()}
    exact_sql = f"""
      SELECT auction_season, league, count(*) AS rows, avg(price) AS mean_price,
        count(DISTINCT lower(regexp_replace(name, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g'))) AS players,
        list(price ORDER BY price) AS prices
      FROM ({reference_sql("ingest_auctions")}) GROUP BY 1, 2
    """
    exact = duckdb_over(folder).sql(exact_sql).fetchall()
    assert len(exact) == len(got)
    for season, league, rows, mean, players, prices in exact:
        r = got[(season, league)]
        assert r["rows"] == rows and abs(r["mean_price"] - mean) < 1e-9 * max(1.0, abs(mean))
        assert abs(r["players"] - players) <= 0.05 * players
        n = len(prices)
        below = sum(p < r["median_price"] for p in prices)
        at_or_below = sum(p <= r["median_price"] for p in prices)
        target = (n - 1) / 2
        # Some rank held by the returned value lies within 1% of n of the median rank.
        assert below - 0.01 * n - 1 <= target <= at_or_below - 1 + 0.01 * n + 1

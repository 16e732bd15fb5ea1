-- uses: _roster, ingest_season_stats, ingest_price_lists
-- Long (id, season) history 2018-2024 of current players: statistics and that season's index.
WITH s AS (
  SELECT * FROM ingest_season_stats WHERE season BETWEEN 2018 AND 2024 AND id IN (SELECT id FROM _roster)
),
p AS (
  SELECT id, season, fvm FROM ingest_price_lists WHERE season BETWEEN 2018 AND 2024 AND id IN (SELECT id FROM _roster)
)
SELECT CAST(coalesce(s.id, p.id) AS BIGINT) AS id, CAST(coalesce(s.season, p.season) AS INTEGER) AS season,
  s.pg, s.mv, s.mf, p.fvm
FROM s FULL OUTER JOIN p ON s.id = p.id AND s.season = p.season

-- uses: _purchases, load_season_index
-- Share of purchases with a same-season index value for their role and name key, per season and league.
WITH k AS (SELECT DISTINCT season, role, name_key FROM load_season_index)
SELECT p.auction_season, p.league, CAST(count(*) AS BIGINT) AS purchases,
  CAST(count(k.season) AS BIGINT) AS matched, count(k.season) / count(*) AS share
FROM _purchases p LEFT JOIN k ON k.season = p.auction_season AND k.role = p.role AND k.name_key = p.name_key
GROUP BY p.auction_season, p.league

-- uses: _purchases, ingest_price_lists
-- Purchases paired with their season's index, one weighted mean price per point, before the role floor.
WITH idx AS (SELECT season, role, name_key, fvm FROM ingest_price_lists WHERE fvm IS NOT NULL),
paired AS (
  SELECT p.*, i.fvm FROM _purchases p
  JOIN idx i ON i.season = p.auction_season AND i.role = p.role AND i.name_key = p.name_key
),
newest AS (SELECT max(auction_season) AS s FROM _purchases)
SELECT role, name_key, auction_season, fvm, avg(price) AS price, CAST(count(*) AS BIGINT) AS records,
  CAST(CASE WHEN auction_season = (SELECT s FROM newest) THEN 1.0 ELSE 0.7 END AS DOUBLE) AS weight,
  min(struct_pack(f := source_file, r := row_no, n := name)).n AS name
FROM paired
GROUP BY role, name_key, auction_season, fvm
HAVING count(*) >= 8
